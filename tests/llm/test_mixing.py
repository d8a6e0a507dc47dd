import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    row_counts,
    create_dataframe,
    extra_columns_preserved,
)
from vendaval.llm import mixing, queries

SOURCE_DOCUMENTS_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))


def create_weights_df(spark, weights):
    return spark.createDataFrame(
        pa.table({"source": [*weights], "weight": [*weights.values()]})
    )


def sampled_tokens_by_source(plan):
    token_counts = Counter()
    for row in plan:
        token_counts[row.source] += row.size * len(row.positions)
    return token_counts


@pytest.fixture(scope="module")
def rows():
    """Return 600 two-word documents (1,200 words) and three documents with no words."""
    sources = ["B"] * 500 + ["a"] * 10 + ["é"] * 50 + [None] * 40
    return [
        *((n // 2, "two\twords", source) for n, source in enumerate(sources)),
        *[(None, None, "a"), (900, "", "B"), (901, " \n", None)],
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = create_dataframe(spark, SOURCE_DOCUMENTS_SCHEMA, rows)
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1, 2, 3])).collect()


def test_redistributes_excess_budget_from_capped_sources(plan, rows):
    # Uncapped targets are 171, 343, 514 and 171. The null source only exceeds its cap in round two.
    targets = {("B", 1000, 600), ("a", 20, 60), ("é", 100, 300), (None, 80, 240)}
    assert {(row.source, row.source_size, row.target) for row in plan} == targets
    assert sampled_tokens_by_source(plan) == {"B": 600, "a": 60, "é": 300, None: 240}
    assert row_counts(row[:3] for row in plan) == row_counts(
        rows
    ) and extra_columns_preserved(plan)
    assert all(len(row.positions) <= (3 if row.size else 0) for row in plan)


def test_mix_is_contiguous_and_evenly_interleaved(plan):
    samples = sorted(
        (position, row.size, row.source) for row in plan for position in row.positions
    )
    assert [position for position, _, _ in samples] == list(range(0, 1200, 2))
    running_totals = accumulate(size * (source == "é") for _, size, source in samples)
    assert all(
        abs(total - sample[0] / 4) <= 4
        for total, sample in zip(running_totals, samples)
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, rows):
    docs = create_dataframe(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        random.Random(0).sample(rows, len(rows)),
        partitions=5,
    )
    repartitioned_plan = mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, [1, 2, 3])
    )
    expected = [(row.doc_id, position) for row in plan for position in row.positions]
    actual = (
        mixing.expand_mix_plan(repartitioned_plan)
        .select("doc_id", "position")
        .collect()
    )
    assert row_counts(actual) == row_counts(expected)


def test_explicit_budget_excludes_unweighted_sources_and_oversized_documents(spark):
    rows = [
        (n, "word", source)
        for n, source in enumerate(["kept", "zero", "unlisted"] * 50)
    ]
    weights = create_weights_df(
        spark, {"kept": 1.0, "zero": 0.0, "absent": 5.0, "long": 1.0}
    )
    docs = create_dataframe(
        spark, SOURCE_DOCUMENTS_SCHEMA, [*rows, (999, "word " * 50_000, "long")]
    )
    assert +sampled_tokens_by_source(
        mixing.mix_sources(docs, weights, budget=60).collect()
    ) == {"kept": 30}


def test_handles_empty_input(spark):
    docs = create_dataframe(spark, SOURCE_DOCUMENTS_SCHEMA, [])
    assert mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1])).isEmpty()


def test_query_samples_each_source_to_within_one_document_of_target(
    spark, sample_tables
):
    plan = queries.mix_documents(spark, str(sample_tables / "sf0.01")).collect()
    budget = sum(row.size for row in plan)
    token_counts = sampled_tokens_by_source(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(budget)
    assert (
        budget - max(row.size for row in plan)
        < sum(row.taken for row in plan)
        <= budget
    )
    for source, target in targets.items():
        assert abs(token_counts[source] - target) < max(
            row.size for row in plan if row.source == source
        )
