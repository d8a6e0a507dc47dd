from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm import queries, sharding, tables


def assert_balanced(rows, num_shards, tolerance=0.001):
    """Assert contiguous slots and shard boundaries within the tolerance or half the largest row."""
    slots_by_shard = defaultdict(list)
    total_size = sum(row.size for row in rows)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    max_deviation = max(
        tolerance * total_size / num_shards, max(row.size for row in rows) / 2
    )
    for shard in range(num_shards):
        cumulative_size = sum(row.size for row in rows if row.shard < shard)
        assert abs(cumulative_size - shard * total_size / num_shards) <= max_deviation


@pytest.mark.parametrize("count", [1, 3, 11])
def test_shards_are_balanced_and_ordered_with_skewed_key(spark, count):
    rows = [(n * n * (-1) ** n, random_text(n, n % 9)) for n in range(300)] + [
        (7, "a copy")
    ] * 300
    docs_df = create_dataframe(spark, DOCUMENTS_SCHEMA, rows + EDGE_CASE_DOCUMENTS)
    sharded = sharding.assign_shards(docs_df, count, key=F.col("doc_id")).collect()
    assert_balanced(sharded, count)
    keys = [
        row.doc_id or 0
        for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
    ]
    assert keys == sorted(keys)
    assert row_counts(row[:2] for row in sharded) == row_counts(
        rows + EDGE_CASE_DOCUMENTS
    )
    assert extra_columns_preserved(sharded)


@pytest.mark.parametrize("texts", [[], [None, ""], ["one"], ["a", "é" * 500_000, "b"]])
def test_fewer_rows_than_shards(spark, texts):
    sharded = sharding.assign_shards(
        create_dataframe(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), 5
    ).collect()
    assert len(sharded) == len(texts)
    if texts:
        assert_balanced(sharded, 5)


def test_shuffles_once_and_partitions_output_by_shard(spark, tmp_path):
    docs_df = tables.store(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [(n, "text") for n in range(99)])
    )
    sharded_df = sharding.assign_shards(docs_df, 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    counts_df = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count()
    assert sorted(counts_df.collect()) == [(0, 33), (1, 33), (2, 33)]
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_query_produces_forty_balanced_shards(spark, sample_tables):
    sharded = queries.shard_documents(spark, str(sample_tables / "sf0.01")).collect()
    assert len({row.doc_id for row in sharded}) == len(sharded) == 1_000
    assert_balanced(sharded, 40)
