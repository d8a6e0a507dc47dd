from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    apply_random_edits,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm.tables import store

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def test_applies_every_stage_and_preserves_clean_documents(spark):
    clean_texts = {n: random_text(n, 100) for n in range(30)}
    passage = random_text(100, 60)
    dirty_texts = {
        30: "12345 !!!",
        31: None,
        32: clean_texts[0],
        33: apply_random_edits(clean_texts[1], 0, 1),
        34: f"{random_text(34, 80)}<{passage}>",
        35: f"[{passage}]{random_text(35, 80)}",
        36: passage,
    }
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id % 7 else None,
            "rare" if doc_id < 3 else "common",
            None,
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs = create_dataframe(spark, CORPUS_SCHEMA, rows + rows[5:6])
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduped, passage_deduped, mixed, packed = results

    assert {row.doc_id for row in filtered} == {*clean_texts, 32, 33, 34, 35, 36}
    assert sorted(row.doc_id for row in deduped) == [*clean_texts, 34, 35, 36]
    remaining_texts = {34: f"{random_text(34, 80)}<>", 35: f"[]{random_text(35, 80)}"}
    assert {
        row.doc_id: row.text for row in passage_deduped
    } == clean_texts | remaining_texts
    assert all(
        row.n_chars == len(row.text) for row in mixed
    ) and extra_columns_preserved(mixed)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert [sample_counts[doc_id] for doc_id in range(3)] == [3, 3, 3] and len(
        sample_counts
    ) < len(passage_deduped)
    assert Counter(row.doc_id for row in packed) == sample_counts
    assert all(len(row.ids) == 4 * row.length for row in packed)


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(CORPUS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
