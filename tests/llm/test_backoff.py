from collections import Counter
from math import log10

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    random_text,
    run_sql,
    words_of,
)
from vendaval.llm import backoff, counting, queries
from vendaval.llm.definitions import load_sql_definition


def ngram_counts(texts, order):
    return Counter(
        tuple(words[end - n : end])
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        log10(score(tuple(words[max(0, n + 1 - order) : n + 1])))
        for n in range(len(words))
    )


def test_scores_against_reference_corpus_match_hand_computed_values(spark):
    corpus = create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(1, "a b c"), (2, "a B d"), (3, "b d")]
    )
    docs = create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(1, "A b c"), (2, "c b d"), (3, "z"), (4, None)]
    )
    scores = [2 / 8 * 2 / 2 * 1 / 2, 1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3), 0.4 / 8]
    assert [
        tuple(row) for row in sorted(backoff.score_documents(docs, corpus).collect())
    ] == [
        pytest.approx((1, 3, 0, log10(scores[0]), 2.0)),
        pytest.approx((2, 3, 2, log10(scores[1]), scores[1] ** (-1 / 3))),
        pytest.approx((3, 1, 1, log10(scores[2]), 20.0)),
        (4, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize("order, per_salt", [(1, 999), (4, 5)])
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, order, per_salt):
    monkeypatch.setattr(counting, "CHUNKS_PER_SALT", per_salt)
    monkeypatch.setattr(counting, "CHUNK_BYTES", 2_000)
    texts = [random_text(seed, seed * 3, "ba dé") for seed in range(40)] + [
        random_text(0, 8_000, "ba ku")
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, "la " * 30), *EDGE_CASE_DOCUMENTS]
    corpus_counts = ngram_counts([text for _, text in rows], order)
    expected = [
        (
            str(doc_id),
            brute_force_score(text, corpus_counts - ngram_counts([text], order), order),
        )
        for doc_id, text in rows
    ]
    result = backoff.score_documents(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), order=order
    ).collect()
    actual = sorted((str(row.doc_id), row.log10_score) for row in result)
    assert actual == [
        (doc_id, pytest.approx(score)) for doc_id, score in sorted(expected)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_handles_empty_and_single_document_inputs(spark, rows):
    assert backoff.score_documents(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), order=2
    ).count() == len(rows)


def test_query_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    actual = sorted(map(tuple, queries.score_documents(spark, str(data_dir)).collect()))
    expected = sorted(run_sql(load_sql_definition("backoff_scores"), data_dir))
    assert actual == [pytest.approx(row) for row in expected]
