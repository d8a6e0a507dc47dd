import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    apply_random_edits,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm import arrays, phrases, queries, repeats

FRAGMENTS = st.sampled_from([b"\0", b"a", b"ab", b"\xff" * 9])
SMALL_ALPHABET = st.lists(FRAGMENTS, max_size=60).map(b"".join)


def brute_force_remove_repeats(texts, length):
    """Yield the remaining bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for text in texts:
        mask = [False] * len(text)
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                mask[n : n + length] = [True] * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        ]
        remaining = bytes(byte for byte, removed in zip(text, mask) if not removed)
        yield remaining, tuple((run[0], run[-1] + 1) for run in runs)


def assert_matches_brute_force(spark, rows, length, **options):
    result = repeats.remove_repeats(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), length, **options
    ).collect()
    expected = [
        row + output
        for row, output in zip(
            rows, brute_force_remove_repeats([text for _, text in rows], length)
        )
    ]
    actual = [
        (row.doc_id, row.text, row.kept, tuple(map(tuple, row.spans))) for row in result
    ]
    assert row_counts(actual) == row_counts(expected)
    assert extra_columns_preserved(result)


def parse_phrases(texts, length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    return data, phrases.parse(phrases.rolling_grams(data), lengths, length)


@settings(deadline=None)
@given(
    st.lists(SMALL_ALPHABET | st.binary(max_size=90), min_size=1), st.integers(16, 41)
)
def test_phrases_cover_each_match_start_once_and_fit_match_length(texts, length):
    _, parse = parse_phrases(texts, length)
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    expected = [
        n
        for start, end in zip(offsets, offsets[1:])
        for n in range(start, end - length + 1)
    ]
    starts = arrays.ragged_range(parse.start, parse.end - parse.start - length + 1)
    assert starts.tolist() == expected
    assert (parse.head + phrases.trigger_width(length) <= length).all()


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET, min_size=1))
def test_suffix_order_sorts_suffixes_and_reports_common_prefix_lengths(texts):
    data, parse = parse_phrases([*texts, b"ab" * 20], 24)
    contexts = [data[start:end].tobytes() for start, end in zip(parse.start, parse.end)]
    concatenated = np.frombuffer(b"".join(contexts), np.uint8)
    order = phrases.suffix_order(concatenated, parse.end - parse.start, parse.head, 24)
    suffixes = [
        contexts[context][offset:]
        for context, offset in zip(order.context, order.offset)
    ]
    assert suffixes == sorted(suffixes)
    for lcp, pair in zip(order.shared, zip(suffixes, suffixes[1:])):
        expected_lcp = len(os.path.commonprefix(pair))
        assert lcp == expected_lcp or lcp == 0 and expected_lcp < 24


@pytest.mark.parametrize("parse_bytes", [777, repeats.PARSE_BYTES])
def test_handles_duplicates_shared_passages_and_edge_cases(
    spark, monkeypatch, parse_bytes
):
    monkeypatch.setattr(repeats, "PARSE_BYTES", parse_bytes)
    passage = random_text(1, 80, "ba de fi go ku")
    base = random_text(2, 300)
    texts = [
        *(f"{a}{passage[:200]}{b}" for a, b in ["<>", "[]"]),
        *(f"{a}{passage[201:400]}{b}" for a, b in ["<>", "[]"]),
        *(apply_random_edits(base, seed, 4) for seed in range(6)),
        *[random_text(3, 60)] * 40,
        *["short copy"] * 2,
        "x" * 200,
        "y" * 201,
        "\0" * 500,
        "😀é" * 90,
        random_text(4, 50) + " | " + random_text(4, 50),
        random_text(5, 70),
        random_text(5, 70)[:150],
        random_text(5, 70)[150:300],
        random_text(6, 30_000) + base[:900],
    ]
    id_edge_cases = [
        (7, random_text(7, 90)),
        (7, random_text(7, 90)),
        (7, random_text(8, 90)),
        (None, random_text(8, 70)),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *id_edge_cases, *EDGE_CASE_DOCUMENTS], 200
    )


@pytest.mark.parametrize(
    "contexts_per_task, fair_share", [(3, 999), (999, 20), (999, 999)]
)
def test_handles_passage_repeated_in_many_contexts(
    spark, monkeypatch, contexts_per_task, fair_share
):
    monkeypatch.setattr(arrays, "MIN_FAIR_SHARE", fair_share)
    monkeypatch.setattr(repeats, "shuffle_partitions", lambda session: 10_000)
    monkeypatch.setattr(repeats, "CONTEXTS_PER_BATCH", 100)
    rng = random.Random(9)
    passage = random_text(9, 12, "ba de fi")[:36]

    def random_padding():
        return "".join(rng.choices("01", k=rng.randrange(30)))

    texts = [
        random_padding() + passage[: rng.randint(30, 36)] + random_padding()
        for _ in range(600)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 48, contexts_per_task=contexts_per_task
    )


def test_whole_characters_aligns_spans_to_utf8_boundaries(spark):
    # The characters before the shared text have the same last byte; those after, the same first.
    shared = random_text(10, 20, "ba de fi")[:40]
    rows = [(1, f"aé{shared}éb"), (2, f"cũ{shared}èd")]
    result_df = repeats.remove_repeats(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), 32, whole_characters=True
    )
    assert sorted(row.kept for row in result_df.collect()) == [b"ab", b"cd"]


def test_long_single_character_run_produces_one_span(spark):
    result_df = repeats.remove_repeats(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, "<" + "a" * 5_000_000 + ">")])
    )
    assert result_df.select("kept", "spans").first() == (b"<>", [(1, 5_000_001)])


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_brute_force(spark, sample_tables):
    docs = pq.read_table(sample_tables / "sf0.001/documents.parquet").to_pydict()
    sizes = [len(text.encode()) for text in docs["text"]]
    outputs = brute_force_remove_repeats(docs["text"], 200)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (remaining, spans) in zip(docs["doc_id"], sizes, outputs)
    ]
    result_df = queries.remove_repeated_strings(
        spark, str(sample_tables / "sf0.001")
    ).drop("spans")
    assert row_counts(result_df.collect()) == row_counts(expected)
