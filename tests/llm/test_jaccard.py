import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    apply_random_edits,
    create_dataframe,
    extra_columns_preserved,
    min_reachable_ids,
    random_text,
    run_sql,
    words_of,
)
from vendaval.llm import counting, jaccard, queries, shingles
from vendaval.llm.definitions import load_sql_definition


def brute_force_groups(rows, width, percent):
    sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (words_of(text) for _, text in rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    return zip(ids, map(len, sets), min_reachable_ids(ids, edges))


def assert_matches_brute_force(spark, rows, width=5, percent=80):
    actual = jaccard.near_duplicate_groups(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), width, percent
    )
    assert row_counts(actual.collect()) == row_counts(
        brute_force_groups(rows, width, percent)
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("divided", [False, True])
def test_handles_thresholds_transitive_matches_large_groups_and_edge_cases(
    spark, monkeypatch, divided
):
    if divided:
        monkeypatch.setattr(counting, "NGRAMS_PER_BUCKET", 100)
        monkeypatch.setattr(counting, "CHUNK_BYTES", 50_000)
        monkeypatch.setattr(counting, "CHUNKS_PER_SALT", 6)
    base_text = random_text(1, 140)
    long_text = random_text(2, 20_000)
    texts = [
        *(make_numbered_words("at", 0, length) for length in (104, 84)),
        *(make_numbered_words("below", 0, length) for length in (104, 83)),
        *(
            make_numbered_words("chain", start, start + 104)
            for start in range(0, 200, 10)
        ),
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(300)),
        *(random_text(seed, 40) + " " + base_text[:150] for seed in range(3, 30)),
        *[
            "Two  WORDS",
            "two\x0bwords\n",
            "two words more",
            "É a",
            "é a",
            "no\xa0break",
            "no break",
        ],
        *[
            "la " * 50,
            "la " * 5,
            "la " * 4,
            long_text,
            apply_random_edits(long_text, 0, 300),
        ],
    ]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [
        (-1, "one row"),
        (-1, "one row"),
        (-1, "another row"),
        (None, "one row"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, *EDGE_CASE_DOCUMENTS]
    )


@pytest.mark.parametrize("percent", [70, 80])
def test_finds_edges_that_bypass_cluster_centers(
    spark, monkeypatch, as_if_large, percent
):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BLOCK", 10)
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopq", rng.randint(5, 11)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 1, percent)


def test_prunes_same_component_and_below_threshold_candidate_pairs(spark):
    # Per component: (number of sets, set size, suffix length starting at the posting's token).
    duplicates = (500, 200, 195)
    excerpts = (300, 96, 96)
    unmatched = (1, 200, 170)
    neighbour = (1, 96, 90)
    component_specs = [duplicates, excerpts, neighbour, *[unmatched] * 400]
    sets = [
        (component, *spec[1:])
        for component, spec in enumerate(component_specs)
        for _ in range(spec[0])
    ]
    postings = spark.createDataFrame(
        [
            (7, (node, size, suffix_length))
            for node, (_, size, suffix_length) in enumerate(sets)
        ],
        "token long, this struct<node: long, size: long, rest: long>",
    )
    labels = [(node, component) for node, (component, _, _) in enumerate(sets)]
    labels = spark.createDataFrame(labels, "node long, component long")
    pairs = jaccard._cross_component_pairs(postings, labels, 80)
    pair_counts = row_counts(pairs.select("this.component", "that.component").collect())
    assert pair_counts == {(1, 2): 300, (2, 1): 300}


def test_shingle_frequency_counts_shared_lines_but_not_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "CHUNK_BYTES", 2_000)
    texts = [f"{n} {n // 2} all rights are reserved here" for n in range(256)]
    docs = create_dataframe(
        spark, DOCUMENTS_SCHEMA, list(enumerate(texts + [random_text(1, 99)] * 400))
    )
    chunks = counting.word_chunks(docs.select("doc_id", "text"))
    sets = shingles.build_ranked_sets(
        chunks, shingles.fingerprint_shingle_sets(chunks, 5), 5, 50
    ).collect()
    levels = (np.frombuffer(row.tokens, np.int64) >> shingles.HASH_BITS for row in sets)
    frequencies = (2 ** (level / shingles.LEVELS_PER_DOUBLING) for level in levels)
    assert row_counts(frequencies) == {(2, 256): 256}


@given(st.data(), *[st.sets(st.integers(0, 70), min_size=1)] * 2)
def test_suffix_filter_matches_exact_overlap_check(data, left, right):
    min_overlap = data.draw(st.integers(1, min(len(left), len(right))))
    actual = jaccard._has_min_overlap(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert actual == (len(left & right) >= min_overlap)


def test_deduplication_keeps_one_row_per_group(spark):
    base_text = random_text(1, 200)
    other_text = random_text(2, 50)
    rows = [
        (4, base_text),
        (2, apply_random_edits(base_text, 1, 1)),
        (2, apply_random_edits(base_text, 1, 1)),
        (None, base_text),
        (4, other_text),
    ]
    deduped = jaccard.drop_near_duplicates(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows + EDGE_CASE_DOCUMENTS)
    ).collect()
    assert row_counts(row[:2] for row in deduped) == row_counts(
        [rows[1], rows[4], *EDGE_CASE_DOCUMENTS]
    )
    assert extra_columns_preserved(deduped)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    actual = queries.group_near_duplicates(spark, str(data_dir)).collect()
    assert row_counts(actual) == row_counts(
        run_sql(load_sql_definition("near_duplicate_groups"), data_dir)
    )
