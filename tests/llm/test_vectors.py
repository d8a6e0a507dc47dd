from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    row_counts,
    create_dataframe,
    min_reachable_ids,
    run_sql,
)
from vendaval.llm import neighbors, queries, range_join, vectors
from vendaval.llm.definitions import load_sql_definition

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def random_vectors(seed, count, dimension):
    rng = np.random.default_rng(seed)
    scales = rng.uniform(0.5, 2, (count, 1))
    return (rng.normal(size=(count, dimension)) * scales).astype(np.float32).tolist()


def compute_recall(results, vectors_by_id, query_ids, k):
    """Return recall@k, asserting that scores are exact and ranks follow score order."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(results_by_query[row.query_id])
        assert row.score == pytest.approx(
            np.dot(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), rel=1e-12
        )
    assert results_by_query.keys() == set(query_ids)
    for query_id, ranking in results_by_query.items():
        exact_ranking = sorted(
            (-np.dot(vectors_by_id[query_id], vectors_by_id[vec_id]), vec_id)
            for vec_id in vectors_by_id
            if vec_id != query_id
        )
        assert ranking == sorted(ranking) and len(ranking) == k
        hits += len(
            {vec_id for _, vec_id in ranking}
            & {vec_id for _, vec_id in exact_ranking[:k]}
        )
    return hits / (k * len(results_by_query))


def test_quantized_estimates_are_unbiased_with_calibrated_errors():
    data = np.array(random_vectors(0, 400, 48)) + 3
    query_vectors = np.array(random_vectors(1, 50, 48))
    quantizer = neighbors.Quantizer({48: data.mean(axis=0)}, min_bits=128, seed=0)
    codes = pa.table(neighbors._encode(data, quantizer))
    errors = query_vectors @ (neighbors._decode(codes, quantizer, 48) - data).T
    standardized = errors / np.outer(
        np.linalg.norm(query_vectors, axis=1), codes["error"]
    )
    assert len(codes["code"][0].as_py()) == 16
    assert abs(standardized.mean()) < 0.05 and 0.9 < standardized.std() < 1.1


def test_recall_across_many_tiles(spark):
    vectors_by_id = dict(enumerate(random_vectors(2, 1_200, 32)))
    df = create_dataframe(spark, EMBEDDINGS_SCHEMA, list(vectors_by_id.items()))
    result_df = neighbors.search(
        neighbors.build_index(df), df.filter("vec_id < 260"), 5, tile_rows=250
    )
    assert compute_recall(result_df.collect(), vectors_by_id, range(260), 5) > 0.98


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    edge_case_rows = [
        (None, [9.0, 9.0]),
        (5, [1.0, 1.0, 1.0]),
        *enumerate(INVALID_VECTORS, 6),
    ]
    df = create_dataframe(spark, EMBEDDINGS_SCHEMA, valid_rows + edge_case_rows)
    result_df = neighbors.search(
        neighbors.build_index(df), df.filter("vec_id NOT IN (3, 4)")
    )
    assert sorted(result_df.collect()) == [
        *[(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0), (1, 4, 2, -1.0)],
        *[(2, 1, 1, -1.0), (2, 2, 3, -2.0), (2, 3, 4, -2.0)],
    ]


def test_search_query_meets_recall_target(spark, sample_tables):
    table = pq.read_table(sample_tables / "sf0.1/embeddings.parquet").to_pydict()
    vectors_by_id = dict(zip(table["vec_id"], np.array(table["embedding"])))
    results = queries.find_nearest_vectors(
        spark, str(sample_tables / "sf0.1")
    ).collect()
    assert (
        compute_recall(
            results,
            vectors_by_id,
            [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0],
            20,
        )
        > 0.98
    )


def brute_force_groups(rows):
    def is_near_duplicate(left, right):
        (_, a, left_label), (_, b, right_label) = left, right
        if (
            left_label is None
            or left_label != right_label
            or a in INVALID_VECTORS
            or b in INVALID_VECTORS
        ):
            return False
        return (
            len(a) == len(b)
            and np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.93
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(rows[a], rows[b])
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (*row, row[0] == row[2])
        for row in zip(ids, degrees, min_reachable_ids(ids, edges))
    ]


@pytest.mark.parametrize("tile_rows", [40, 4_096])
def test_range_join_matches_brute_force(spark, tile_rows):
    scattered = random_vectors(3, 400, 6)
    clustered = (
        (np.array(random_vectors(4, 150, 6)) * 0.1 + 1).astype(np.float32).tolist()
    )
    embeddings = [
        *scattered,
        *clustered,
        *scattered[:1] * 30,
        [1.0, 1.0],
        [3e38, 3e38],
        [1e-40, 1e-40],
        *INVALID_VECTORS * 2,
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(embeddings)]
    rows += [
        (1_000 + n, vector, [1, 2, None][n % 3])
        for n, vector in enumerate(clustered[:30])
    ]
    rows += [rows[5], (5, scattered[6], 0), (None, scattered[7], 0), (None, None, None)]
    df = create_dataframe(spark, EMBEDDINGS_SCHEMA, rows)
    groups_df = range_join.near_duplicate_vectors(
        df, tile_rows=tile_rows, label_column="label"
    )
    assert row_counts(groups_df.collect()) == row_counts(brute_force_groups(rows))


def test_only_vectors_near_cell_boundary_are_replicated():
    unit_vectors = vectors.normalize_rows(
        np.array([[1, 0.1], [0.1, 1], [1, 0.9], [0.9, 1]])
    )
    cells = range_join._compute_cells(
        unit_vectors, np.eye(2), np.full(4, 2), radius=0.37
    )
    assert cells.to_pylist() == [[0], [1], [0], [1, 0]]


def test_empty_tables(spark):
    empty_df = create_dataframe(spark, EMBEDDINGS_SCHEMA, [])
    assert neighbors.search(neighbors.build_index(empty_df), empty_df).isEmpty()
    assert range_join.near_duplicate_vectors(empty_df).isEmpty()


def test_grouping_query_matches_reference_sql(spark, tmp_path):
    embeddings = enumerate([*random_vectors(5, 300, 4), *INVALID_VECTORS])
    rows = [
        {"vec_id": n, "embedding": vector, "label": n % 3 or None}
        for n, vector in embeddings
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, EMBEDDINGS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    groups = queries.group_similar_vectors(spark, str(tmp_path)).collect()
    expected = run_sql(
        load_sql_definition("similar_vector_groups"), tmp_path, "embeddings"
    )
    assert row_counts(groups) == row_counts(expected)
    assert not all(row.kept for row in groups)
