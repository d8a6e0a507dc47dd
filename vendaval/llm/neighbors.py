"""Maximum inner product search using random rotation and binary quantization.

Each vector is centred, randomly rotated and quantized to its sign bits. Together with two scalars,
the bits give an unbiased estimate of any inner product and an error bound (Gao and Long, "RaBitQ",
2024). A vector is rescored exactly only if its upper bound reaches the k-th best score.

Queries and index are cogrouped into bounded-size tiles, so neither is broadcast or collected.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import top_n_per_group
from vendaval.llm import arrays, tables, vectors


@dataclass(frozen=True)
class Quantizer:
    """One-bit-per-dimension quantizer. Pads codes to at least `min_bits` for tighter bounds."""

    centres: Mapping[int, np.ndarray]
    min_bits: int
    seed: int

    def centre(self, dimension: int) -> np.ndarray:
        return self.centres.get(dimension, np.zeros(dimension))

    def rotation(self, dimension: int) -> np.ndarray:
        """Return the rows of a random orthogonal matrix needed to rotate a zero-padded vector."""
        num_bits = 8 * ceil(max(self.min_bits, dimension) / 8)
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dimension))
        )[0].T


@dataclass(frozen=True)
class BitIndex:
    """Quantized index with materialized `rows` of `id`, `vector`, `code`, `scale` and `error`."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    df: DataFrame,
    min_bits: int = 256,
    sample_rows: int = 4_096,
    seed: int = 0,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> BitIndex:
    """Build a quantized index. Only the centroids are fitted, on at most `sample_rows` rows.

    Skips rows with a null id and vectors that are null, all zeros or contain non-finite values.
    """
    valid_df = _select_valid_vectors(df, id_column, vector_column)
    sample = tables.bounded_sample(valid_df, sample_rows).toArrow()
    centroids = (
        vectors.as_matrix(rows["vector"]).mean(axis=0)
        for rows in vectors.split_by_dimension(sample)
    )
    quantizer = Quantizer(
        {len(centroid): centroid for centroid in centroids}, min_bits, seed
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for batch in batches for rows in vectors.split_by_dimension(batch)
        ):
            codes = _encode(vectors.as_matrix(rows["vector"]), quantizer)
            yield pa.record_batch({"id": rows["id"], "vector": rows["vector"]} | codes)

    schema = f"{valid_df.schema.toNullable().toDDL()}, code binary, scale double, error double"
    return BitIndex(
        tables.materialize_with_row_ids(
            valid_df.mapInArrow(encode_partition, schema), "number"
        ),
        quantizer,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    z_score: float = 2.5,
    tile_rows: int = 16_384,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top `k` neighbours per query: `query_id`, 1-based `rank`, id and exact `score`.

    Error bounds span `z_score` standard errors, so by default a true neighbour is missed with
    probability below 1/150. Each query is compared with all indexed vectors of the same dimension,
    excluding those with its own id. Ties are broken by the smaller id. Indexed rows with duplicate
    ids are separate candidates, while queries are deduplicated by id, keeping the minimum vector.
    Invalid queries produce no rows.
    """
    queries_by_id = _select_valid_vectors(queries, id_column, vector_column).groupBy(
        "id"
    )
    unique_queries = tables.materialize_with_row_ids(
        queries_by_id.agg(F.min("vector").alias("vector")), "number"
    )
    block_counts = {
        "query_block": max(1, ceil(unique_queries.count() / tile_rows)),
        "index_block": max(1, ceil(index.rows.count() / tile_rows)),
    }

    def group_by_tile(df: DataFrame, hashed_key: str, exploded_key: str):
        return (
            df.withColumn(
                hashed_key, F.pmod(F.hash("number"), F.lit(block_counts[hashed_key]))
            )
            .withColumn(
                exploded_key,
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[exploded_key] - 1))),
            )
            .withColumn("dimension", F.size("vector"))
            .groupBy(*block_counts, "dimension")
        )

    quantizer = index.quantizer
    candidates_df = (
        group_by_tile(unique_queries, "query_block", "index_block")
        .cogroup(group_by_tile(index.rows, "index_block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, quantizer, k, z_score),
            "query_id long, id long, score double",
        )
    )
    top_k_df = top_n_per_group(candidates_df, ["query_id"], [F.desc("score"), "id"], k)
    rank = F.col("place").cast("int").alias("rank")
    return top_k_df.select("query_id", rank, F.col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    return vectors_df.filter(
        F.col("id").isNotNull() & vectors.is_valid_vector("vector")
    )


def _encode(matrix: np.ndarray, quantizer: Quantizer) -> dict[str, object]:
    """Quantize each vector to a sign-bit `code`, a `scale` and a standard `error`.

    A vector is approximated by the centroid plus `scale` times its inverse-rotated signs.
    """
    rotated = (matrix - quantizer.centre(matrix.shape[1])) @ quantizer.rotation(
        matrix.shape[1]
    )
    num_bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(axis=1)
    scale = squared_norms / np.maximum(
        np.abs(rotated).sum(axis=1), np.finfo(float).tiny
    )
    code = np.packbits(rotated > 0, axis=1)
    return {
        "code": arrays.pack_binary(
            code.ravel(), np.arange(len(code) + 1) * code.shape[1]
        ),
        "scale": scale,
        "error": np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        ),
    }


def _decode(rows: pa.Table, quantizer: Quantizer, dimension: int) -> np.ndarray:
    """Reconstruct approximate vectors so that one matrix product estimates a tile's scores."""
    codes = arrays.unpack_binary(rows["code"], np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    directions = signs @ quantizer.rotation(dimension).T.astype(np.float32)
    return quantizer.centre(dimension) + rows["scale"].to_numpy()[:, None] * directions


def _search_tile(
    queries: pa.Table,
    index_rows: pa.Table,
    quantizer: Quantizer,
    k: int,
    z_score: float,
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    )
    if not len(queries) or not len(index_rows):
        return schema.empty_table()
    query_vectors = vectors.as_matrix(queries["vector"])
    index_vectors = vectors.as_matrix(index_rows["vector"])
    query_ids = queries["id"].to_numpy()
    index_ids = index_rows["id"].to_numpy()
    decoded = _decode(index_rows, quantizer, query_vectors.shape[1])
    margins = z_score * index_rows["error"].to_numpy() + 1e-6 * np.linalg.norm(
        decoded, axis=1
    )
    k, results = min(k, len(index_rows)), []
    for start, stop in arrays.row_blocks(len(query_vectors), len(index_rows)):
        block = query_vectors[start:stop]
        is_self_match = query_ids[start:stop, None] == index_ids
        estimates = np.where(is_self_match, -np.inf, block @ decoded.T)

        # Rescore the top k estimates exactly to get a pruning threshold for the other upper bounds.
        top_estimate_idx = np.argpartition(estimates, -k, axis=1)[:, -k:].ravel()
        query_idx = np.repeat(np.arange(len(block)), k)
        scores = _inner_products(block, query_idx, index_vectors, top_estimate_idx)
        threshold = (
            np.where(is_self_match[query_idx, top_estimate_idx], -np.inf, scores)
            .reshape(-1, k)
            .min(axis=1)
        )
        is_candidate = (
            estimates + np.outer(np.linalg.norm(block, axis=1), margins)
            >= threshold[:, None]
        )
        is_candidate[query_idx, top_estimate_idx] = True

        query_idx, row_idx = np.nonzero(is_candidate & ~is_self_match)
        scores = _inner_products(block, query_idx, index_vectors, row_idx)
        counts = np.bincount(query_idx, minlength=len(block))
        top_k_positions = arrays.ragged_range(
            arrays.lengths_to_offsets(counts)[:-1], np.minimum(counts, k)
        )
        top_k = np.lexsort((index_ids[row_idx], -scores, query_idx))[top_k_positions]
        columns = [
            query_ids[start + query_idx[top_k]],
            index_ids[row_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, schema=schema))
    return pa.concat_tables(results)


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each selected pair of rows.

    Components are summed sequentially so that equal vectors get identical scores in every tile.
    """
    scores = np.empty(len(left_idx))
    for start, stop in arrays.row_blocks(len(scores), left.shape[1]):
        products = left[left_idx[start:stop]] * right[right_idx[start:stop]]
        scores[start:stop] = products.cumsum(axis=1)[:, -1]
    return scores
