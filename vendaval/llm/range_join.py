"""Near-duplicate embedding clustering using an exact range join on the unit sphere.

For unit vectors, a cosine threshold is equivalent to a distance radius. Each vector is assigned to
a home cell, the Voronoi cell of its nearest pivot. By the triangle inequality, it can match a
vector in another cell only if it is within the radius of the boundary between the two. It is
therefore replicated only to those cells, and each cell is joined independently (Das Sarma, He and
Chaudhuri, "ClusterJoin", 2014). Large cells are joined in tiles of bounded size, and each tile
returns a link count and one edge per vector instead of all matching pairs.
"""

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.components import connected_components
from vendaval.distributed.skew import lookup_join
from vendaval.llm import arrays, tables, vectors

# Margin added to cell boundaries, well above the floating-point error of a distance.
_TOLERANCE = 1e-9


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    max_pivots: int = 1_024,
    tile_rows: int = 4_096,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the minimum reachable id) and `kept`.

    Two rows are linked when their cosine similarity is at least `min_cosine` and, if `label_column`
    is given, their labels are equal and non-null. Vectors of different dimensions are never linked,
    nor are vectors that are null, zero or contain a non-finite value. Every row is counted
    regardless of its id: duplicate rows link to each other, and null ids are ignored when taking
    the minimum. `max_pivots` and `tile_rows` control partitioning and do not affect the result.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    columns = (F.col(id_column).cast("long"), vector_column, label)
    rows = df.select(*columns).toDF("id", "vector", "label")
    # Collapse exact duplicates into one weighted node, keyed by a 128-bit hash.
    hash_halves = (
        F.xxhash64(F.lit(seed), "label", "vector").alias(f"half{seed}")
        for seed in (1, 2)
    )
    is_comparable = F.col("label").isNotNull() & vectors.is_valid_vector("vector")
    rows = rows.withColumn("node", F.when(is_comparable, F.struct(*hash_halves)))
    points = tables.store(
        rows.filter(F.col("node").isNotNull())
        .groupBy(
            "node",
            F.struct("label", F.size("vector").alias("dimension")).alias("space"),
        )
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("weight"),
            F.min("id").alias("first_id"),
        )
    )
    tiles = _assign_tiles(
        _assign_cells(points, sqrt(max(0.0, 2 - 2 * min_cosine)), max_pivots), tile_rows
    )
    node_type = points.schema["node"].dataType.simpleString()
    edges = tables.store(
        tiles.groupBy("space", "cell", "low", "high").applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            f"node {node_type}, neighbor {node_type}, links long",
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.select("node", "weight", "first_id").join(
        link_counts, "node", "left"
    )
    components = tables.assign_component_ids(
        nodes, connected_components(edges.drop("links"))
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(rows.select("id", "node"), components, ["node"], "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_cells(points: DataFrame, radius: float, max_pivots: int) -> DataFrame:
    """Add each point's `cells`, home cell first. Spaces with more points use more shared pivots."""
    cell_count = F.least(F.ceil(F.sqrt(F.count("*")) / 6), F.lit(max_pivots)).alias(
        "cell_count"
    )
    spaces = tables.store(points.groupBy("space").agg(cell_count))
    max_cells = spaces.agg(F.max("cell_count")).first()[0] or 1
    sample = tables.bounded_sample(points.select("vector"), max_cells).toArrow()
    matrices = (
        vectors.as_matrix(rows["vector"]) for rows in vectors.split_by_dimension(sample)
    )
    pivots_by_dimension = {
        matrix.shape[1]: vectors.normalize_rows(matrix) for matrix in matrices
    }
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_dimension)

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for batch in batches for rows in vectors.split_by_dimension(batch)
        ):
            for start, stop in arrays.row_blocks(len(rows), max_cells):
                block = rows[start:stop]
                unit_vectors = vectors.normalize_rows(
                    vectors.as_matrix(block["vector"])
                )
                pivots = broadcast_pivots.value.get(
                    unit_vectors.shape[1], np.zeros((1, unit_vectors.shape[1]))
                )
                cells = _compute_cells(
                    unit_vectors, pivots, block["cell_count"].to_numpy(), radius
                )
                yield block.append_column("cells", cells)

    with_cell_counts = lookup_join(points.drop("first_id"), spaces, ["space"])
    schema = f"{with_cell_counts.schema.toNullable().toDDL()}, cells array<long>"
    return tables.store(with_cell_counts.mapInArrow(add_cells, schema))


def _compute_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, cell_counts: np.ndarray, radius: float
) -> pa.Array:
    cell = np.arange(len(pivots))
    cosines = np.where(cell < cell_counts[:, None], unit_vectors @ pivots.T, -np.inf)
    home_cell = cosines.argmax(axis=1)[:, None]
    # Distance to a cell boundary is the difference in cosine divided by the distance between pivots.
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0) + _TOLERANCE)[
        home_cell[:, 0]
    ]
    is_near = (
        np.take_along_axis(cosines, home_cell, axis=1) - cosines
        <= radius * pivot_distances + _TOLERANCE
    )
    # Replicate in only one direction between two cells, so each pair is compared once.
    # Choosing the direction by parity balances the load.
    row, replica_cells = np.nonzero(
        is_near
        & (cell != home_cell)
        & (((cell + home_cell) % 2 == 0) == (cell > home_cell))
    )
    replica_counts = np.bincount(row, minlength=len(unit_vectors))
    cells = np.insert(
        replica_cells, arrays.lengths_to_offsets(replica_counts)[:-1], home_cell[:, 0]
    )
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(replica_counts + 1), cells
    )


def _assign_tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell's home points, then its replicas, into blocks and pair the blocks into tiles.

    Tile (`low`, `high`) joins two blocks. The lower block always holds home points, so replicas are
    never compared with each other.
    """
    assignments = points.select("*", F.posexplode("cells").alias("visit", "cell")).drop(
        "cells"
    )
    is_home = F.col("visit") == 0
    home_blocks = F.col("homes")
    replica_blocks = F.col("guests")
    block_counts = assignments.groupBy("space", "cell").agg(
        F.ceil(F.count_if(is_home) / tile_rows).alias("homes"),
        F.ceil(F.count_if(~is_home) / tile_rows).alias("guests"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_home, F.pmod(node_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(node_hash, replica_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), home_blocks + F.when(is_home, replica_blocks).otherwise(0) - 1
    )
    return (
        lookup_join(
            assignments,
            tables.store(block_counts.filter(home_blocks > 0)),
            ["space", "cell"],
        )
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("space", "cell", "low", "high", "block", "node", "vector", "weight")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node with its weighted `links` count and root `neighbor` in this tile."""
    unit_vectors = vectors.normalize_rows(vectors.as_matrix(tile["vector"]))
    weights = tile["weight"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    right_matrix = unit_vectors[right].T
    for start, stop in arrays.row_blocks(len(left), len(right)):
        rows, columns = np.nonzero(
            unit_vectors[left[start:stop]] @ right_matrix >= min_cosine
        )
        edges = np.stack([left[start + rows], right[columns]])
        edges = edges[:, edges[0] < edges[1]] if low == high else edges
        np.add.at(link_counts, edges.ravel(), weights[edges[::-1]].ravel())
        roots = _union_components(roots, edges)
    result = pa.table(
        {
            "node": tile["node"],
            "neighbor": tile["node"].take(roots),
            "links": link_counts,
        }
    )
    return result.filter(link_counts > 0)


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply edges to a path-compressed union-find forest, attaching higher roots to lower ones."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
