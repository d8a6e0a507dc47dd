"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import explode_rows
from vendaval.sources.scratch import materialize


def edges_from_shared_keys(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (`node`, `neighbor`) that connect all nodes with equal `keys`.

    Each node is linked only to the smallest node with the same key, so n nodes give n - 1 edges.
    """
    nodes = materialize(nodes)
    min_nodes = (
        nodes.groupBy(*keys)
        .agg(F.min("node").alias("neighbor"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
    )
    return lookup_join(nodes, materialize(min_nodes), keys).select("node", "neighbor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a `neighbor` with its `component`, a representative node ID.

    Each iteration merges every node into a nearby one with a lower hash, which shrinks the graph by
    a constant factor regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Iteration stops when no edges remain.
    """
    edges = _normalize_edges(edges)
    mappings = [_find_merge_targets(edges, seed=0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_find_merge_targets(edges, seed=len(mappings)))

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labeled_df = lookup_join(
            mapping, labels.toDF("target", "component"), ["target"], "left"
        )
        component = F.coalesce("component", "target").alias("component")
        labels = materialize(labeled_df.select("node", component))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = (F.col("node"), F.col("neighbor"))
    canonical_edges = edges.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints), F.least(*endpoints)
    )
    return materialize(canonical_edges.toDF("node", "neighbor").distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `target` it will be merged into.

    The target is the node's lowest-hash neighbor or that neighbor's own lowest-hash neighbor,
    whichever hashes lower. The two-hop lookup contracts stars and cliques, the most common
    topologies, in a single iteration.
    """

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    node, neighbor = F.col("node"), F.col("neighbor")
    symmetric_edges = explode_rows(
        [{"node": node, "other": neighbor}, {"node": neighbor, "other": node}]
    )
    min_neighbor = F.min_by("other", hash_node("other")).alias("pick")
    candidates = materialize(
        edges.select(symmetric_edges).groupBy("node").agg(min_neighbor)
    )
    target = F.when(hash_node("pick") < hash_node("next"), F.col("pick")).otherwise(
        F.col("next")
    )
    two_hop_df = lookup_join(candidates, candidates.toDF("pick", "next"), ["pick"])
    return materialize(two_hop_df.select("node", target.alias("target")))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    def remap_and_reverse(edges_df: DataFrame) -> DataFrame:
        mapped_df = lookup_join(edges_df, mapping, ["node"])
        return mapped_df.select("neighbor", "target").toDF("node", "neighbor")

    return _normalize_edges(remap_and_reverse(materialize(remap_and_reverse(edges))))
