"""Entity resolution for customer ids and product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.components import connected_components, edges_from_shared_keys
from vendaval.distributed.skew import with_group_totals
from vendaval.functions.aggregates import max_by_weight
from vendaval.functions.money import money_sum
from vendaval.functions.text import fold_spelling
from vendaval.operators.customers import filter_identified_sales
from vendaval.session import shuffle_partitions
from vendaval.sources.scratch import materialize

DIMENSIONS = ("region", "channel", "product_category", "product_name", "salesperson")
# Number of characters of a name that are rehashed for each wildcard position.
BLOCK_LENGTH = 64


def spelling_variants(
    fact: DataFrame, columns: tuple[str, ...] = DIMENSIONS
) -> DataFrame:
    """Find values within each column that differ only in case, accents or spacing."""
    spellings = (
        fact.unpivot("net_revenue", list(columns), "column_name", "spelling")
        .filter(F.isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(
            F.count("*").alias("fact_rows"),
            money_sum("net_revenue").alias("net_revenue"),
        )
        .withColumn("folded", fold_spelling(F.col("spelling")))
    )
    totals = {
        "canonical": max_by_weight("spelling", "fact_rows"),
        "spellings": F.count("*"),
    }
    return (
        with_group_totals(spellings, ["column_name", "folded"], totals)
        .filter(F.col("spellings") > 1)
        .select("column_name", "spelling", "canonical", "fact_rows", "net_revenue")
    )


def cluster_customer_ids(fact: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared name and state."""
    aliases = materialize(
        filter_identified_sales(fact)
        .withColumnRenamed("customer_id", "node")
        .groupBy("node", "state", F.lower("customer_name").alias("name"))
        .agg(money_sum("net_revenue").alias("net_revenue"))
    )
    edges = edges_from_shared_keys(
        aliases.drop("net_revenue").dropna(), ["state", "name"]
    )
    customers = aliases.groupBy("node").agg(
        money_sum("net_revenue").alias("net_revenue")
    )
    totals = {"master_customer_id": F.min("node"), **_cluster_totals()}
    return with_group_totals(
        _with_component(customers, edges), ["component"], totals
    ).select(F.col("node").alias("customer_id"), *totals)


def cluster_product_names(fact: DataFrame) -> DataFrame:
    """Cluster product names transitively linked by an edit distance of at most 1, ignoring case."""
    names = materialize(
        fact.groupBy("product_name")
        .agg(
            F.count("*").alias("fact_rows"),
            money_sum("net_revenue").alias("net_revenue"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    texts = names.select("node", F.lower("product_name").alias("text"))
    patterns = _edit_patterns(texts.repartition(shuffle_partitions(fact.sparkSession)))
    edges = edges_from_shared_keys(patterns, ["forward", "backward"])
    totals = {
        "canonical_name": max_by_weight("product_name", "fact_rows"),
        **_cluster_totals(),
    }
    return with_group_totals(
        _with_component(names, edges), ["component"], totals
    ).select("product_name", "fact_rows", *totals)


def _edit_patterns(texts: DataFrame) -> DataFrame:
    """Generate every single-wildcard pattern of each string, encoded as two 64-bit hashes.

    The wildcard either replaces a character or is inserted: 'ab' gives '*b', 'a*', '*ab', 'a*b'
    and 'ab*'. Two strings share a pattern exactly when their edit distance is at most 1, which
    avoids pairwise comparison. Patterns are split into blocks, and the text around a block is
    hashed once for all wildcards in it, which keeps very long names cheap.
    """
    text, inserted, start, offset = map(F.col, ("text", "inserted", "start", "offset"))
    last_position = F.length(text) + inserted - 1
    width = BLOCK_LENGTH - inserted
    prefix = F.left(text, start)
    suffix = F.substr(text, start + width + 1)
    blocks = (
        texts.withColumn("inserted", F.explode(F.lit([0, 1])))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_position, F.lit(BLOCK_LENGTH)))
        )
        .select(
            "node",
            inserted,
            F.substr(text, start + 1, width).alias("block"),
            F.least(last_position - start, F.lit(BLOCK_LENGTH - 1)).alias(
                "last_offset"
            ),
            F.xxhash64(prefix, suffix).alias("forward"),
            F.xxhash64(start, suffix, prefix).alias("backward"),
        )
    )
    before = F.left("block", offset)
    after = F.substr("block", offset + 2 - inserted)
    return blocks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "last_offset"))
    ).select(
        "node",
        F.xxhash64("forward", before, after).alias("forward"),
        F.xxhash64("backward", after, before).alias("backward"),
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _cluster_totals() -> dict[str, Column]:
    return {
        "cluster_size": F.count("*"),
        "cluster_net_revenue": money_sum("net_revenue"),
    }
