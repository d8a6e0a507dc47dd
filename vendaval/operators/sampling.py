"""Deterministic stratified sampling for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import top_n_per_group
from vendaval.functions.money import money_sum
from vendaval.sources.scratch import materialize

STRATUM_COLUMNS = ["region", "channel"]


def draw_audit_sample(fact_df: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` orders per region and channel, each with its sampling `weight`.

    Orders are selected by a seeded hash of their ID, so sampling is uniform within each stratum
    and does not depend on row order, partitioning or task retries.
    """
    orders_df = materialize(
        fact_df.groupBy(*STRATUM_COLUMNS, "order_id").agg(
            money_sum("net_revenue").alias("net_revenue")
        )
    )
    sample_hash = F.xxhash64(F.lit(seed), *STRATUM_COLUMNS, "order_id")
    strata_df = orders_df.groupBy(STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_orders")
    )
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(size))
    return (
        top_n_per_group(orders_df, STRATUM_COLUMNS, [sample_hash, "order_id"], size)
        .join(strata_df, STRATUM_COLUMNS)
        .select(
            *STRATUM_COLUMNS,
            F.col("place").cast("int").alias("draw"),
            "order_id",
            "net_revenue",
            "stratum_orders",
            weight.alias("weight"),
        )
    )
