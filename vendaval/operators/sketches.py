"""Approximate aggregates from fixed-size sketches, for tables too large for exact daily counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import alias_columns, explode_rows
from vendaval.functions.dates import order_month
from vendaval.functions.money import money_sum
from vendaval.schema import MONEY_TYPE
from vendaval.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
RANK_ACCURACY = 1_000
# Amounts below this limit keep cent precision when cast to double.
MAX_EXACT_AS_DOUBLE = 1e13
ROLLUP_GRAIN = ("order_month", "product_category")


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct counts per column and for entire rows (reported as '*') in one scan."""
    hashed_df = df.select(
        alias_columns({c: F.when(F.isnotnull(c), F.xxhash64(c)) for c in df.columns})
    )
    # Replace nulls with 0: xxhash64 skips them, so rows differing only in null position collide.
    row_hash = F.xxhash64(*(F.coalesce(name, F.lit(0)) for name in df.columns))
    profile = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("filled_rows"),
                F.hll_sketch_estimate(_hll_sketch(value)).alias("approx_distinct"),
            )
            for name, value in [*zip(df.columns, df.columns), ("*", row_hash)]
        )
    )
    return hashed_df.agg(profile.alias("profile")).select(F.inline("profile"))


def build_order_sketches(fact_df: DataFrame) -> DataFrame:
    """Compute exact revenue and mergeable order and customer HLL sketches by month and category."""
    return fact_df.groupBy(order_month(), "product_category").agg(
        money_sum("net_revenue").alias("net_revenue"),
        _hll_sketch("order_id").alias("orders"),
        _hll_sketch("customer_id").alias("customers"),
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge `build_order_sketches` output to every coarser grain; rolled-up dimensions are null."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "customers")
    )
    revenue = money_sum("net_revenue").alias("net_revenue")
    return sketches_df.cube(*ROLLUP_GRAIN).agg(revenue, *estimates)


def order_value_quantiles(
    fact_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles per category; each is an actual order value within 0.1% rank error."""
    orders_df = (
        fact_df.groupBy("product_category", "order_id")
        .agg(money_sum("net_revenue").alias("ticket"))
        .withColumn("estimate", F.col("ticket").cast("double"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_map = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.percentile_approx("estimate", fractions, RANK_ACCURACY),
    )
    quantiles_df = materialize(
        orders_df.groupBy("product_category")
        .agg(percentile_map.alias("by_point"), F.count("*").alias("order_count"))
        .select(
            "product_category",
            F.explode("by_point").alias("percent_point", "estimate"),
            "order_count",
        )
    )
    if quantiles_df.filter(F.col("estimate") >= MAX_EXACT_AS_DOUBLE).isEmpty():
        return quantiles_df.withColumn(
            "ticket", F.col("estimate").cast(MONEY_TYPE)
        ).drop("estimate")

    # The sketch uses doubles, so join back to recover cent precision for very large order values.
    join_keys = ["product_category", "estimate"]
    matched_df = lookup_join(
        materialize(orders_df),
        quantiles_df.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    exact_df = matched_df.groupBy(join_keys).agg(F.min("ticket").alias("ticket"))
    return quantiles_df.join(exact_df, join_keys).drop("estimate")


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's most frequent non-null values using a frequent-items sketch.

    Reports every value with a relative frequency above `support` and none below `support / 2`.
    """
    # The frequency error is at most 3.5 / max_items_tracked, well within the cutoff's margin.
    cutoff = 0.75 * support
    max_items_tracked = round(40 / support)
    sketches = (
        F.expr(
            f"approx_top_k(`{name}`, {round(2 / support)}, {max_items_tracked})"
        ).alias(name)
        for name in columns
    )
    return (
        df.agg(F.count("*").alias("_rows"), *sketches)
        .select(
            "_rows",
            explode_rows({"column_name": name, "top": F.col(name)} for name in columns),
        )
        .select(
            "_rows", "column_name", F.inline("top").alias("raw_value", "approx_rows")
        )
        .filter(
            F.isnotnull("raw_value") & (F.col("approx_rows") >= cutoff * F.col("_rows"))
        )
        .drop("_rows")
    )


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)
