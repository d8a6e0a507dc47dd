"""Data quality audits for sales that pass validation but are likely to be incorrect."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import exact_quantiles
from vendaval.distributed.skew import lookup_join
from vendaval.frames import constant_rows, alias_columns, union_all
from vendaval.functions.aggregates import sum_or_zero
from vendaval.functions.money import money_sum
from vendaval.operators import cleaning, corrections
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY, SALES_COLUMNS
from vendaval.sources.scratch import materialize

ORDER_ATTRIBUTES = ("order_date", "customer_id", "region", "channel", "payment_status")
DRIFT_COLUMNS = (
    "region",
    "state",
    "channel",
    "product_category",
    "payment_status",
    "returned",
)


def hidden_duplicates(fact: DataFrame) -> DataFrame:
    """Find sales counted more than once because their raw duplicates differ only in formatting."""
    overstated = F.col("net_revenue") * (F.col("copies") - 1)
    return (
        cleaning.dedup_exact(fact.select(*SALES_COLUMNS, "net_revenue"))
        .filter(F.col("copies") > 1)
        .select(
            *SALES_COLUMNS,
            "copies",
            overstated.cast(MONEY_TYPE).alias("overstated_net_revenue")
        )
    )


def find_misparsed_numbers(raw: DataFrame) -> DataFrame:
    """Find valid sales with a likely misparsed price or discount, and add the corrected revenue."""
    price = F.col("unit_price")
    discount = F.col("discount_pct")
    flags = corrections.detect_misparsed_formats(price, discount)
    # The flags depend only on raw text, so just the few flagged rows are deduplicated and parsed.
    flagged = cleaning.distinct_records(
        raw.filter(reduce(or_, flags.values()))
    ).withColumns({**flags, "unit_price_raw": price, "discount_raw": discount})
    corrected_cols = corrections.correct_number_formats(
        F.col("unit_price_raw"), F.col("discount_raw")
    )
    parsed = cleaning.to_fact_rows(cleaning.type_rows(flagged))
    reparsed = cleaning.type_rows(
        parsed.withColumns(corrected_cols), list(corrected_cols)
    )
    corrected_revenue = F.when(cleaning.is_valid(), cleaning.line_revenue()).alias(
        "corrected_net_revenue"
    )
    return reparsed.select(
        "order_id",
        "unit_price_raw",
        "discount_raw",
        *flags,
        "net_revenue",
        corrected_revenue
    )


def order_conflicts(
    fact: DataFrame, columns: Sequence[str] = ORDER_ATTRIBUTES
) -> DataFrame:
    """Return one row per order and column with conflicting values across lines, ignoring nulls.

    A min/max comparison finds the few conflicting orders, so distinct counts run only on those.
    """
    lines = materialize(
        fact.select("order_id", "net_revenue", *_cast_to_string(columns))
    )
    has_conflict = reduce(or_, (F.min(name) != F.max(name) for name in columns))
    conflicting_orders = (
        lines.groupBy("order_id")
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees")
    )
    return (
        lookup_join(lines, materialize(conflicting_orders), ["order_id"], "left_semi")
        .unpivot(["order_id", "net_revenue"], list(columns), "column_name", "value")
        .groupBy("order_id", "column_name")
        .agg(
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("*").alias("line_count"),
            money_sum("net_revenue").alias("net_revenue"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def price_outliers(fact: DataFrame, factor: int = 10, min_rows: int = 5) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's lower median."""
    lines = materialize(
        fact.select("order_id", "order_date", *PRODUCT_KEY, "unit_price")
    )
    medians = (
        exact_quantiles(lines, PRODUCT_KEY, "unit_price", parts=2)
        .filter(F.col("group_rows") >= min_rows)
        .select(*PRODUCT_KEY, F.col("unit_price").alias("median_price"))
    )
    # Reduce precision so that multiplication keeps all nine decimal places; every fact price fits.
    price, median = (
        F.col(name).cast("decimal(27,9)") for name in ("unit_price", "median_price")
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(lines, materialize(medians), PRODUCT_KEY)
        .select(*lines.columns, "median_price", direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )


def compute_distribution_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the population stability index (PSI) of each column between two DataFrames.

    Counts are smoothed by adding 0.5, so the index stays finite when one side lacks a value.
    """
    datasets = {"baseline_rows": baseline, "current_rows": current}
    value_counts = (
        union_all(
            df.groupBy(*columns).agg(F.count("*").alias(name))
            for name, df in datasets.items()
        )
        .select(*datasets, *_cast_to_string(columns))
        .unpivot(list(datasets), list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*(sum_or_zero(name).alias(name) for name in datasets))
    )
    placeholder_rows = constant_rows(
        baseline.sparkSession, [{"column_name": name} for name in columns]
    )

    # Each side's shares sum to one, so the totals cancel out of the logarithm and the index is the
    # difference of two weighted means, which needs no second pass.
    expected = F.col("baseline_rows") + 0.5
    actual = F.col("current_rows") + 0.5
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    metrics = {
        "value_count": F.count("baseline_rows"),
        **{name: sum_or_zero(name) for name in datasets},
        "stability_index": F.greatest(psi, F.lit(0.0)),
    }
    return (
        union_all([value_counts, placeholder_rows])
        .groupBy("column_name")
        .agg(*alias_columns(metrics))
    )


def _cast_to_string(columns: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in columns]
