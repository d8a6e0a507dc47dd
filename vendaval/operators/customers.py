"""RFM scores, cohort retention and SCD Type 2 history for identified customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.distributed.ordering import exact_quantiles
from vendaval.frames import explode_rows
from vendaval.functions.dates import month_index, order_month
from vendaval.functions.money import money_sum
from vendaval.schema import MONEY_TYPE, WALK_IN_CUSTOMER
from vendaval.sources.scratch import materialize

# Attributes with SCD Type 2 history in the customer dimension.
TRACKED_ATTRIBUTES = ("customer_name", "region", "state")


def filter_identified_sales(fact: DataFrame) -> DataFrame:
    """Keep the fact rows whose customer id is neither null nor the walk-in account."""
    return fact.filter(F.col("customer_id") != WALK_IN_CUSTOMER)


def customer_totals(fact: DataFrame) -> DataFrame:
    """Return each identified customer's last order date, order count and revenue."""
    return (
        filter_identified_sales(fact)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("net_revenue").alias("net_revenue"),
        )
    )


def compute_rfm_scores(fact: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score customers from 1 to `num_buckets` (best) on recency, frequency and monetary value.

    A score is 1 plus the number of exact quantile boundaries below the customer's value, so ties
    get the same score. Only those few boundaries are collected; customers are never sorted.
    """
    customers = materialize(customer_totals(fact))
    metrics = {
        "recency_score": F.unix_date("last_order_date").cast(MONEY_TYPE),
        "frequency_score": F.col("order_count").cast(MONEY_TYPE),
        "monetary_score": F.col("net_revenue"),
    }
    unpivoted = customers.select(
        explode_rows({"score": name, "value": v} for name, v in metrics.items())
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for boundary in exact_quantiles(
        unpivoted, ["score"], "value", num_buckets
    ).collect():
        scores[boundary.score] += (metrics[boundary.score] > boundary.value).cast("int")
    return customers.withColumns(scores)


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = month_index("order_month") - month_index("cohort_month")
    # Every member is active in the cohort's first month, so the largest count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_identified_sales(fact)
        .groupBy("customer_id", order_month())
        .agg(money_sum("net_revenue").alias("net_revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("net_revenue").alias("net_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_customers"),
            "active_customers",
            "net_revenue",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )


def build_customer_versions(fact: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each identified customer's TRACKED_ATTRIBUTES.

    `valid_from` is inclusive and `valid_to` is exclusive. Each attribute takes its minimum value
    per day, and nulls are forward-filled. Sales are aggregated per day first, so window partitions
    are bounded by the number of days even for the busiest customer.
    """
    window = Window.partitionBy("customer_id").orderBy("order_date")
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    group_keys = ("customer_id", "version", *TRACKED_ATTRIBUTES)
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(window))
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    return (
        filter_identified_sales(fact)
        .groupBy("customer_id", "order_date")
        .agg(
            *(F.min(name).alias(name) for name in TRACKED_ATTRIBUTES),
            F.count("*").alias("fact_rows"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(window)
                for name in TRACKED_ATTRIBUTES
            }
        )
        .withColumn("changes", has_changed)
        .withColumn("version", F.count_if("changes").over(window).cast("int"))
        .groupBy(*group_keys)
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("fact_rows").alias("fact_rows"),
            money_sum("net_revenue").alias("net_revenue"),
        )
        .withColumn("valid_to", next_start)
        .select(*group_keys, "valid_from", "valid_to", "fact_rows", "net_revenue")
    )


def find_version_coverage_errors(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Find the customer order dates that are not covered by exactly one of the `versions`.

    Dates are collected into a set per customer, bounded by the number of calendar days, so that a
    single shuffle serves both the deduplication and the join.
    """
    order_dates = (
        filter_identified_sales(fact)
        .groupBy("customer_id")
        .agg(F.collect_set(F.struct("order_date")).alias("days"))
        .select("customer_id", F.inline("days"))
    )
    intervals = versions.select(
        F.col("customer_id").alias("holder"), "valid_from", "valid_to"
    )
    order_date = F.col("order_date")
    valid_to = F.col("valid_to")
    in_range = (order_date >= F.col("valid_from")) & (
        valid_to.isNull() | (order_date < valid_to)
    )
    return (
        order_dates.join(
            intervals, (F.col("customer_id") == F.col("holder")) & in_range, "left"
        )
        .groupBy("customer_id", "order_date")
        .agg(F.count("holder").alias("versions"))
        .filter(F.col("versions") != 1)
    )
