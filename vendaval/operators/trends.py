"""Revenue time series and subtotals.

Windows run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.frames import alias_columns, explode_rows
from vendaval.functions.dates import month_index, order_month
from vendaval.functions.money import gross_amount, money_or_zero, money_sum, safe_divide
from vendaval.functions.text import fingerprint
from vendaval.operators.marts import grain_columns
from vendaval.schema import MONEY_TYPE

CUBE_DIMENSIONS = ("order_month", "product_category", "region", "channel")
REVENUE_WINDOW_DAYS = 7
DISTINCT_COUNT_WINDOW_DAYS = 28
HISTORY_WEEKS = 8


def monthly_growth(fact_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with prior-month, prior-year and YTD figures."""
    month_window = Window.partitionBy("product_category").orderBy(
        month_index("order_month")
    )
    ytd_window = Window.partitionBy("product_category", F.year("order_month")).orderBy(
        "order_month"
    )
    revenue = F.col("net_revenue")
    prior_month = F.max(revenue).over(month_window.rangeBetween(-1, -1))
    prior_year = F.max(revenue).over(month_window.rangeBetween(-12, -12))
    return (
        fact_df.groupBy("product_category", order_month())
        .agg(money_sum(revenue).alias("net_revenue"))
        .withColumns(
            {"previous_month_revenue": prior_month, "previous_year_revenue": prior_year}
        )
        .withColumns(
            {
                "month_ratio": safe_divide(revenue, F.col("previous_month_revenue")),
                "year_ratio": safe_divide(revenue, F.col("previous_year_revenue")),
                "year_to_date_revenue": F.sum(revenue)
                .over(ytd_window)
                .cast(MONEY_TYPE),
            }
        )
    )


def revenue_bridge(fact_df: DataFrame) -> DataFrame:
    """Break down the deductions from gross to recognized revenue per month and category."""
    status = F.col("payment_status")
    gross_revenue = money_sum(
        F.round(gross_amount(F.col("quantity"), F.col("unit_price")), 2)
    )

    def sum_revenue_where(condition: Column) -> Column:
        return money_or_zero(F.sum(F.when(condition, F.col("net_revenue"))))

    measures = {
        "gross_revenue": gross_revenue,
        "discount_amount": (gross_revenue - F.sum("net_revenue")).cast(MONEY_TYPE),
        "net_revenue": money_sum("net_revenue"),
        "cancelled_revenue": sum_revenue_where(status == "cancelled"),
        "pending_revenue": sum_revenue_where(status == "pending"),
        "returned_revenue": sum_revenue_where((status == "paid") & F.col("returned")),
        "recognized_net_revenue": money_sum("recognized_net_revenue"),
    }
    return fact_df.groupBy(order_month(), "product_category").agg(
        *alias_columns(measures)
    )


def sales_cube(
    fact_df: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute revenue and exact order counts for all grouping sets; rolled-up dimensions are null.

    A plain cube would shuffle every order line once per grouping set and distinct count. Instead,
    each order is reduced to the set of finest-grain cells it appears in (hashed as `footprint`),
    which is bounded by the cube size. There are few distinct cell sets, and only those are expanded
    into subtotals. Revenue is additive, so it is aggregated separately using single-cell sets.
    """
    amounts = {name: F.col(name) for name in ("net_revenue", "recognized_net_revenue")}
    sums = [money_sum(name).alias(name) for name in amounts]
    order_and_revenue_rows = explode_rows(
        [
            {
                "order_id": F.col("order_id"),
                "revenue_cell": None,
                **dict.fromkeys(amounts),
            },
            {"order_id": None, "revenue_cell": F.col("cell"), **amounts},
        ]
    )
    cell_sets_df = (
        fact_df.withColumn("cell", F.struct(*grain_columns(dimensions), "returned"))
        .select("cell", order_and_revenue_rows)
        .groupBy("order_id", "revenue_cell")
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"), *sums)
        .groupBy(fingerprint(["cells"]).alias("footprint"))
        .agg(
            F.first("cells").alias("cells"), F.count("order_id").alias("orders"), *sums
        )
    )
    # Unlike `cube`, `explode` preserves partitioning, so per-cell-set subtotals need no shuffle.
    grouping_mask = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    grouping_columns = [
        F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(dimensions)
    ]
    returned_orders = F.sum(F.when(F.col("returned"), F.col("orders")).otherwise(0))
    return (
        cell_sets_df.select("footprint", "orders", *amounts, F.inline("cells"))
        .withColumn("subset", grouping_mask)
        .groupBy("footprint", "orders", *grouping_columns)
        .agg(F.bool_or("returned").alias("returned"), *sums)
        .groupBy(*dimensions)
        .agg(
            *sums,
            F.sum("orders").alias("order_count"),
            returned_orders.alias("returned_orders")
        )
    )


def rolling_daily_sales(fact_df: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day revenue and 28-day order and customer counts per region.

    Each order or customer is active from the day it occurs until its next occurrence or 28 days
    later, whichever comes first. Emitting +1 and -1 at the interval boundaries turns the distinct
    counts into running sums, which avoids copying each row into 28 windows.
    """
    day, is_order = F.col("day"), F.col("is_order")
    entity_rows = explode_rows(
        [
            {
                "is_order": True,
                "member": F.col("order_id"),
                "revenue": F.col("net_revenue"),
            },
            {"is_order": False, "member": F.col("customer_id"), "revenue": None},
        ]
    )
    activity_df = (
        fact_df.select("region", F.unix_date("order_date").alias("day"), entity_rows)
        .filter(F.isnotnull("member"))
        .groupBy("region", is_order, "member", day)
        .agg(money_sum("revenue").alias("revenue"))
    )
    next_seen_day = F.lead(day).over(
        Window.partitionBy("region", is_order, "member").orderBy(day)
    )
    boundary_events = explode_rows(
        [
            {"day": day, "change": 1, "revenue": F.col("revenue")},
            {
                "day": F.least(day + DISTINCT_COUNT_WINDOW_DAYS, "seen_again"),
                "change": -1,
                "revenue": None,
            },
        ]
    )
    daily_df = (
        activity_df.withColumn("seen_again", next_seen_day)
        .select("region", is_order, boundary_events)
        .groupBy("region", day)
        .agg(
            money_sum("revenue").alias("net_revenue"),
            F.sum(F.when(is_order, F.col("change")).otherwise(0)).alias("orders"),
            F.sum(F.when(~is_order, F.col("change")).otherwise(0)).alias("customers"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy(day)
    rolling_window = cumulative_window.rangeBetween(1 - REVENUE_WINDOW_DAYS, 0)
    return daily_df.select(
        "region",
        F.date_from_unix_date(day).alias("order_date"),
        "net_revenue",
        F.sum("net_revenue")
        .over(rolling_window)
        .cast(MONEY_TYPE)
        .alias("net_revenue_7d"),
        F.sum("orders").over(cumulative_window).alias("orders_28d"),
        F.sum("customers").over(cumulative_window).alias("customers_28d"),
    ).filter(F.isnotnull("net_revenue"))


def daily_revenue(
    fact_df: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily revenue over the date range for every `key` value, filling gaps with 0."""
    day = F.when(F.col("order_date").between(start_date, end_date), F.col("order_date"))
    map_entry = F.when(F.isnotnull("day"), F.struct("day", "net_revenue"))
    date_spine = F.explode(
        F.sequence(F.unix_date(F.lit(start_date)), F.unix_date(F.lit(end_date)))
    )
    return (
        fact_df.groupBy(key, F.unix_date(day).alias("day"))
        .agg(money_sum("net_revenue").alias("net_revenue"))
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("revenue_by_day"))
        .withColumn("day", date_spine)
        .select(
            key,
            F.date_from_unix_date("day").alias("order_date"),
            money_or_zero(F.try_element_at("revenue_by_day", "day")).alias(
                "net_revenue"
            ),
        )
    )


def find_revenue_anomalies(
    fact_df: DataFrame, start_date: date, end_date: date, threshold: int = 5
) -> DataFrame:
    """Compare each channel's daily revenue with the same weekday in the previous eight weeks.

    A day is flagged if it is more than `threshold` median absolute deviations (MAD) from the
    historical median. Medians prevent a past outage or promotion from masking a later anomaly.
    """
    history_window = (
        Window.partitionBy("channel", F.dayofweek("order_date"))
        .orderBy("order_date")
        .rowsBetween(-HISTORY_WEEKS, -1)
    )
    expected = F.col("expected_revenue")
    mad = F.col("spread")
    deviation = F.abs(F.col("net_revenue") - expected)
    return (
        daily_revenue(
            fact_df, "channel", start_date - timedelta(weeks=HISTORY_WEEKS), end_date
        )
        .withColumn("history", F.collect_list("net_revenue").over(history_window))
        .filter(F.col("order_date") >= start_date)
        .withColumn("expected_revenue", _median(F.col("history")))
        .withColumn(
            "spread", _median(F.transform("history", lambda x: F.abs(x - expected)))
        )
        .withColumn("is_anomaly", (mad > 0) & (deviation > threshold * mad))
        .drop("history")
    )


def _median(history: Column) -> Column:
    ordered = F.sort_array(history)
    middle_sum = F.get(ordered, (HISTORY_WEEKS - 1) // 2) + F.get(
        ordered, HISTORY_WEEKS // 2
    )
    return (middle_sum * Decimal("0.5")).cast("decimal(32,4)")
