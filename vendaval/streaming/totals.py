"""Streaming revenue and quality aggregates. Replays are deduplicated; late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import top_n_per_group
from vendaval.frames import alias_columns, explode_rows
from vendaval.functions.dates import month_start, order_month, utc_date
from vendaval.functions.money import money_or_zero, money_sum
from vendaval.functions.text import fingerprint
from vendaval.operators import cleaning
from vendaval.operators.reports import product_ranking_order
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY, SALES_COLUMNS
from vendaval.sources.scratch import reused
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming.job import StreamJob
from vendaval.streaming.state import update_running_totals, deduplicate_stream

MONTHLY_TABLE = "live_monthly_sales"
TOP_PRODUCTS_TABLE = "live_top_products"
QUALITY_TABLE = "live_feed_quality"
LATE_REVENUE_TABLE = "live_late_revenue"
STAGED_TABLE = "live_staged_records"


def monthly_sales(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Maintain the monthly sales mart with exact distinct order counts.

    Each sale explodes into up to three rows: one for revenue, one for the month's order count and
    one for its eligible order count. Each row is counted on first arrival, which avoids storing
    all of a month's order IDs in a single set.
    """
    order_key = F.col("order_id").cast("binary")
    revenue = {
        "net": F.col("net_revenue"),
        "recognized": F.col("recognized_net_revenue"),
    }
    null_revenue = dict.fromkeys(revenue)
    eligible_order_key = F.when(F.col("is_revenue_eligible"), order_key)
    metric_rows = [
        {"kind": "record", "identity": F.col("record_hash"), **revenue},
        {"kind": "order", "identity": order_key, **null_revenue},
        {"kind": "eligible_order", "identity": eligible_order_key, **null_revenue},
    ]
    delta_exprs = {
        "net_revenue": money_or_zero("net"),
        "order_count": (F.col("kind") == "order").cast("bigint"),
        "recognized_net_revenue": money_or_zero("recognized"),
        "eligible_order_count": (F.col("kind") == "eligible_order").cast("bigint"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.select("order_month", *alias_columns(delta_exprs))
        totals_df = update_running_totals(
            warehouse, MONTHLY_TABLE, batch_id, deltas_df, ["order_month"]
        )
        warehouse.declare(MONTHLY_TABLE, deltas_df.schema, partition_by=["order_month"])
        warehouse.replace_partitions(MONTHLY_TABLE, totals_df.filter("changed"))

    metrics_df = (
        _build_sales_facts(feed)
        .select(order_month(), explode_rows(metric_rows))
        .filter(F.isnotnull("identity"))
    )
    return StreamJob(
        warehouse, MONTHLY_TABLE, deduplicate_stream(metrics_df), write_batch
    )


def top_products(warehouse: Warehouse, feed: DataFrame, count: int = 3) -> StreamJob:
    """Maintain a ranking of the top `count` products by revenue in each channel."""
    group_keys = ["channel", *PRODUCT_KEY]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = update_running_totals(
            warehouse,
            TOP_PRODUCTS_TABLE,
            batch_id,
            batch_df.drop("record_hash"),
            group_keys,
        )
        ranked_df = top_n_per_group(
            totals_df, ["channel"], product_ranking_order(), count
        )
        columns = ["channel", "place", *PRODUCT_KEY, "net_revenue", "quantity_sold"]
        warehouse.replace(TOP_PRODUCTS_TABLE, ranked_df.select(columns))

    measures = {
        "net_revenue": F.col("net_revenue").cast(MONEY_TYPE),
        "quantity_sold": F.col("quantity"),
    }
    sales_df = _build_sales_facts(feed).select(
        "record_hash", *group_keys, *alias_columns(measures)
    )
    return StreamJob(
        warehouse, TOP_PRODUCTS_TABLE, deduplicate_stream(sales_df), write_batch
    )


def quality_monitor(
    warehouse: Warehouse,
    feed: DataFrame,
    min_invalid: int = 5,
    max_invalid_percent: int = 20,
) -> StreamJob:
    """Count invalid messages per source system in 24-hour windows that slide every six hours.

    A window is flagged with an alert when it has at least `min_invalid` invalid messages and its
    invalid rate exceeds `max_invalid_percent`.
    """
    counters = {
        "message_count": F.lit(True),
        "invalid_messages": ~cleaning.is_valid(),
        "unreadable_dates": F.isnull("order_date"),
        "unreadable_quantities": F.isnull("quantity"),
    }
    invalid_count = F.col("invalid_messages")
    total_count = F.col("message_count")
    should_alert = (invalid_count >= min_invalid) & (
        invalid_count * 100 > total_count * max_invalid_percent
    )
    group_keys = ["window_start", "source_system"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("received_at", "24 hours", "6 hours")["start"]
        windowed_df = batch_df.withColumn("window_start", window_start).select(
            *group_keys, *counters
        )
        totals_df = update_running_totals(
            warehouse, QUALITY_TABLE, batch_id, windowed_df, group_keys
        )
        warehouse.replace(
            QUALITY_TABLE, totals_df.drop("changed").withColumn("alert", should_alert)
        )

    messages_df = cleaning.type_rows(feed).select(
        "message_id",
        "received_at",
        "source_system",
        *(flag.cast("bigint").alias(name) for name, flag in counters.items()),
    )
    return StreamJob(
        warehouse, QUALITY_TABLE, deduplicate_stream(messages_df), write_batch
    )


def late_revenue(
    warehouse: Warehouse, feed: DataFrame, staging: DataFrame
) -> StreamJob:
    """Aggregate sales missing from staging by order month and earliest UTC arrival date.

    A duplicate processed later may have an earlier `received_at`. The record is then retracted from
    its previous date and added to the earlier one, so streaming state holds each record's arrival
    history. Staging is reduced to record hashes on the first run, and those are never reshuffled.
    """
    if not warehouse.has(STAGED_TABLE):
        staged_hashes_df = staging.select(
            fingerprint(SALES_COLUMNS).alias("record_hash")
        ).distinct()
        warehouse.replace(STAGED_TABLE, staged_hashes_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            deltas_df = _compute_arrival_deltas(
                warehouse.missing(STAGED_TABLE, batch_df, "record_hash")
            )
            group_keys = ["order_date", "arrival_date"]
            daily_totals_df = update_running_totals(
                warehouse, LATE_REVENUE_TABLE, batch_id, deltas_df, group_keys
            )
        warehouse.replace(
            LATE_REVENUE_TABLE, _aggregate_lateness_by_month(daily_totals_df)
        )

    return StreamJob(
        warehouse,
        LATE_REVENUE_TABLE,
        _get_earliest_arrival_updates(_build_sales_facts(feed)),
        write_batch,
    )


def _build_sales_facts(feed: DataFrame) -> DataFrame:
    """Convert valid messages to fact rows with a `record_hash`, which keeps streaming state small."""
    hashed_df = feed.withColumn("record_hash", fingerprint(SALES_COLUMNS))
    return cleaning.to_fact_rows(cleaning.type_rows(hashed_df))


def _get_earliest_arrival_updates(sales_df: DataFrame) -> DataFrame:
    """Emit records whose `earliest` arrival date is new or changed, with its `previous` value."""
    arrival = F.struct(
        F.current_timestamp().alias("batch"), utc_date("received_at").alias("day")
    )
    prior_arrivals = F.filter("sightings", lambda x: x.batch < F.col("this_batch"))
    earliest_date = F.array_min("sightings.day")
    previous_date = F.array_min(prior_arrivals["day"])
    return (
        sales_df.withColumn("sighting", arrival)
        .groupBy("record_hash", "order_date", "net_revenue")
        .agg(
            F.collect_set("sighting").alias("sightings"),
            F.max("sighting.batch").alias("this_batch"),
        )
        .withColumns({"earliest": earliest_date, "previous": previous_date})
        .filter(~F.equal_null("earliest", "previous"))
        .drop("sightings", "this_batch")
    )


def _compute_arrival_deltas(updates_df: DataFrame) -> DataFrame:
    """Return deltas that add each record to its earliest arrival date and retract the previous one."""
    delta_rows = explode_rows(
        {
            "arrival_date": F.col(date_column),
            "new_rows": F.lit(sign).cast("bigint"),
            "net_revenue": (sign * F.col("net_revenue")).cast(MONEY_TYPE),
        }
        for date_column, sign in (("earliest", 1), ("previous", -1))
    )
    return updates_df.select("order_date", delta_rows).filter(
        F.isnotnull("arrival_date")
    )


def _aggregate_lateness_by_month(daily_totals_df: DataFrame) -> DataFrame:
    return (
        daily_totals_df.filter(F.col("new_rows") > 0)
        .groupBy(order_month(), "arrival_date")
        .agg(
            F.sum("new_rows").alias("new_rows"),
            money_sum("net_revenue").alias("net_revenue"),
            F.max(F.datediff("arrival_date", "order_date")).alias("max_days_late"),
        )
        .withColumn(
            "after_month_end", month_start("arrival_date") > F.col("order_month")
        )
    )
