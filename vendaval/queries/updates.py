"""Queries that incrementally apply new sales and order updates to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.frames import union_all
from vendaval.functions.money import money_sum
from vendaval.operators import marts, reports
from vendaval.operators.order_status import compute_restated_revenue
from vendaval.plans import incremental, layers, publishing
from vendaval.queries.common import (
    fact_rows,
    create_scratch_warehouse,
    staging,
    split_into_two_batches,
)
from vendaval.schema import FACT_COLUMNS, FACT_TABLE
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

CLOSING_DATES = (date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))
RUN_CUTOFFS = (date(2025, 1, 16), date(2025, 2, 16))


def merge_feed_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the fact table in two batches without duplicating records."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    for batch in split_into_two_batches(read_input(spark, data_dir, "sales_feed")):
        incremental.merge_batch(warehouse, batch)
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS)


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply later payments, cancellations and returns to the fact table in arrival order."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    for batch in split_into_two_batches(read_input(spark, data_dir, "status_updates")):
        incremental.apply_status_updates(warehouse, batch)
    return warehouse.read(FACT_TABLE).select(*FACT_COLUMNS, incremental.was_changed())


def refresh_marts_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to marts built from staging and return their rows with a `refreshed` flag."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    incremental.refresh_marts(warehouse)
    incremental.merge_batch(warehouse, read_input(spark, data_dir, "sales_feed"))
    refreshed_groups = incremental.refresh_marts(warehouse)
    flagged_marts = {
        name: warehouse.read(name).join(
            groups.withColumn("refreshed", F.lit(True)), groups.columns, "left"
        )
        for name, groups in refreshed_groups.items()
    }
    return reports.union_marts(
        flagged_marts, [*reports.LISTED_MEASURES, "refreshed"]
    ).fillna(False)


def run_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = RUN_CUTOFFS
) -> DataFrame:
    """Load sales and updates up to each cutoff, then the rest; return mart snapshots per run."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    incremental.refresh_marts(warehouse)
    inputs = [
        read_input(spark, data_dir, name) for name in ("sales_feed", "status_updates")
    ]
    extra_measures = (
        "eligible_order_count",
        "average_ticket",
        "quantity_sold",
        "return_rate_pct",
    )

    def refresh_and_snapshot(cutoff: date | None) -> DataFrame:
        run_number = F.lit(incremental.run_refresh(warehouse, *inputs, cutoff)).alias(
            "run_number"
        )
        marts_df = reports.union_marts(
            layers.read_marts(warehouse), reports.LISTED_MEASURES + extra_measures
        )
        return materialize(marts_df.select(run_number, "*"))

    return union_all(map(refresh_and_snapshot, (*cutoffs, None)))


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of customer name, region and state, corrected for late sales."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    incremental.refresh_customers(warehouse)
    incremental.merge_batch(warehouse, read_input(spark, data_dir, "sales_feed"))
    return incremental.refresh_customers(warehouse)


def backfill_month(
    spark: SparkSession, data_dir: str, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Backfill one month from staging and the feed, and compare monthly totals before and after."""
    warehouse = _create_initialized_warehouse(spark, data_dir)
    layers.store_marts(warehouse, [marts.MONTHLY_SALES])

    def aggregate_by_month(suffix: str) -> DataFrame:
        row_count = F.count("*")
        revenue = money_sum("net_revenue")
        by_month = warehouse.read(FACT_TABLE).groupBy("order_month")
        return by_month.agg(
            row_count.alias(f"rows_{suffix}"), revenue.alias(f"net_revenue_{suffix}")
        )

    totals_before = materialize(aggregate_by_month("before"))
    sources = [staging(spark, data_dir), read_input(spark, data_dir, "sales_feed")]
    incremental.backfill_month(warehouse, month, sources)
    return totals_before.join(
        aggregate_by_month("after"), "order_month", "right"
    ).fillna(0)


def restate_recognized_revenue(
    spark: SparkSession, data_dir: str, closings: tuple[date, ...] = CLOSING_DATES
) -> DataFrame:
    """Return each month's recognized revenue as of each closing date."""
    updates = read_input(spark, data_dir, "status_updates")
    return compute_restated_revenue(fact_rows(spark, data_dir), updates, closings)


def publish_validated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily batches per source system, holding back any with over 20% invalid records."""
    feed = read_input(spark, data_dir, "sales_feed")
    return publishing.publish_batches(create_scratch_warehouse(spark), feed)


def replay_held_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the held batches and publish those that then pass validation."""
    warehouse = create_scratch_warehouse(spark)
    publishing.publish_batches(warehouse, read_input(spark, data_dir, "sales_feed"))
    return publishing.replay_held(warehouse)


def _create_initialized_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    incremental.start_fact(warehouse, staging(spark, data_dir))
    return warehouse
