"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.queries.common import (
    create_landing_folder,
    create_scratch_warehouse,
    staging,
)
from vendaval.schema import FACT_COLUMNS, SALES_COLUMNS
from vendaval.sources.inputs import stream_input
from vendaval.streaming import loading, orders, totals


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each CSV file in the landing folder to staging exactly once."""
    job = loading.ingest_csv(
        create_scratch_warehouse(spark), create_landing_folder(spark, data_dir)
    )
    return job.catch_up().select("file_id", *SALES_COLUMNS)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sales messages to fact rows, dropping replays and quarantining invalid records."""
    job = loading.clean_sales(
        create_scratch_warehouse(spark), _read_feed_stream(spark, data_dir)
    )
    return job.catch_up().select(*FACT_COLUMNS)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly mart from the sales feed, with exact order counts."""
    return totals.monthly_sales(
        create_scratch_warehouse(spark), _read_feed_stream(spark, data_dir)
    ).catch_up()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top three products by revenue in each channel."""
    return totals.top_products(
        create_scratch_warehouse(spark), _read_feed_stream(spark, data_dir)
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each source system's invalid message rate over sliding windows and raise alerts."""
    return totals.quality_monitor(
        create_scratch_warehouse(spark), _read_feed_stream(spark, data_dir)
    ).catch_up()


def stream_late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the arrival delay of new sales and the late-arriving revenue for past months."""
    feed = _read_feed_stream(spark, data_dir)
    staging_df = staging(spark, data_dir)
    return totals.late_revenue(
        create_scratch_warehouse(spark), feed, staging_df
    ).catch_up()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's latest payment status and return flag from out-of-order updates."""
    updates = stream_input(spark, data_dir, "status_updates")
    return orders.order_status(create_scratch_warehouse(spark), updates).catch_up()


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending orders with their payments, and flag those not paid within three days."""
    feed = _read_feed_stream(spark, data_dir)
    updates = stream_input(spark, data_dir, "status_updates")
    return orders.payment_matching(
        create_scratch_warehouse(spark), feed, updates
    ).catch_up()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "sales_feed")
