"""Shared input readers and scratch warehouse helpers for queries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.functions.dates import utc_midnight
from vendaval.operators.cleaning import build_fact
from vendaval.operators.quality import ExpectedCounts
from vendaval.plans import layers
from vendaval.schema import STAGING_TABLE
from vendaval.sources import landing
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import new_scratch_path
from vendaval.sources.warehouse import Warehouse

# Expected counts for the 5,000-row acceptance dataset, used by the checks by default.
ACCEPTANCE_COUNTS = ExpectedCounts(
    raw_rows=5000,
    exact_duplicate_rows=1,
    clean_rows=4998,
    revenue_eligible_rows=4895,
    total_months=6,
)
# Start date of the second message batch in incremental queries.
SECOND_BATCH_START = date(2025, 2, 1)


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, STAGING_TABLE)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact rows from staging without writing the fact table."""
    return build_fact(staging(spark, data_dir))


def create_scratch_warehouse(
    spark: SparkSession, *, in_catalog: bool = False
) -> Warehouse:
    """Create an empty, application-scoped warehouse, optionally with a catalog namespace."""
    namespace = f"vendaval_scratch_{uuid4().hex[:12]}" if in_catalog else None
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), namespace)


def create_warehouse_with_fact(raw: DataFrame) -> Warehouse:
    """Create a scratch warehouse containing the fact table built from `raw`."""
    warehouse = create_scratch_warehouse(raw.sparkSession)
    layers.store_fact(warehouse, raw)
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries as CSV files in a scratch folder and return its path."""
    folder = new_scratch_path(spark, "landing")
    landing.restore_deliveries(read_input(spark, data_dir, "export_lines"), folder)
    return folder


def split_into_two_batches(
    messages: DataFrame, cutoff: date = SECOND_BATCH_START
) -> list[DataFrame]:
    """Split messages into those received before 00:00 UTC on `cutoff` and those from then on."""
    is_first_batch = F.col("received_at") < utc_midnight(cutoff)
    return [messages.filter(is_first_batch), messages.filter(~is_first_batch)]
