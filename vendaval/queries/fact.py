"""Queries for the individual cleaning steps and the resulting fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.frames import alias_columns
from vendaval.functions.dates import order_month
from vendaval.operators import cleaning, marts
from vendaval.operators.quality import NO_EXPECTATIONS, REVENUE_INPUTS, ExpectedCounts
from vendaval.plans import layers, maintenance, publishing
from vendaval.queries.common import fact_rows, create_scratch_warehouse, staging
from vendaval.schema import FACT_CLUSTERING, SALES_COLUMNS
from vendaval.sources.catalog import scan_table
from vendaval.sources.inputs import read_input
from vendaval.sources.layout import COMPRESSION_OPTIONS
from vendaval.sources.scratch import materialize, new_scratch_path


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw rows and include each row's occurrence count."""
    return cleaning.dedup_exact(staging(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's region and product name before and after trimming."""
    return _before_and_after(staging(spark, data_dir), "region", "product_name")


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's state and payment status before and after case normalization."""
    return _before_and_after(staging(spark, data_dir), "state", "payment_status")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed order date."""
    return _before_and_after(staging(spark, data_dir), "order_date")


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed quantity."""
    return _before_and_after(staging(spark, data_dir), "quantity")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw unit price and shipping cost with their parsed decimal values."""
    return _before_and_after(staging(spark, data_dir), "unit_price", "shipping_cost")


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw discount with its parsed decimal fraction."""
    discounts = _before_and_after(staging(spark, data_dir), "discount_pct")
    return discounts.withColumnRenamed("discount_pct_raw", "discount_raw")


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed return flag."""
    return _before_and_after(staging(spark, data_dir), "returned")


def type_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all distinct staging rows, setting unparseable values to null without dropping rows."""
    return cleaning.type_rows(cleaning.distinct_records(staging(spark, data_dir)))


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass every validation rule."""
    return cleaning.filter_valid_rows(type_sales_rows(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order line's net revenue and the three columns it is derived from."""
    return fact_rows(spark, data_dir).select("order_id", *REVENUE_INPUTS, "net_revenue")


def recognize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the already typed archive and add revenue columns to match the fact schema."""
    archive = read_input(spark, data_dir, "sales_archive")
    return cleaning.to_fact_rows(cleaning.distinct_records(archive))


def build_sales_fact(
    spark: SparkSession, data_dir: str, expected: ExpectedCounts = NO_EXPECTATIONS
) -> DataFrame:
    """Store the clustered fact table and its summary, failing if counts differ from `expected`."""
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    fact = layers.store_fact(warehouse, staging(spark, data_dir))
    layers.check_fact(warehouse, marts.fact_summary(fact), expected)
    return fact


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact rows: row count, date range, month count and revenue."""
    return marts.fact_summary(fact_rows(spark, data_dir))


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact rows as CSV partitioned by month and read them back losslessly."""
    fact = materialize(
        cleaning.build_fact(staging(spark, data_dir), is_stored=True),
        COMPRESSION_OPTIONS,
    )
    return publishing.export_fact(fact, new_scratch_path(spark, "export"))


def recluster_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the month-partitioned archive to a clustered table and return per-cluster metrics."""
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    table_name = "sales_archive"
    archive = read_input(spark, data_dir, table_name).select("*", order_month())
    warehouse.replace(table_name, archive, partition_by=["order_month"])
    description = "Order lines of the earlier system, typed but never validated"
    maintenance.recluster(
        warehouse, table_name, FACT_CLUSTERING, description, SALES_COLUMNS
    )
    metrics = {
        "total_rows": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "min_order_date": F.min("order_date"),
        "max_order_date": F.max("order_date"),
    }
    table = scan_table(spark, warehouse.qualified_name(table_name))
    return table.groupBy(*FACT_CLUSTERING).agg(*alias_columns(metrics))


def _before_and_after(raw: DataFrame, *columns: str) -> DataFrame:
    output_columns = {}
    for name in columns:
        output_columns |= {f"{name}_raw": F.col(name), name: cleaning.typed(name)}
    return raw.select("order_id", *alias_columns(output_columns))
