"""Queries that profile the raw staging table, including duplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.distributed.ordering import rank
from vendaval.functions.parsing import parse_integer
from vendaval.operators import profiling, sketches
from vendaval.operators.cleaning import PARSERS
from vendaval.plans import layers
from vendaval.plans.concurrent import save_results
from vendaval.queries.common import create_scratch_warehouse, staging


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the full pre-cleaning profile and return its one-row summary."""
    results = layers.build_staging_profile(staging(spark, data_dir))
    return save_results(create_scratch_warehouse(spark), "profile", results)["summary"]


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in staging."""
    return profiling.row_count(staging(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging columns with their type, nullability and position."""
    return profiling.describe_schema(staging(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and duplicate rows."""
    return profiling.duplicate_counts(staging(spark, data_dir))


def profile_status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw payment status values by frequency."""
    status_counts = profiling.value_counts(staging(spark, data_dir), "payment_status")
    return rank(status_counts, [], "total_rows", descending=True)


def profile_uncastable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quantities that cannot be parsed as integers."""
    staging_df = staging(spark, data_dir)
    return profiling.find_uncastable_values(
        staging_df, "order_id", "quantity", parse_integer
    )


def profile_nonstandard_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices that are not formatted as plain numbers."""
    return profiling.find_nonstandard_money_values(
        staging(spark, data_dir), "order_id", "unit_price"
    )


def profile_percent_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the discounts that contain a percent sign."""
    return profiling.find_percent_symbol_values(
        staging(spark, data_dir), "order_id", "discount_pct"
    )


def profile_format_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all quantities, prices and discounts with nonstandard formatting."""
    return profiling.find_format_problems(staging(spark, data_dir))


def profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: nulls, blanks, padding, distinct values, length and mode."""
    return profiling.profile_columns(staging(spark, data_dir))


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw date and number formats and identify those that fail to parse."""
    columns = ("order_date", "quantity", "unit_price", "discount_pct", "shipping_cost")
    parsers = {name: PARSERS[name] for name in columns}
    return profiling.profile_value_formats(staging(spark, data_dir), parsers)


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality and the distinct row count without shuffling rows."""
    return sketches.approx_distinct_counts(staging(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, customers and products that account for more than 1% of the rows."""
    columns = ("order_id", "customer_id", "product_name")
    return sketches.frequent_values(staging(spark, data_dir), columns)
