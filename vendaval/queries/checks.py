"""Data quality reports, validation checks and reconciliations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import cleaning, marts, quality, reconciliation
from vendaval.operators.quality import ExpectedCounts
from vendaval.plans import layers
from vendaval.plans.concurrent import run_concurrently, save_results
from vendaval.queries.common import (
    ACCEPTANCE_COUNTS,
    fact_rows,
    create_scratch_warehouse,
    staging,
    create_warehouse_with_fact,
)
from vendaval.queries.fact import type_sales_rows
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import materialize


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the data quality report for the staging and fact tables and return its counts."""
    raw = staging(spark, data_dir)
    warehouse = create_warehouse_with_fact(raw)
    sections = layers.build_quality_report(
        warehouse, raw, layers.compute_metrics(warehouse)
    )
    return quality.quality_overview(save_results(warehouse, "quality", sections))


def validate_warehouse(
    spark: SparkSession, data_dir: str, expected: ExpectedCounts = ACCEPTANCE_COUNTS
) -> DataFrame:
    """Save the final validation report for staging, fact and marts and return its check results."""
    warehouse = create_warehouse_with_fact(staging(spark, data_dir))
    layers.store_marts(warehouse)
    sections = layers.build_validation_report(
        warehouse, layers.compute_metrics(warehouse), expected
    )
    return reconciliation.validation_overview(
        save_results(warehouse, "validation", sections)
    )


def assert_fact_metrics(
    spark: SparkSession,
    data_dir: str,
    expected: ExpectedCounts = ACCEPTANCE_COUNTS,
    enforce: bool = False,
) -> DataFrame:
    """Compare the fact table's row, revenue-eligible row and month counts with `expected`.

    With `enforce`, the fact table is stored and the first mismatch fails the run.
    """
    if enforce:
        warehouse = create_warehouse_with_fact(staging(spark, data_dir))
        summary = layers.check_fact(
            warehouse, layers.compute_metrics(warehouse), expected
        )
    else:
        summary = marts.fact_summary(fact_rows(spark, data_dir))
    return quality.metric_checks(summary, expected)


def dq_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each cleaning stage: raw, deduplicated, valid and revenue-eligible."""
    return quality.staging_funnel(staging(spark, data_dir))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the archive's required columns."""
    return quality.count_nulls(read_input(spark, data_dir, "sales_archive"))


def dq_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range quantities, prices, discounts and shipping costs in the archive."""
    return quality.count_range_violations(read_input(spark, data_dir, "sales_archive"))


def dq_value_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by payment status and return flag, before and after validation."""
    return quality.count_valid_rows_by_status(type_sales_rows(spark, data_dir))


def dq_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows whose quantity or date cannot be parsed, with the rejection reason."""
    return quality.find_conversion_rejects(staging(spark, data_dir))


def dq_checklist(
    spark: SparkSession, data_dir: str, expected: ExpectedCounts = ACCEPTANCE_COUNTS
) -> DataFrame:
    """Compare data quality check results for the fact rows and the unvalidated typed rows."""
    return quality.build_pre_post_filter_checklist(staging(spark, data_dir), expected)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mart revenue with the fact table after a feed merge refreshes only two marts."""
    original_fact, merged_fact = _fact_before_and_after_feed(spark, data_dir)
    mart_sources = [
        (marts.MONTHLY_SALES, merged_fact),
        (marts.CATEGORY_SALES, merged_fact),
        (marts.PRODUCT_SALES, original_fact),
        (marts.REGION_CHANNEL_SALES, original_fact),
    ]
    store_mart = partial(layers.store_mart, create_scratch_warehouse(spark))
    tables = run_concurrently(
        spark, (partial(store_mart, mart, fact) for mart, fact in mart_sources)
    )
    stored_marts = {mart.name: table for (mart, _), table in zip(mart_sources, tables)}
    return reconciliation.reconcile_totals(merged_fact, stored_marts)


def reconcile_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the returns mart built from staging with the return rates after the feed merge."""
    original_fact, merged_fact = _fact_before_and_after_feed(spark, data_dir)
    returns_mart = layers.store_mart(
        create_scratch_warehouse(spark), marts.CATEGORY_RETURNS, original_fact
    )
    return reconciliation.reconcile_return_rates(merged_fact, returns_mart)


def reconcile_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart from staging and find the rows that are stale after the feed merge."""
    original_fact, merged_fact = _fact_before_and_after_feed(spark, data_dir)
    product_mart = layers.store_mart(
        create_scratch_warehouse(spark), marts.PRODUCT_SALES, original_fact
    )
    return reconciliation.find_mismatched_rows(
        marts.PRODUCT_SALES, product_mart, merged_fact
    )


def _fact_before_and_after_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed = read_input(spark, data_dir, "sales_feed")
    merged_fact = cleaning.build_merged_fact(staging(spark, data_dir), feed)
    merged_fact = materialize(merged_fact.select(*marts.MART_INPUTS, "is_staged"))
    return merged_fact.filter("is_staged"), merged_fact
