"""Queries that build the five marts and answer the six business questions."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import marts, quality, reconciliation, reports
from vendaval.plans import layers, report
from vendaval.plans.concurrent import save_results
from vendaval.queries.common import (
    ACCEPTANCE_COUNTS,
    fact_rows,
    create_scratch_warehouse,
    staging,
    create_warehouse_with_fact,
)


def agg_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store net and recognized revenue, orders and eligible orders per month."""
    return _build_and_store_mart(marts.MONTHLY_SALES, spark, data_dir)


def agg_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue, order count and average ticket per category."""
    return _build_and_store_mart(marts.CATEGORY_SALES, spark, data_dir)


def agg_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue, order count and units sold per category and product."""
    return _build_and_store_mart(marts.PRODUCT_SALES, spark, data_dir)


def agg_region_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue and order count per region and channel."""
    return _build_and_store_mart(marts.REGION_CHANNEL_SALES, spark, data_dir)


def agg_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order return rate per category."""
    return _build_and_store_mart(marts.CATEGORY_RETURNS, spark, data_dir)


def build_sales_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five marts from one stored fact table and report their sizes and totals."""
    warehouse = create_warehouse_with_fact(staging(spark, data_dir))
    return reconciliation.summarize_marts(layers.store_marts(warehouse))


def report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts of loaded, duplicate, valid and revenue-eligible rows."""
    return reports.select_volume_counts(
        quality.staging_funnel(staging(spark, data_dir))
    )


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and order count per month."""
    return reports.monthly_revenue(
        marts.MONTHLY_SALES.build(fact_rows(spark, data_dir))
    )


def report_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue and report their average ticket."""
    return reports.category_ranking(
        marts.CATEGORY_SALES.build(fact_rows(spark, data_dir))
    )


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three products by revenue."""
    return reports.top_products(marts.PRODUCT_SALES.build(fact_rows(spark, data_dir)))


def report_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's revenue by channel."""
    region_channel_sales = marts.REGION_CHANNEL_SALES.build(fact_rows(spark, data_dir))
    return reports.region_channel_revenue(region_channel_sales)


def report_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by return rate."""
    return reports.return_rates(
        marts.CATEGORY_RETURNS.build(fact_rows(spark, data_dir))
    )


def answer_business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all six questions from stored tables, save each result and return them combined."""
    warehouse = create_warehouse_with_fact(staging(spark, data_dir))
    layers.store_marts(warehouse)
    answers = layers.answers(warehouse, layers.compute_metrics(warehouse))
    return reports.combine_answers(save_results(warehouse, "answer", answers))


def export_final_report(
    spark: SparkSession,
    data_dir: str,
    expected: quality.ExpectedCounts = ACCEPTANCE_COUNTS,
) -> DataFrame:
    """Save the answers and validation results as a report, and list its rows in report order."""
    warehouse = create_warehouse_with_fact(staging(spark, data_dir))
    layers.store_marts(warehouse)
    report.save_report(warehouse, expected)
    return report.read_report_outline(warehouse)


def _build_and_store_mart(
    mart: marts.Mart, spark: SparkSession, data_dir: str
) -> DataFrame:
    return layers.store_mart(
        create_scratch_warehouse(spark), mart, fact_rows(spark, data_dir)
    )
