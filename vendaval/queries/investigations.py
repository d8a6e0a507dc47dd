"""Queries for diagnosing bad records, their root causes and their revenue impact."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import (
    audits,
    cleaning,
    corrections,
    matching,
    quarantine,
    sampling,
)
from vendaval.plans import rejects
from vendaval.queries.common import fact_rows, create_scratch_warehouse, staging
from vendaval.sources.inputs import read_input


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each raw row rejected during cleaning, with all the validation rules it fails."""
    return rejects.store_quarantine(
        create_scratch_warehouse(spark), staging(spark, data_dir)
    )


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined sales with a day-first date, a '2.0'-style quantity or 'canceled'."""
    warehouse = create_scratch_warehouse(spark)
    rejects.store_quarantine(warehouse, staging(spark, data_dir))
    return rejects.repair_quarantine(warehouse)


def rule_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per validation rule and cause: missing, unparseable or out of range."""
    return quarantine.rule_failure_summary(
        quarantine.parse_distinct_records(staging(spark, data_dir))
    )


def find_hidden_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-counted sales whose raw rows differ only in whitespace, case or format."""
    return audits.hidden_duplicates(fact_rows(spark, data_dir))


def audit_misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid sales whose price or discount was likely misparsed, with the corrected revenue."""
    return audits.find_misparsed_numbers(staging(spark, data_dir))


def build_corrected_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with repairs, corrected number parsing and deduplication after cleaning."""
    return corrections.build_corrected_fact(staging(spark, data_dir))


def report_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in reported monthly revenue under the corrected cleaning rules."""
    return corrections.compute_cleaning_impact(staging(spark, data_dir))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that split mart groups but differ only in case, accents or spacing."""
    return matching.spelling_variants(fact_rows(spark, data_dir))


def find_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting date, customer, region, channel or status values."""
    return audits.order_conflicts(fact_rows(spark, data_dir))


def find_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales priced ten times above or below their product's median."""
    return audits.price_outliers(fact_rows(spark, data_dir))


def detect_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the feed and the loaded historical data."""
    feed_fact = cleaning.build_fact(read_input(spark, data_dir, "sales_feed"))
    return audits.compute_distribution_drift(fact_rows(spark, data_dir), feed_fact)


def sample_orders_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of 20 orders per region and channel, with weights."""
    return sampling.draw_audit_sample(fact_rows(spark, data_dir), seed=seed)


def cluster_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by clustering IDs transitively linked by name and state."""
    return matching.cluster_customer_ids(fact_rows(spark, data_dir))


def cluster_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled product names under their canonical product."""
    return matching.cluster_product_names(fact_rows(spark, data_dir))
