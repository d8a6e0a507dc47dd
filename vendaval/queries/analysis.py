"""Sales analyses that cannot be computed from the marts alone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import baskets, customers, rankings, sketches, trends
from vendaval.queries.common import fact_rows, create_scratch_warehouse
from vendaval.queries.fact import recognize_revenue


def report_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category revenue month over month and year over year, including archived sales."""
    sales = fact_rows(spark, data_dir).unionByName(recognize_revenue(spark, data_dir))
    return trends.monthly_growth(sales)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and exact order counts by month, category, region and channel."""
    return trends.sales_cube(fact_rows(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 7-day revenue, and 28-day order and customer counts, by region."""
    return trends.rolling_daily_sales(fact_rows(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue bridge from gross sales to recognized revenue per month and category."""
    return trends.revenue_bridge(fact_rows(spark, data_dir))


def detect_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Flag days when a channel's revenue deviates sharply from its day-of-week baseline."""
    return trends.find_revenue_anomalies(
        fact_rows(spark, data_dir), first_day, last_day
    )


def top_products_per_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per region and month."""
    return rankings.top_products_per_region_month(fact_rows(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return rankings.classify_products_abc(fact_rows(spark, data_dir))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each region and month, with order count, order value and returns."""
    return rankings.salesperson_ranking(fact_rows(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every identified customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(fact_rows(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(fact_rows(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.compute_pair_affinity(fact_rows(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return baskets.find_frequent_itemsets(fact_rows(spark, data_dir))


def approx_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per month and category, then roll up approximate order and customer counts."""
    order_sketches = sketches.build_order_sketches(fact_rows(spark, data_dir))
    return sketches.roll_up_sketches(
        create_scratch_warehouse(spark).replace("order_summaries", order_sketches)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per category."""
    return sketches.order_value_quantiles(fact_rows(spark, data_dir))
