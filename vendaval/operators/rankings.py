"""Rankings of products and salespeople by net revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import rank, running_sums, top_n_per_group
from vendaval.functions.money import money_sum, safe_divide
from vendaval.operators.marts import average_ticket, aggregate_sales
from vendaval.operators.reports import product_ranking_order
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY
from vendaval.sources.scratch import materialize

REGION_MONTH = ["order_month", "region"]


def top_products_per_region_month(fact_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N products by revenue per region and month, with their revenue share."""
    measures = ["net_revenue", "order_count", "quantity_sold"]
    products_df = materialize(
        aggregate_sales(fact_df, [*REGION_MONTH, *PRODUCT_KEY], measures)
    )
    totals_df = products_df.groupBy(REGION_MONTH).agg(
        money_sum("net_revenue").alias("total")
    )
    revenue_share = safe_divide(F.col("net_revenue"), F.col("total")).alias(
        "revenue_share"
    )
    return (
        top_n_per_group(products_df, REGION_MONTH, product_ranking_order(), top_n)
        .join(totals_df, REGION_MONTH)
        .select(*REGION_MONTH, "place", *PRODUCT_KEY, *measures, revenue_share)
    )


def classify_products_abc(
    fact_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share.

    Classification uses only the revenue of higher-ranked products, so the product that crosses a
    threshold stays in the higher class.
    """
    sum_inputs = {"place": F.lit(1), "cumulative": F.col("net_revenue")}
    products_df = fact_df.groupBy(*PRODUCT_KEY).agg(
        money_sum("net_revenue").alias("net_revenue")
    )
    ranked_df = running_sums(products_df, [], product_ranking_order(), sum_inputs)
    cumulative = F.col("cumulative").cast(MONEY_TYPE)
    total = F.col("cumulative_total").cast(MONEY_TYPE)
    prior_sum_x100 = (cumulative - F.col("net_revenue")) * 100
    abc_class = F.when(prior_sum_x100 < total * a_percent, "A").when(
        prior_sum_x100 < total * b_percent, "B"
    )
    return ranked_df.select(
        *PRODUCT_KEY,
        "net_revenue",
        "place",
        cumulative.alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def salesperson_ranking(fact_df: DataFrame) -> DataFrame:
    """Rank salespeople by revenue within each region and month; ties get the same rank."""
    salespeople_df = aggregate_sales(
        fact_df.filter(F.isnotnull("salesperson")),
        [*REGION_MONTH, "salesperson"],
        ["net_revenue", "recognized_net_revenue", "order_count", "returned_orders"],
    ).withColumn("average_ticket", average_ticket())
    return rank(salespeople_df, REGION_MONTH, "net_revenue", descending=True)
