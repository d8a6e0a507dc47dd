"""The six standard business reports. Revenue includes pending, cancelled and returned sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.distributed.ordering import rank
from vendaval.frames import alias_columns, union_all
from vendaval.functions.dates import month_label
from vendaval.operators import marts
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY

LISTED_MEASURES = (
    "net_revenue",
    "recognized_net_revenue",
    "order_count",
    "returned_orders",
)


def product_ranking_order() -> list[Column]:
    """Return the sort order for product rankings: revenue descending, then name and category."""
    return [F.desc("net_revenue"), F.asc("product_name"), F.asc("product_category")]


def select_volume_counts(volume_df: DataFrame) -> DataFrame:
    """Select the raw, duplicate, valid and revenue-eligible row counts."""
    valid_rows = F.col("clean_rows").alias("valid_clean_rows")
    return volume_df.select(
        "raw_rows", "exact_duplicate_rows", valid_rows, "revenue_eligible_rows"
    )


def monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Return monthly revenue and order counts in chronological order."""
    return monthly.select("order_month", "net_revenue", "order_count").orderBy(
        "order_month"
    )


def category_ranking(categories: DataFrame) -> DataFrame:
    """Return categories sorted by descending revenue, with their average order value."""
    report_df = categories.select(
        "product_category", "net_revenue", "order_count", "average_ticket"
    )
    return report_df.orderBy(F.desc("net_revenue"), "product_category")


def top_products(products: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` products by overall revenue, with their rank in `place`."""
    top_df = products.orderBy(product_ranking_order()).limit(count)
    product_rank = F.row_number().over(Window.orderBy(product_ranking_order()))
    return top_df.select(
        product_rank.cast("bigint").alias("place"),
        *PRODUCT_KEY,
        "net_revenue",
        "order_count",
        "quantity_sold",
    )


def region_channel_revenue(pairs: DataFrame) -> DataFrame:
    """Return each region's channels sorted by descending revenue."""
    report_df = pairs.select("region", "channel", "net_revenue", "order_count")
    return report_df.orderBy("region", F.desc("net_revenue"), "channel")


def return_rates(returns: DataFrame) -> DataFrame:
    """Sort categories by descending return rate (the share of orders with a return)."""
    report_df = returns.select("product_category", *marts.CATEGORY_RETURNS.columns)
    return report_df.orderBy(F.desc("return_rate_pct"), "product_category")


def group_labels(grain: Sequence[str]) -> list[Column]:
    """Map up to two grouping keys to the string columns `label` and `sublabel` ('' if unused)."""
    keys = [
        month_label(F.col(key)) if key == "order_month" else F.col(key) for key in grain
    ]
    label, sublabel = [*keys, "", ""][:2]
    return alias_columns({"label": label, "sublabel": sublabel})


def combine_answers(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six reports in long format: question number, group, metric, rank and value."""

    def normalize_report(
        question_id: int,
        report_name: str,
        grain: Sequence[str],
        sort_key: Column,
        tiebreaker: Column | str = "",
        partition_by: Column | str = "",
    ) -> DataFrame:
        metrics = [
            name
            for name in reports[report_name].columns
            if name not in (*grain, "place")
        ]
        values = F.array(*(F.col(name).cast(MONEY_TYPE) for name in metrics))
        columns = {
            "question": question_id,
            "within": partition_by,
            "standing": F.struct(
                *alias_columns(
                    {"ahead": sort_key.cast(MONEY_TYPE), "tie_break": tiebreaker}
                )
            ),
            "metrics": F.map_from_arrays(F.lit(metrics), values),
        }
        return reports[report_name].select(
            *group_labels(grain), *alias_columns(columns)
        )

    category = "product_category"
    revenue = F.col("net_revenue")
    union_df = union_all(
        [
            normalize_report(9, "volume", [], F.lit(0)),
            normalize_report(
                10, "monthly_revenue", ["order_month"], F.unix_date("order_month")
            ),
            normalize_report(11, "category_ranking", [category], -revenue),
            normalize_report(12, "top_products", PRODUCT_KEY, F.col("place")),
            normalize_report(
                13,
                "region_channel",
                ["region", "channel"],
                -revenue,
                partition_by=F.col("region"),
            ),
            normalize_report(
                14,
                "return_rates",
                [category],
                -F.col("return_rate_pct"),
                F.col(category),
            ),
        ]
    )
    return (
        rank(union_df, ["question", "within"], "standing", descending=False)
        .select("*", F.explode("metrics").alias("metric", "value"))
        .select("question", "label", "sublabel", "metric", "place", "value")
    )


def union_marts(
    mart_dfs: Mapping[str, DataFrame], columns: Sequence[str] = LISTED_MEASURES
) -> DataFrame:
    """Union all five marts, filling any `columns` missing from a mart with null."""
    union_df = union_all(
        mart_dfs[mart.name]
        .withColumnRenamed("total_orders", "order_count")
        .select(F.lit(mart.name).alias("table_name"), *group_labels(mart.grain), "*")
        for mart in marts.MARTS
    )
    return union_df.select("table_name", "label", "sublabel", *columns)
