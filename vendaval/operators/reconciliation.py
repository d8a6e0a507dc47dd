"""Reconciliation of stored marts against the fact table. Marts are keyed by table name."""

from collections.abc import Mapping
from decimal import Decimal
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import alias_columns, explode_rows, union_all
from vendaval.functions.money import money_or_zero, money_sum
from vendaval.operators import marts
from vendaval.operators.quality import check_status
from vendaval.schema import MONEY_TYPE

ONE_CENT = Decimal("0.01")
RATE_TOLERANCE = 0.01
REVENUE_COLUMNS = ("net_revenue", "recognized_net_revenue")

# Checks in report order. Each names a mart and the column whose sum must match the fact table.
TOTAL_CHECKS = {
    "monthly_net": (marts.MONTHLY_SALES, "net_revenue"),
    "category_net": (marts.CATEGORY_SALES, "net_revenue"),
    "product_net": (marts.PRODUCT_SALES, "net_revenue"),
    "region_channel_net": (marts.REGION_CHANNEL_SALES, "net_revenue"),
    "monthly_recognized": (marts.MONTHLY_SALES, "recognized_net_revenue"),
}


def reconcile_totals(
    fact_df: DataFrame, mart_dfs: Mapping[str, DataFrame], tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Reconcile each mart's total revenue against the fact table.

    A check passes only if the absolute difference is strictly below the tolerance, so a one-cent
    difference fails by default. An empty table sums to null and also fails.
    """
    revenue_dfs = [fact_df.select(*REVENUE_COLUMNS)] + [
        mart_dfs[mart.name].select(F.col(column).alias(check_name))
        for check_name, (mart, column) in TOTAL_CHECKS.items()
    ]
    checks = explode_rows(
        {
            "validation_order": position,
            "validation_name": check_name,
            "fact_value": F.col(column),
            "aggregate_value": F.col(check_name),
            "difference": (F.col(check_name) - F.col(column)).cast(MONEY_TYPE),
        }
        for position, (check_name, (_, column)) in enumerate(
            TOTAL_CHECKS.items(), start=1
        )
    )
    return (
        union_all(revenue_dfs)
        .agg(
            *(money_sum(name).alias(name) for name in (*REVENUE_COLUMNS, *TOTAL_CHECKS))
        )
        .select(checks)
        .select("*", check_status(F.abs("difference") < tolerance))
    )


def reconcile_return_rates(
    fact_df: DataFrame, returns_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Recompute the returns mart and compare it with the stored version by category.

    The default inner join drops unmatched categories; `how='full'` reports them as failures.
    """
    mart = marts.CATEGORY_RETURNS
    joined_df = returns_df.alias("aggregate").join(
        mart.build(fact_df).alias("recalculated"), list(mart.grain), how
    )

    def abs_diff(name: str) -> Column:
        return F.abs(F.col(f"aggregate.{name}") - F.col(f"recalculated.{name}"))

    counts_match = (abs_diff("total_orders") == 0) & (abs_diff("returned_orders") == 0)
    return joined_df.select(
        *mart.grain,
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in mart.columns
            for side in ("aggregate", "recalculated")
        ),
        check_status(counts_match & (abs_diff("return_rate_pct") < RATE_TOLERANCE)),
    ).orderBy(*mart.grain)


def find_mismatched_rows(
    mart: marts.Mart, stored_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Diff a stored revenue mart against a rebuild for 'missing', 'orphan' or 'different' rows."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*mart.grain, F.struct(*mart.measures).alias(alias))

    stored = F.col("stored")
    current = F.col("current")
    finding = (
        F.when(stored.isNull(), "missing")
        .when(current.isNull(), "orphan")
        .otherwise("different")
    )
    revenue_diff = money_or_zero(stored.net_revenue) - money_or_zero(
        current.net_revenue
    )
    columns = {
        "finding": finding,
        "stored_net_revenue": stored.net_revenue,
        "current_net_revenue": current.net_revenue,
        "stored_order_count": stored.order_count,
        "current_order_count": current.order_count,
        "difference": revenue_diff.cast(MONEY_TYPE),
    }
    return (
        pack_measures(stored_df, "stored")
        .join(pack_measures(mart.build(fact_df), "current"), list(mart.grain), "full")
        .filter(~stored.eqNullSafe(current))
        .select(*mart.grain, *alias_columns(columns))
    )


def summarize_marts(mart_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart's row count, expected grain and revenue totals, sorted by table name."""
    stored_marts = sorted(
        (mart for mart in marts.MARTS if mart.name in mart_dfs), key=attrgetter("name")
    )

    def build_summary_row(mart: marts.Mart) -> dict[str, object]:
        totals = {
            name: money_sum(
                F.col(mart.name)[name] if name in mart.columns else F.lit(None)
            )
            for name in REVENUE_COLUMNS
        }
        table_stats = {"table_name": mart.name, "row_count": F.count(mart.name)}
        return table_stats | {"expected_description": mart.description} | totals

    union_df = union_all(
        mart_dfs[mart.name].select(F.struct("*").alias(mart.name))
        for mart in stored_marts
    )
    return union_df.agg(explode_rows(map(build_summary_row, stored_marts)))


def validation_overview(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four final validation sections into one DataFrame of values and statuses."""
    null_col = F.lit(None)
    section_columns = {
        "checklist": (
            "validation_name",
            "actual_value",
            "expected_value",
            "validation_status",
        ),
        "totals": (
            "validation_name",
            "aggregate_value",
            "fact_value",
            "validation_status",
        ),
        "structure": ("table_name", "row_count", null_col, null_col),
        "return_rates": (
            "product_category",
            "aggregate_return_rate_pct",
            "recalculated_return_rate_pct",
            "validation_status",
        ),
    }
    casts = {
        name: F.col(name).cast(MONEY_TYPE)
        for name in ("actual_value", "expected_value")
    }
    return union_all(
        sections[section]
        .select(F.lit(section), *columns)
        .toDF("section", *section_columns["checklist"])
        .withColumns(casts)
        for section, columns in section_columns.items()
    )
