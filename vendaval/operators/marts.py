"""The five aggregate tables ("marts") that reports read instead of the fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import alias_columns, explode_rows
from vendaval.functions import money
from vendaval.functions.dates import month_start, order_month
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY

# Results of `aggregate_sales` for one fact table, keyed by grain.
GrainTotals = Mapping[tuple[str, ...], DataFrame]

# Additive measures, mapped to their source fact column and result type.
SUM_MEASURES = {
    "net_revenue": ("net_revenue", MONEY_TYPE),
    "recognized_net_revenue": ("recognized_net_revenue", MONEY_TYPE),
    "quantity_sold": ("quantity", "bigint"),
}
# Distinct order counts, mapped to the flag (if any) that must be true on at least one order line.
ORDER_COUNTS = {
    "order_count": None,
    "total_orders": None,
    "eligible_order_count": "is_revenue_eligible",
    "returned_orders": "returned",
}
# The fact columns needed to build the marts.
MART_INPUTS = (
    "order_id",
    "order_date",
    "region",
    "channel",
    *PRODUCT_KEY,
    *(column for column, _ in SUM_MEASURES.values()),
    *filter(None, ORDER_COUNTS.values()),
)


def aggregate_sales(
    fact: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the given SUM_MEASURES and exact ORDER_COUNTS per group.

    The grain may include `order_month`. Lines are pre-aggregated per order, which spreads a skewed
    group over all tasks, reduces large orders before the shuffle, and computes any number of
    distinct order counts in one pass.
    """
    amounts = {
        name: F.col(SUM_MEASURES[name][0]) for name in measures if name in SUM_MEASURES
    }
    flags = {name: _counts(name) for name in measures if name not in SUM_MEASURES}
    return merge_partial_aggregates(
        _aggregate_per_order(fact, grain, flags, amounts), grain, measures
    )


def compute_sales_delta(
    lines: DataFrame,
    in_old: Column,
    in_new: Column,
    grain: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the change in each `aggregate_sales` measure between two snapshots.

    `in_old` and `in_new` flag the lines in each snapshot. Only groups with an added or removed line
    are returned. `lines` must contain complete orders, so that a late-arriving line does not
    double-count its order.
    """
    sign = in_new.cast("tinyint") - in_old.cast("tinyint")
    amounts = {
        name: F.col(SUM_MEASURES[name][0]) * sign
        for name in measures
        if name in SUM_MEASURES
    }
    counts = [name for name in measures if name not in SUM_MEASURES]
    flags = {"is_touched": in_old != in_new}
    for name in counts:
        flags |= {
            name: _counts(name) & in_new,
            f"{name}_before": _counts(name) & in_old,
        }
    partials = _aggregate_per_order(lines, grain, flags, amounts).filter(
        "is_touched = 1"
    )
    deltas = partials.withColumns(
        {name: F.col(name) - F.col(f"{name}_before") for name in counts}
    )
    return merge_partial_aggregates(deltas, grain, measures)


def merge_partial_aggregates(
    partials: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial aggregates per group, preserving their types."""
    types = {
        name: SUM_MEASURES[name][1] if name in SUM_MEASURES else "bigint"
        for name in measures
    }
    return partials.groupBy(*grain).agg(
        *(F.sum(n).cast(dtype).alias(n) for n, dtype in types.items())
    )


def grain_columns(grain: Sequence[str]) -> list[Column]:
    """Return the expressions that group fact rows at the given grain."""
    return [order_month() if name == "order_month" else F.col(name) for name in grain]


def average_ticket() -> Column:
    return money.average_ticket(F.col("net_revenue"), F.col("order_count"))


def return_rate_pct() -> Column:
    return money.rate_pct(F.col("returned_orders"), F.col("total_orders"))


@dataclass(frozen=True)
class Mart:
    """An aggregate table definition: its grain and columns, including any derived `ratios`."""

    name: str
    description: str
    grain: tuple[str, ...]
    columns: tuple[str, ...]
    ratios: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        """The columns that are sums or counts."""
        return [name for name in self.columns if name not in self.ratios]

    def build(self, fact: DataFrame, totals: GrainTotals | None = None) -> DataFrame:
        """Build the mart from precomputed `totals` at this grain, falling back to `fact`."""
        if totals and self.grain in totals:
            return self.with_ratios(totals[self.grain])
        return self.with_ratios(aggregate_sales(fact, self.grain, self.measures))

    def with_ratios(self, aggregated: DataFrame) -> DataFrame:
        """Select the grain and measures from aggregated rows and add the ratio columns."""
        ratios = {name: ratio().alias(name) for name, ratio in self.ratios.items()}
        return aggregated.select(
            *self.grain, *(ratios.get(name, name) for name in self.columns)
        )


MONTHLY_SALES = Mart(
    "agg_monthly_sales",
    "one row per month",
    grain=("order_month",),
    columns=(
        "net_revenue",
        "order_count",
        "recognized_net_revenue",
        "eligible_order_count",
    ),
)
CATEGORY_SALES = Mart(
    "agg_category_sales",
    "one row per category",
    grain=("product_category",),
    columns=("net_revenue", "order_count", "average_ticket", "recognized_net_revenue"),
    ratios={"average_ticket": average_ticket},
)
PRODUCT_SALES = Mart(
    "agg_product_sales",
    "one row per category and product",
    grain=PRODUCT_KEY,
    columns=("net_revenue", "order_count", "quantity_sold", "recognized_net_revenue"),
)
REGION_CHANNEL_SALES = Mart(
    "agg_region_channel_sales",
    "one row per region and channel",
    grain=("region", "channel"),
    columns=("net_revenue", "order_count", "recognized_net_revenue"),
)
CATEGORY_RETURNS = Mart(
    "agg_category_returns",
    "one row per category",
    grain=("product_category",),
    columns=("total_orders", "returned_orders", "return_rate_pct"),
    ratios={"return_rate_pct": return_rate_pct},
)
MARTS = (
    MONTHLY_SALES,
    CATEGORY_SALES,
    PRODUCT_SALES,
    REGION_CHANNEL_SALES,
    CATEGORY_RETURNS,
)


def fact_summary(fact: DataFrame) -> DataFrame:
    """Summarize the fact table in one row: size, date range, months with sales and revenue."""
    return fact.agg(*alias_columns(summary_measures()))


def summary_measures() -> dict[str, Column]:
    """Return the `fact_summary` aggregates. Months are low-cardinality, so their set is small."""
    return {
        "total_rows": F.count("*"),
        "revenue_eligible_rows": F.count_if("is_revenue_eligible"),
        "min_order_date": F.min("order_date"),
        "max_order_date": F.max("order_date"),
        "total_months": F.size(F.collect_set(month_start("order_date"))).cast("bigint"),
        "total_net_revenue": money.money_sum("net_revenue"),
        "total_recognized_net_revenue": money.money_sum("recognized_net_revenue"),
    }


def _aggregate_per_order(
    lines: DataFrame,
    grain: Sequence[str],
    flags: Mapping[str, Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by group and order, setting each flag to 1 if it is true on any line, else 0.

    Amounts are assigned to a null order id in each group, so each task sums them map-side before
    the shuffle. That row's flags are evaluated as if the group's lines had no order id.
    """
    order_id = F.col("order_id")
    entries = [{"order_id": order_id, **dict.fromkeys(amounts)}]
    if amounts:
        entries.append({"order_id": None, **amounts})
    passthrough_columns = [name for name in lines.columns if name not in entries[0]]
    return (
        lines.select(*passthrough_columns, explode_rows(entries))
        .groupBy(*grain_columns(grain), order_id)
        .agg(
            *(F.bool_or(flag).cast("int").alias(name) for name, flag in flags.items()),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )


def _counts(measure: str) -> Column:
    """Return whether a line qualifies its order for the given ORDER_COUNTS measure."""
    flag = ORDER_COUNTS[measure]
    return F.isnotnull("order_id") & F.col(flag) if flag else F.isnotnull("order_id")
