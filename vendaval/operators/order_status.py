"""Late-arriving order updates: payments, cancellations and returns.

Status and return flag change independently. Each takes the update with the latest `changed_at`,
with ties broken by the greatest `update_id`. Using a max aggregate avoids a sort, reduces heavily
updated orders before the shuffle, and is unaffected by arrival order or redelivery.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.frames import alias_columns, explode_rows
from vendaval.functions.dates import order_month, utc_midnight
from vendaval.functions.money import money_or_zero
from vendaval.operators import cleaning
from vendaval.schema import MONEY_TYPE

STATUS_FIELDS = ("payment_status", "returned")


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse the updates and record the rejection reason for invalid ones in `problem`.

    An unknown status counts as no change. The original text is preserved in the struct `raw`.
    """
    typed = cleaning.type_rows(updates, ["order_id", *STATUS_FIELDS], keep_raw=True)
    valid_status = F.when(cleaning.passes("payment_status"), F.col("payment_status"))
    error = (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("changed_at"), "missing_changed_at")
        .when(F.isnull("payment_status") & F.isnull("returned"), "no_usable_change")
    )
    return typed.withColumn("payment_status", valid_status).withColumn("problem", error)


def filter_valid_updates(typed_updates: DataFrame) -> DataFrame:
    """Keep the typed updates that passed validation."""
    return typed_updates.filter(F.isnull("problem")).drop("problem", "raw")


def latest_field_value(field: str, condition: Column | None = None) -> Column:
    """Aggregate updates to a field's latest non-null value, optionally filtered by `condition`."""
    sets_field = (
        F.isnotnull(field) if condition is None else condition & F.isnotnull(field)
    )
    return F.max_by(field, F.when(sets_field, F.struct("changed_at", "update_id")))


def get_current_status(updates: DataFrame) -> DataFrame:
    """Return each order's latest status and return flag from valid updates; null if never set."""
    return updates.groupBy("order_id").agg(
        *(latest_field_value(field).alias(field) for field in STATUS_FIELDS),
        F.max("changed_at").alias("last_changed_at"),
        F.count("*").alias("update_count"),
    )


def compute_restated_revenue(
    fact: DataFrame, updates: DataFrame, closing_dates: Sequence[date]
) -> DataFrame:
    """Compute monthly recognized revenue as of the start of each closing date, in UTC.

    The fact is aggregated to one row per order and month, with the revenue that would be recognized
    under each combination of overridden fields. A single join then covers all closing dates.
    """
    is_paid = F.col("payment_status") == "paid"
    not_returned = ~F.col("returned")
    revenue = F.col("net_revenue")
    orders = fact.groupBy("order_id", order_month()).agg(
        F.sum(F.when(is_paid & not_returned, revenue)).alias("as_sold"),
        F.sum(F.when(not_returned, revenue)).alias("if_paid"),
        F.sum(F.when(is_paid, revenue)).alias("if_kept"),
        F.sum(revenue).alias("if_paid_and_kept"),
    )
    as_of_values = {
        f"{field}_{index}": latest_field_value(
            field, F.col("received_at") < utc_midnight(closing_date)
        )
        for index, closing_date in enumerate(closing_dates)
        for field in STATUS_FIELDS
    }
    overrides = (
        filter_valid_updates(parse_updates(updates))
        .groupBy("order_id")
        .agg(*alias_columns(as_of_values))
    )

    def recognized_revenue_as_of(index: int) -> Column:
        status, returned = (F.col(f"{field}_{index}") for field in STATUS_FIELDS)
        return (
            F.when((status != "paid") | returned, None)
            .when(status.isNotNull() & returned.isNotNull(), F.col("if_paid_and_kept"))
            .when(status.isNotNull(), F.col("if_paid"))
            .when(returned.isNotNull(), F.col("if_kept"))
            .otherwise(F.col("as_sold"))
        )

    # The baseline snapshot, before any updates, has a null closing date and sorts first.
    snapshots = [{"closing_date": None, "recognized": F.col("as_sold")}] + [
        {"closing_date": closing_date, "recognized": recognized_revenue_as_of(index)}
        for index, closing_date in enumerate(closing_dates)
    ]
    recognized = F.col("recognized_net_revenue")
    previous = F.lag(recognized).over(
        Window.partitionBy("order_month").orderBy("closing_date")
    )
    return (
        orders.join(overrides, "order_id", "left")
        .select("order_month", explode_rows(snapshots))
        .groupBy("closing_date", "order_month")
        .agg(
            money_or_zero(F.sum("recognized")).alias("recognized_net_revenue"),
            F.count("recognized").alias("eligible_order_count"),
        )
        .withColumn("restatement", (recognized - previous).cast(MONEY_TYPE))
        .filter(F.isnotnull("closing_date"))
    )
