"""Daily message counts, overall and per sender, with missing dates filled with zero."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.frames import constant_rows, union_all
from vendaval.functions.aggregates import sum_or_zero


def daily_volumes(
    deliveries: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Sum `checked_rows` across senders for each day of the period, with 0 for missing days."""
    start = constant_rows(
        deliveries.sparkSession, [{"since": F.lit(first_day).cast("date")}]
    )
    return _fill_missing_days(deliveries, start, last_day, [])


def sender_volumes(deliveries: DataFrame, last_day: date | None) -> DataFrame:
    """Return each sender's daily `checked_rows` since its first delivery, with its `usual_rows`.

    `usual_rows` is the median of the non-zero days, so a long outage does not lower the baseline.
    """
    start_dates = deliveries.groupBy("source_system").agg(
        F.min("delivery_date").alias("since")
    )
    median_rows = F.median(F.nullif("checked_rows", F.lit(0))).over(
        Window.partitionBy("source_system")
    )
    return _fill_missing_days(
        deliveries, start_dates, last_day, ["source_system"]
    ).withColumn("usual_rows", median_rows)


def chernoff_bound(observed: Column, expected: Column) -> Column:
    """Return the Chernoff bound on the tail probability of `observed`, for `expected` > 0."""
    return F.exp(
        observed
        - expected
        - F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
    )


def _fill_missing_days(
    deliveries: DataFrame,
    start_dates: DataFrame,
    last_day: date | None,
    group_cols: list[str],
) -> DataFrame:
    end = F.lit(last_day).cast("date")
    days = F.explode(F.sequence(F.unix_date("since"), F.unix_date(end))).alias("day")
    calendar = start_dates.filter(F.col("since") <= end).select(*group_cols, days)
    calendar = calendar.withColumn("delivery_date", F.date_from_unix_date("day"))
    row_count = sum_or_zero("checked_rows").alias("checked_rows")
    return (
        union_all([deliveries, calendar])
        .groupBy("delivery_date", *group_cols)
        .agg(row_count)
    )
