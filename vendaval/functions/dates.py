"""Date and timestamp expressions that do not depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def order_month() -> Column:
    """Return `order_date` truncated to the month and aliased as `order_month`."""
    return month_start("order_date").alias("order_month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_from_unix_date(F.round(days).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp for the start of `day` in UTC."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by clock changes such as DST."""
    return F.timestamp_micros(
        F.unix_micros(instant) + offset // timedelta(microseconds=1)
    )


def is_elapsed_between(
    start: str, end: str, min_duration: timedelta, max_duration: timedelta
) -> Column:
    """Check whether the elapsed time is within the inclusive bounds, unaffected by DST changes."""
    bounds = (
        duration // timedelta(microseconds=1)
        for duration in (min_duration, max_duration)
    )
    return (F.unix_micros(end) - F.unix_micros(start)).between(*bounds)
