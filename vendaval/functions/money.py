"""Exact revenue arithmetic.

Spark reduces the scale of a decimal product whose precision would exceed 38 digits. Operands are
cast to narrower types first to prevent this. A line item that overflows them (10^10 units, or 10^18
before discount) raises an error rather than being rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.schema import LINE_MONEY_TYPE, MONEY_TYPE


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price, preserving all nine decimal places."""
    product = quantity.cast("decimal(10,0)") * unit_price.cast("decimal(27,9)")
    return product.cast("decimal(27,9)")


def net_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Compute line revenue after discount, rounded half up to nine decimals and then to cents."""
    net_factor = (1 - discount.cast("decimal(10,9)")).cast("decimal(10,9)")
    unrounded_revenue = gross_amount(quantity, unit_price) * net_factor
    return unrounded_revenue.cast("decimal(28,9)").cast(LINE_MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Return the amount, or 0.00 if it is null."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def average_ticket(revenue: Column, orders: Column) -> Column:
    """Return the average order value rounded half up to cents, or null if there are no orders."""
    # Use integer division on cents, because a decimal quotient would be rounded twice.
    numerator = revenue * 200 + orders
    denominator = F.nullif(orders * 2, F.lit(0))
    cents = (numerator - numerator % denominator) / denominator
    return (cents / 100).cast(MONEY_TYPE)


def rate_pct(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimals in floating point."""
    return F.round(100 * F.try_divide(part, whole) * 100) / 100


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
