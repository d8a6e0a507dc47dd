"""Estimate the effect of discounts on quantity sold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def discount_response(fact: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on the discount fraction for each category.

    Estimates are null if a category has too few rows or either variable is constant. All categories
    are fitted in one aggregation, using moments that are partially aggregated before the shuffle.
    """
    log_quantity = F.log("quantity")
    discount = F.col("discount_pct").cast("double")
    estimators = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    can_fit = (
        (F.count("*") >= min_rows)
        & _has_variance("discount_pct")
        & _has_variance("quantity")
    )
    return (
        fact.withColumns({"units": log_quantity, "discount": discount})
        .groupBy("product_category")
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                F.when(can_fit, fn("units", "discount")).alias(name)
                for name, fn in estimators.items()
            ),
        )
    )


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)
