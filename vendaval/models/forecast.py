"""Daily revenue forecasts per category: a recent level multiplied by weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.money import money_sum
from vendaval.operators.trends import daily_revenue
from vendaval.sources.scratch import materialize

BASELINE_DAYS = 56
LEVEL_DAYS = 112
PATTERN_DAYS = 364


def forecast_revenue(fact: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Forecast `horizon_days` days from `start` using only earlier sales, and include actuals.

    Weekday seasonality is pooled across categories, since small ones have too few sales to estimate
    their own. A category's level is the median of its recent deseasonalized daily revenue: the
    median minimizes absolute error and is robust to promotions and outages. The `baseline` is the
    simple mean of the last eight weeks.
    """
    day = F.col("order_date")
    revenue = F.col("net_revenue")
    daily = materialize(
        fact.groupBy("product_category", day).agg(
            money_sum(revenue).alias("net_revenue")
        )
    )
    history = daily.filter(day < start)
    daily_with_history = daily.join(
        history.select("product_category").distinct(), "product_category"
    )
    calendar = daily_revenue(
        daily_with_history,
        "product_category",
        start - timedelta(LEVEL_DAYS),
        start + timedelta(horizon_days - 1),
    ).withColumn("weekday", F.dayofweek(day))

    category_window = Window.partitionBy("product_category")
    factor = F.col("factor")
    in_baseline = day.between(start - timedelta(BASELINE_DAYS), start - timedelta(1))
    baseline = (
        F.sum(F.when(in_baseline, revenue)).over(category_window).cast("double")
        / BASELINE_DAYS
    )
    level = F.median(F.when(day < start, F.try_divide(revenue, factor))).over(
        category_window
    )
    return (
        calendar.join(
            F.broadcast(_weekday_seasonality(history, start)), "weekday", "left"
        )
        .select(
            "product_category",
            day.alias("forecast_date"),
            revenue.alias("actual_net_revenue"),
            baseline.alias("baseline"),
            F.coalesce(level * factor, F.lit(0.0)).alias("forecast"),
        )
        .filter(F.col("forecast_date") >= start)
    )


def evaluate(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecast.agg(
        *(
            F.sum(F.abs(F.col(name) - F.col("actual_net_revenue"))).alias(
                f"{name}_absolute_error"
            )
            for name in ("forecast", "baseline")
        )
    )


def _weekday_seasonality(history: DataFrame, start: date) -> DataFrame:
    """Return the median total daily revenue for each weekday (at most seven rows)."""
    return (
        history.filter(F.col("order_date") >= start - timedelta(PATTERN_DAYS))
        .groupBy("order_date")
        .agg(F.sum("net_revenue").cast("double").alias("revenue"))
        .groupBy(F.dayofweek("order_date").alias("weekday"))
        .agg(F.median("revenue").alias("factor"))
    )
