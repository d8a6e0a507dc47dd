"""Fit each model, save it with its evaluation metrics and return its predictions.

Models evaluated on a time-based holdout are trained only on sales dated before `cutoff`.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.models import (
    categories,
    discounts,
    forecast,
    recommendations,
    returns,
    segments,
    validation_rules,
)
from vendaval.operators import cleaning
from vendaval.operators.customers import filter_identified_sales
from vendaval.queries.common import fact_rows, create_scratch_warehouse, staging
from vendaval.queries.fact import type_sales_rows
from vendaval.schema import PRODUCT_KEY
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

CUTOFF = date(2024, 10, 1)

logger = logging.getLogger(__name__)


def predict_order_returns(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the return probability of each order dated on or after `cutoff`."""
    warehouse = create_scratch_warehouse(spark)
    order_features = materialize(
        returns.build_order_features(fact_rows(spark, data_dir))
    )
    model_path = f"{warehouse.root}/_models/returns"
    returns.fit(order_features, before=cutoff).save(model_path)
    holdout_orders = order_features.filter(F.col("order_date") >= cutoff)
    scores = returns.score(LogisticRegressionModel.load(model_path), holdout_orders)
    stored_scores = warehouse.replace("return_scores", scores)
    _save_metrics(warehouse, "return_model_quality", returns.evaluate(stored_scores))
    return stored_scores


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily revenue per category and return it alongside the actuals."""
    warehouse = create_scratch_warehouse(spark)
    daily_forecast = forecast.forecast_revenue(fact_rows(spark, data_dir), cutoff)
    stored_forecast = warehouse.replace("revenue_forecast", daily_forecast)
    _save_metrics(
        warehouse, "revenue_forecast_errors", forecast.evaluate(stored_forecast)
    )
    return stored_forecast


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identified customers into five segments by recency, frequency and monetary value."""
    customer_features = segments.build_customer_features(fact_rows(spark, data_dir))
    model = create_scratch_warehouse(spark).replace(
        "segment_model", segments.fit(customer_features)
    )
    return segments.assign(model, customer_features)


def fit_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units sold for each category."""
    return discounts.discount_response(fact_rows(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten previously unpurchased products to each identified customer."""
    warehouse = create_scratch_warehouse(spark)
    is_before_cutoff = F.col("order_date") < cutoff
    sales = filter_identified_sales(fact_rows(spark, data_dir))
    sales = materialize(sales.select("customer_id", "order_date", *PRODUCT_KEY))
    purchases = recommendations.get_distinct_purchases(sales.filter(is_before_cutoff))
    model = recommendations.build_popularity_model(purchases)
    stored_recommendations = warehouse.replace(
        "recommendations", recommendations.recommend(purchases, model)
    )
    hit_metrics = recommendations.evaluate(
        stored_recommendations, purchases, model, sales.filter(~is_before_cutoff)
    )
    _save_metrics(warehouse, "recommendation_hits", hit_metrics)
    return stored_recommendations


def infer_product_category(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a category for every product name, to label new products and uncategorized lines."""
    warehouse = create_scratch_warehouse(spark)
    is_valid = cleaning.is_valid()
    is_before_cutoff = F.col("order_date") < cutoff
    label_counts = materialize(
        type_sales_rows(spark, data_dir)
        .filter(F.isnotnull("product_name"))
        .groupBy(
            *PRODUCT_KEY, is_valid.alias("is_valid"), is_before_cutoff.alias("is_past")
        )
        .agg(F.count("*").alias("lines"))
    )
    valid_labels = label_counts.filter("is_valid")
    model = warehouse.replace(
        "category_model", categories.fit(valid_labels.filter("is_past"))
    )
    uncategorized_count = F.sum(
        F.when(F.isnull("product_category"), F.col("lines")).otherwise(0)
    )
    product_names = label_counts.groupBy("product_name").agg(
        uncategorized_count.alias("uncategorized_rows")
    )
    predictions = warehouse.replace(
        "predicted_categories", categories.predict(model, product_names)
    )
    _save_metrics(
        warehouse,
        "category_model_quality",
        categories.evaluate(predictions, valid_labels),
    )
    return predictions.select(
        "product_name", "is_new", "uncategorized_rows", "predicted_category"
    )


def suggest_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn validation rules from staging and report each rule's results on the feed deliveries."""
    warehouse = create_scratch_warehouse(spark)
    feed = read_input(spark, data_dir, "sales_feed")
    learned_rules = validation_rules.learn_rules(staging(spark, data_dir))
    rules = warehouse.replace("learned_rules", learned_rules)
    checks = warehouse.replace(
        "delivery_checks", validation_rules.check_deliveries(rules, feed)
    )
    return validation_rules.build_rule_report(rules, checks)


def _save_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Save and log evaluation metrics. Collects to the driver, so expects only a few rows."""
    for row in warehouse.replace(name, metrics).collect():
        logger.info("%s: %s", name, row.asDict())
