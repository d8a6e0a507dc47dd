"""Product recommendations based on each customer's category affinity.

The probability that a customer buys a product is modelled as their share of purchases in its
category times the product's share of that category. Customer shares are smoothed towards the global
distribution, so a customer with a single purchase mostly gets best sellers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import running_sums, top_n_per_group
from vendaval.distributed.skew import lookup_join
from vendaval.frames import explode_rows, combine_summaries, union_all
from vendaval.functions.aggregates import max_by_weight
from vendaval.sources.scratch import materialize

# Weight of the global prior, as a pseudo-count of purchases.
PRIOR_PURCHASES = 4
# Sentinel `shelf` value for the store-wide ranking. Real categories are never blank.
ALL_CATEGORIES = ""
PURCHASE_KEY = ["customer_id", "product_name"]


def get_distinct_purchases(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchased product, with one category it was sold in."""
    return materialize(
        sales.groupBy(PURCHASE_KEY).agg(F.min("product_category").alias("category"))
    )


def build_popularity_model(purchases: DataFrame) -> DataFrame:
    """Compute each product's `position` and `share` by buyer count, per category and store-wide."""
    products = (
        purchases.groupBy("product_name", "category")
        .count()
        .groupBy("product_name")
        .agg(
            max_by_weight("category", "count").alias("category"),
            F.sum("count").alias("buyers"),
        )
        .withColumn("shelf", F.explode(F.array("category", F.lit(ALL_CATEGORIES))))
    )
    sums = {"position": F.lit(1), "sum": F.col("buyers")}
    ranked = running_sums(products, ["shelf"], [F.desc("buyers"), "product_name"], sums)
    share = (F.col("buyers") / F.col("sum_total")).alias("share")
    store_share = (F.col("buyers") / purchases.count()).alias("store_share")
    return materialize(
        ranked.select("shelf", "position", "product_name", share, store_share)
    )


def recommend(purchases: DataFrame, model: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's `top_n` highest-scoring unpurchased products.

    Customers are not scored against the whole catalogue. The ranking within a `shelf` is the same
    for everyone, so the candidates are the first `top_n` + `owned` products of each category the
    customer has purchased from and of the store-wide ranking.
    """
    category_purchases = lookup_join(
        purchases, _get_product_categories(model), ["product_name"]
    ).select(
        "customer_id",
        explode_rows([{"shelf": F.col("shelf")}, {"shelf": ALL_CATEGORIES}]),
    )
    return _top_unpurchased_products(purchases, model, category_purchases, top_n)


def recommend_best_sellers(
    purchases: DataFrame, model: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's unpurchased products with the most buyers overall, as a baseline."""
    return _top_unpurchased_products(
        purchases, model, purchases.withColumn("shelf", F.lit(ALL_CATEGORIES)), top_n
    )


def evaluate(
    recommendations: DataFrame,
    purchases: DataFrame,
    model: DataFrame,
    holdout_sales: DataFrame,
) -> DataFrame:
    """Return one row with hit counts for the model and the `recommend_best_sellers` baseline.

    The test set is the known customers who bought a product for the first time in `holdout_sales`.
    A customer counts as a hit if any such product was recommended to them.
    """
    new_purchases = materialize(
        holdout_sales.select(PURCHASE_KEY)
        .distinct()
        .join(purchases, PURCHASE_KEY, "left_anti")
    )
    test_history = materialize(
        purchases.join(new_purchases.select("customer_id").distinct(), "customer_id")
    )
    metric_inputs = {
        "test_customers": test_history,
        "model_hits": recommendations.join(new_purchases, PURCHASE_KEY),
        "baseline_hits": recommend_best_sellers(test_history, model).join(
            new_purchases, PURCHASE_KEY
        ),
    }
    return combine_summaries(
        *(
            df.agg(F.count_distinct("customer_id").alias(name))
            for name, df in metric_inputs.items()
        )
    )


def _get_product_categories(model: DataFrame) -> DataFrame:
    return model.filter(F.col("shelf") != ALL_CATEGORIES).select(
        "product_name", "shelf"
    )


def _top_unpurchased_products(
    purchases: DataFrame, model: DataFrame, category_purchases: DataFrame, top_n: int
) -> DataFrame:
    purchase_counts = category_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    positions = F.explode(F.sequence(F.lit(1), F.col("owned") + top_n))
    candidate_positions = materialize(purchase_counts).withColumn("position", positions)
    affinity = F.when(
        F.col("shelf") != ALL_CATEGORIES, F.col("owned") * F.col("share")
    ).otherwise(0)
    score = affinity + PRIOR_PURCHASES * F.col("store_share")
    candidates = lookup_join(candidate_positions, model, ["shelf", "position"]).select(
        *PURCHASE_KEY, score.alias("score")
    )
    # Rows per customer are bounded by the catalogue size, so the aggregation and the top-N ranking
    # can share one shuffle by customer.
    unpurchased = (
        union_all([candidates, purchases.select(PURCHASE_KEY)])
        .repartition("customer_id")
        .groupBy(PURCHASE_KEY)
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_bought"),
        )
        .filter(~F.col("is_bought"))
    )
    top_products = top_n_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), "product_name"], top_n
    )
    return top_products.select(
        "customer_id", F.col("place").cast("int"), "product_name"
    )
