"""Predict order returns with logistic regression on features known at the time of sale."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.frames import constant_rows, alias_columns, union_all

CATEGORICAL_FEATURES = ("channel", "product_category", "payment_status")
NUM_HASH_BUCKETS = 1024
NUMERIC_FEATURES = (
    "log_lines",
    "log_quantity",
    "log_price",
    "mean_discount",
    "shipped_share",
)
SCORE_BINS = 100_000


def build_order_features(fact: DataFrame) -> DataFrame:
    """Return one row per order with its date, `had_return` label and model features.

    Categorical features are hashed into a fixed number of buckets. This bounds the collected set
    for very large orders and allows scoring channels or categories not seen in training.
    """
    buckets = [
        F.pmod(F.hash(F.lit(name), F.lower(name)), F.lit(NUM_HASH_BUCKETS))
        for name in CATEGORICAL_FEATURES
    ]
    features = {
        "order_date": F.min("order_date"),
        "had_return": F.bool_or("returned"),
        "traits": F.concat(*map(F.collect_set, buckets)),
        "log_lines": F.log(F.count("*")),
        "log_quantity": F.avg(F.log("quantity")),
        "log_price": F.avg(F.log1p("unit_price")),
        "mean_discount": F.avg(F.col("discount_pct").cast("double")),
        "shipped_share": F.avg((F.col("shipping_cost") > 0).cast("double")),
    }
    return fact.groupBy("order_id").agg(*alias_columns(features))


def fit(orders: DataFrame, before: date) -> LogisticRegressionModel:
    """Fit the model on the `build_order_features` rows dated before the given day."""
    # Add one zero-feature order per class so the fit is defined even with no history or returns.
    zero_features = {
        "traits": F.array().cast("array<int>"),
        **dict.fromkeys(NUMERIC_FEATURES, 0.0),
    }
    prior_rows = [zero_features | {"had_return": label} for label in (True, False)]
    prior = constant_rows(orders.sparkSession, prior_rows)
    training = union_all([orders.filter(F.col("order_date") < before), prior])
    examples = _assemble_features(training).withColumn(
        "label", F.col("had_return").cast("double")
    )
    return LogisticRegression(regParam=0.002, maxIter=30, tol=1e-3).fit(examples)


def score(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Return each order's predicted `return_probability` and its true label."""
    probability = vector_to_array(F.col("probability"))[1].alias("return_probability")
    return model.transform(_assemble_features(orders)).select(
        "order_id", "had_return", probability
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row of calibration metrics and ROC AUC, grouping scores into SCORE_BINS bins."""
    positives = F.col("returned")
    negatives = F.col("kept")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    order_count = F.sum(positives + negatives)
    metrics = {
        "scored_orders": F.coalesce(order_count, F.lit(0)),
        "return_share": F.sum(positives) / order_count,
        "mean_probability": F.sum("expected") / order_count,
        "area_under_roc": F.try_divide(
            F.sum(positives * F.col("kept_below")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ),
    }
    return (
        scored.groupBy(F.floor(F.col("return_probability") * SCORE_BINS).alias("bin"))
        .agg(
            F.count_if("had_return").alias("returned"),
            F.count_if(~F.col("had_return")).alias("kept"),
            F.sum("return_probability").alias("expected"),
        )
        .withColumn("kept_below", negatives_below)
        .agg(*alias_columns(metrics))
    )


def _assemble_features(orders: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="flags", numFeatures=NUM_HASH_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["flags", *NUMERIC_FEATURES], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(orders))
