"""Customer segmentation using k-means on log-transformed recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vendaval.frames import constant_rows
from vendaval.operators.customers import customer_totals
from vendaval.sources.scratch import materialize

FEATURES = ("recency_days", "order_count", "net_revenue")


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Compute FEATURES for each identified customer.

    Recency is relative to the latest sale across all identified customers.
    """
    customers = materialize(customer_totals(fact))
    last_order_day = F.unix_date("last_order_date")
    (reference_day,) = customers.agg(F.max(last_order_day)).first()
    recency = (F.lit(reference_day) - last_order_day).cast("int")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )


def fit(customers: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Fit k-means and return each `segment` with its `centre` and the `means` and `scales` used."""
    log_cols = _log_features()
    stats = customers.agg(
        F.count("*").alias("customers"),
        F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in log_cols)).alias(
            "means"
        ),
        F.array(
            *(
                F.when(F.min(col) < F.max(col), 1 / F.stddev_pop(col)).otherwise(0.0)
                for col in log_cols
            )
        ).alias("scales"),
    ).first()
    centres = [[0.0] * len(FEATURES)]
    if stats.customers:
        feature_vector = array_to_vector(
            F.array(*_scale_features(stats.means, stats.scales))
        )
        k_means = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01)
        model = k_means.fit(customers.select(feature_vector.alias("features")))
        centres = [centre.tolist() for centre in model.clusterCenters()]
    # Sort by spend so that a higher segment ID means more valuable customers in every fit.
    centres.sort(key=lambda centre: centre[FEATURES.index("net_revenue")])
    return constant_rows(
        customers.sparkSession,
        [
            {
                "segment": segment_id,
                "centre": centre,
                "means": stats.means,
                "scales": stats.scales,
            }
            for segment_id, centre in enumerate(centres)
        ],
    )


def assign(model: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each customer, seen in training or not, to the `segment` with the nearest centre."""
    segments = model.collect()
    features = _scale_features(segments[0].means, segments[0].scales)

    def build_distance_struct(segment: Row) -> Column:
        distance = sum(
            (value - centre) ** 2 for value, centre in zip(features, segment.centre)
        )
        return F.struct(
            distance.alias("distance"), F.lit(segment.segment).alias("segment")
        )

    nearest = F.array_min(F.array(*map(build_distance_struct, segments)))
    return customers.withColumn("segment", nearest["segment"])


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURES]


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col - mean) * scale for col, mean, scale in zip(_log_features(), means, scales)
    ]
