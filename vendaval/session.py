"""Spark session helpers and default configuration."""

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh runs more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit.

    The settings only affect performance and display; job results are the same in any session.
    """
    builder = SparkSession.builder.appName("vendaval")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this count explicitly stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def once_per_application(function: Callable) -> Callable:
    """Cache results per Spark application, since they depend on its JVM state."""
    cached = cache(lambda spark_context, *args: function(*args))
    return wraps(function)(lambda *args: cached(SparkContext.getOrCreate(), *args))
