"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.sources.layout import ORDER_COLUMN
from vendaval.sources.warehouse import Warehouse

MAX_CONCURRENT_JOBS = 6


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run the jobs concurrently and return their results in order, or raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def save_results(
    warehouse: Warehouse, prefix: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each result to the table `<prefix>_<name>`, preserving row order for later reads.

    Returns the written DataFrames by name. Their row order is not guaranteed.
    """

    def save(name: str) -> DataFrame:
        df = results[name].withColumn(ORDER_COLUMN, F.monotonically_increasing_id())
        return warehouse.replace(f"{prefix}_{name}", df).drop(ORDER_COLUMN)

    return dict(
        zip(
            results,
            run_concurrently(warehouse.spark, (partial(save, n) for n in results)),
        )
    )
