"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping
from contextlib import ExitStack
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import alias_columns
from vendaval.session import shuffle_partitions
from vendaval.sources.scratch import materialize

STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies are held off-heap in the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

# Rows can be several megabytes, so the writer checks its buffer sizes starting at the first row.
STORE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

DOCUMENT_KEY = ["key_id", "key_text"]


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared storage and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in STORE_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df, STORE_OPTIONS)


def materialize_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize `df` with a unique id per row, so identical rows can be distinguished."""
    return store(df.withColumn(id_column, F.monotonically_increasing_id()))


def wrap_columns(df: DataFrame, helper_columns: Mapping[str, Column]) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add `helper_columns`."""
    return df.select(F.struct("*").alias("row"), *alias_columns(helper_columns))


def unwrap_columns(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `outputs`, replacing any columns of the same name."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *alias_columns(outputs)
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build the non-null DOCUMENT_KEY columns, equal only for rows with the same id and text."""
    text_hash = F.xxhash64(F.col(id_column).isNull(), text_column)
    return {
        "key_id": F.coalesce(F.col(id_column).cast("long"), text_hash),
        "key_text": text_hash,
    }


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def bucket_count(df: DataFrame, num_items: int, items_per_bucket: int) -> int:
    """Return a bucket count targeting `items_per_bucket`, at least one per shuffle partition."""
    return max(shuffle_partitions(df.sparkSession), ceil(num_items / items_per_bucket))


def draw(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by content hash, prefiltering so few extra rows are shuffled."""
    sample_key = draw(*df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * limit + 16)
        .orderBy(sample_key)
        .limit(limit)
    )


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` among nodes with the same component label."""
    labelled = store(nodes.join(labels, "node", "left"))
    linked = labelled.filter(F.col("component").isNotNull())
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    isolated = labelled.filter(F.col("component").isNull())
    return (
        lookup_join(linked, store(component_ids), ["component"])
        .unionByName(isolated.withColumn("component_id", F.col("first_id")))
        .drop("component")
    )
