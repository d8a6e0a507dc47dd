"""Physical layout of stored tables: partitioning, clustering and partition sizing."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from vendaval.frames import estimated_bytes

BATCH_COLUMN = "batch_id"
# If a table has this column, reads sort by it and then drop it.
ORDER_COLUMN = "saved_order"
# Parquet options for tables and for intermediate results of a similar size.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# A sales row takes about 500 bytes of sort memory, regardless of its compressed size.
SORTABLE_ROWS = 600_000
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# The upper bound guards against very wide rows; the lower bound avoids creating too many tasks.
SORTABLE_SPLIT_BYTES = 24 << 20
MIN_SPLIT_BYTES = 1 << 20


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, partitioning, clustering and description."""

    schema: dict
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    description: str = ""

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]

    @property
    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()

    def writer(self, rows: DataFrame, shuffle: bool = True) -> DataFrameWriter:
        """Return a writer for this layout. Disable `shuffle` if rows are already co-located."""
        selected_df = (
            rows if rows.columns == self.columns else rows.select(self.columns)
        )
        clustered_df = cluster_by_keys(
            selected_df, [*self.partition_by, *self.cluster_by], shuffle
        )
        writer = clustered_df.write.options(**COMPRESSION_OPTIONS)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def cluster_by_keys(
    rows: DataFrame, keys: Sequence[str], shuffle: bool = True
) -> DataFrame:
    """Sort within partitions by `keys`, rebalancing on them first if `shuffle` is set.

    Rebalancing spreads a skewed key over multiple files and coalesces small partitions. Unlike
    range partitioning, it needs no sampling pass, which would compute the input twice.
    """
    if not keys:
        return rows
    return (rows.hint("rebalance", *keys) if shuffle else rows).sortWithinPartitions(
        *keys
    )


@contextmanager
def sortable_splits(stored: DataFrame) -> Iterator[None]:
    """Temporarily size input splits so a shuffle-free write can sort `stored` in memory.

    The split size is based on the average row size. A Parquet row group cannot be split further.
    """
    spark = stored.sparkSession
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SORTABLE_SPLIT_BYTES)
    if (row_count := stored.count()) > SORTABLE_ROWS:
        target_bytes = estimated_bytes(stored) * SORTABLE_ROWS // row_count
        split_bytes = min(split_bytes, max(target_bytes, MIN_SPLIT_BYTES))
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_SETTING)
    spark.conf.set(MAX_PARTITION_BYTES_SETTING, split_bytes)
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_SETTING, original_max_bytes)


@contextmanager
def sortable_shuffles(stored: DataFrame) -> Iterator[None]:
    """Temporarily use enough shuffle partitions to sort each partition of `stored` in memory.

    AQE would otherwise coalesce them by compressed size, which can be 1/20 of their size in a sort.
    """
    spark = stored.sparkSession
    min_partitions = ceil(stored.count() / SORTABLE_ROWS)
    original_conf = {
        name: spark.conf.get(name)
        for name in (SHUFFLE_PARTITIONS_SETTING, COALESCE_PARTITIONS_SETTING)
    }
    if min_partitions > 1:
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING,
            max(min_partitions, int(original_conf[SHUFFLE_PARTITIONS_SETTING])),
        )
        spark.conf.set(COALESCE_PARTITIONS_SETTING, False)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
