"""Stateful deduplication and running totals across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.session import shuffle_partitions
from vendaval.sources.warehouse import Warehouse


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    `dropDuplicates` shuffles every duplicate, so a heavily replayed record overloads a single task.
    An aggregation combines duplicates before the shuffle. It emits the rows seen in the current
    batch, and a row is new if and only if its first and last batch timestamps are equal. Batch
    timestamps are checkpointed, so a replayed batch emits the same rows.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on `id_column`.

    Unlike `deduplicate_stream`, this keeps only IDs in state and can be followed by an aggregation.
    A first pass with a random salt spreads heavily replayed IDs across all tasks to avoid skew.
    """
    salt = F.floor(F.rand() * 16 * shuffle_partitions(stream_df.sparkSession))
    salted_df = stream_df.withColumn("_salt", salt).dropDuplicates([id_column, "_salt"])
    return salted_df.drop("_salt").dropDuplicates([id_column])


def update_running_totals(
    warehouse: Warehouse,
    table: str,
    batch_id: int,
    deltas_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add a batch's deltas to the running totals per key, flagging affected keys as `changed`.

    Even and odd batches write to two alternating tables, each reading the other. A replayed batch
    therefore starts from the same totals and cannot double-count. All totals are rewritten on each
    batch, which suits coarse grains such as month or product, but not order.
    """
    target_table, previous_table = (
        f"{table}_totals_{(batch_id - offset) % 2}" for offset in (0, 1)
    )
    combined_df = deltas_df.withColumn("changed", F.lit(True))
    if batch_id:
        combined_df = combined_df.unionByName(
            warehouse.read(previous_table).withColumn("changed", F.lit(False))
        )
    sum_exprs = (
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas_df.dtypes
        if name not in keys
    )
    totals_df = combined_df.groupBy(*keys).agg(
        *sum_exprs, F.bool_or("changed").alias("changed")
    )
    return warehouse.replace(target_table, totals_df)
