"""Exact rankings, running sums and quantiles that never sort a large group in one task."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.session import shuffle_partitions
from vendaval.sources.scratch import materialize

# Up to this many rows, sorting in a single task is faster than repartitioning.
ROWS_PER_TASK = 200_000

SortKeys = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortKeys, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    For `n` below 1,000, Spark applies the limit before the shuffle, so a task receives at most
    `n` rows per group from each input partition.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_df = ranked_df.filter(F.col("place") <= n)
    return top_df.withColumn("place", F.col("place").cast("bigint"))


def running_sums(
    df: DataFrame, keys: Sequence[str], order: SortKeys, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running sum `<name>` and group total `<name>_total` for each of `sums`.

    `order` must be unique within a group, and the summed values must not be null. Inputs with more
    than ROWS_PER_TASK rows are range partitioned. Each partition computes local sums, then adds
    the same group's subtotals from other partitions.
    """
    rows = materialize(df)
    num_partitions = min(
        ceil(rows.count() / ROWS_PER_TASK), 4 * shuffle_partitions(df.sparkSession)
    )
    if num_partitions <= 1:
        return _add_window_sums(rows, keys, order, sums)
    return running_sums_by_range(rows, keys, order, sums, num_partitions)


def running_sums_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    sums: Mapping[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Compute `running_sums` over `num_partitions` range partitions. `rows` is read twice."""
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    ranges = rows.repartitionByRange(num_partitions, *keys, *order)
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    keyed_df = ranges.withColumn("_piece", F.struct("_range", *keys))
    partial_sums = _add_window_sums(keyed_df, ["_range", *keys], order, sums).join(
        F.broadcast(_compute_range_offsets(ranges, keys, sums)), "_piece", "left"
    )
    outputs = [output for name in sums for output in (name, f"{name}_total")]
    return partial_sums.select(
        *rows.columns,
        *(
            (F.col(name) + F.coalesce(f"_other_{name}", F.lit(0))).alias(name)
            for name in outputs
        ),
    )


def rank(
    df: DataFrame, keys: Sequence[str], value: str, *, descending: bool
) -> DataFrame:
    """Add `place`, the rank by `value` within each group. Ties share a rank, as in SQL RANK."""
    order = F.desc(value) if descending else F.asc(value)
    rows = materialize(df)
    if rows.count() <= ROWS_PER_TASK:
        window = Window.partitionBy(*keys).orderBy(order)
        return rows.withColumn("place", F.rank().over(window).cast("bigint"))

    value_counts = _cumulative_counts(rows, keys, value, order)
    join_key = F.struct(*keys, value).alias("_tie")
    ranks = value_counts.select(
        join_key, (F.col("_through") - F.col("_rows") + 1).alias("place")
    )
    return lookup_join(rows.select("*", join_key), ranks, ["_tie"]).drop("_tie")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, parts: int
) -> DataFrame:
    """Compute the exact quantiles that divide each group into `parts` equal-sized buckets.

    For `cut` from 1 to parts - 1, the result holds the value at position ceil(n * cut / parts)
    among the group's n rows in ascending order, and n as `group_rows`.
    """
    running_count = F.col("_through")
    total = F.col("_through_total")
    position = total * F.col("cut")
    return (
        _cumulative_counts(df, keys, value, F.asc(value))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .filter(
            ((running_count - F.col("_rows")) * parts < position)
            & (position <= running_count * parts)
        )
        .select(*keys, "cut", value, total.alias("group_rows"))
    )


def _cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str, order: Column
) -> DataFrame:
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    return running_sums(histogram, keys, [order], {"_through": F.col("_rows")})


def _add_window_sums(
    df: DataFrame, keys: Sequence[str], order: SortKeys, sums: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, value in sums.items():
        columns |= {
            name: F.sum(value).over(running_window),
            f"{name}_total": F.sum(value).over(full_window),
        }
    return df.withColumns(columns)


def _compute_range_offsets(
    ranges: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute the offsets to add to the local sums of groups that span range partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition.
    """
    subtotals = ranges.groupBy("_range", *keys).agg(
        *(F.sum(value).alias(f"_own_{name}") for name, value in sums.items())
    )
    local_sums = {name: F.col(f"_own_{name}") for name in sums}
    cumulative_df = _add_window_sums(
        subtotals, keys, ["_range"], {**local_sums, "_pieces": F.lit(1)}
    )
    return cumulative_df.filter(F.col("_pieces_total") > 1).select(
        F.struct("_range", *keys).alias("_piece"),
        *(
            (F.col(output) - local_sums[name]).alias(f"_other_{output}")
            for name in sums
            for output in (name, f"{name}_total")
        ),
    )
