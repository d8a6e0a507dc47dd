"""Shards of near-equal bytes by histogram sort, with built-in functions only.

Splitters are found without moving a row (Kalé and Krishnan, "A comparison based parallel sorting
algorithm", 1993). Each pass counts the exact bytes below a set of probe keys, and the next probes
only inside the intervals where a splitter is still too far off. The rows are then exchanged once.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.aggregates import sum_or_zero
from vendaval.llm import tables
from vendaval.session import shuffle_partitions

# Keys are hexadecimal, and each pass reads this many more digits: 256 probes per interval.
DIGITS_PER_PASS = 2


class _Interval(NamedTuple):
    """The keys that begin with `prefix`, with exact counts inside and below."""

    prefix: str
    rows: int
    bytes: int
    rows_below: int
    bytes_below: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.001,
    *,
    size: Column | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Return every input row with its `size`, its `shard`, and its `slot` there, from 0.

    Shards and slots follow the 64-bit `key`, by default a hash of `doc_id` that shuffles them.
    `size` defaults to the UTF-8 bytes of `text`. Each cut between shards is within `tolerance` of a
    shard's size from the ideal one, or else at the nearest edge of the row that lies across it.

    A null size or key is 0. Rows with equal keys, such as repeated rows, stay in input order and
    are split over shards like any others. Shards may be empty when rows are few or very large.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    size = F.octet_length("text") if size is None else size
    key = F.xxhash64("doc_id") if key is None else key
    working = {
        "size": F.greatest(size.cast("long"), F.lit(0)),
        "key": F.coalesce(key.cast("long"), F.lit(0)),
    }
    rows = tables.wrap_columns(docs, working).withColumn("key", _to_sortable_hex("key"))

    # Shards are cut further, so that no task has to sort a whole one.
    parts = ceil(shuffle_partitions(docs.sparkSession) / shards)
    cuts = _find_shard_boundaries(
        tables.store(rows.drop("row")), shards * parts, tolerance * parts
    )
    if cuts is None:
        # Telling equal keys apart takes row numbers, and only storing the rows can fix those.
        rows = tables.materialize_with_row_ids(rows, "number")
        rows = rows.withColumn("key", F.concat("key", _to_sortable_hex("number")))
        cuts = _find_shard_boundaries(rows, shards * parts, tolerance * parts)
    first_slots = [
        cut.rows_below - cuts[n - n % parts].rows_below for n, cut in enumerate(cuts)
    ]
    part = F.col("part")
    place = F.row_number().over(Window.partitionBy(part).orderBy("key"))
    outputs = {
        "size": F.col("size"),
        "shard": F.floor(part / parts).cast("int"),
        "slot": _string_array_literal(first_slots).cast("array<long>")[part]
        + place
        - 1,
    }
    rows = rows.withColumn(
        "part", _search_splitters([cut.prefix for cut in cuts], F.col("key"))
    )
    return tables.unwrap_columns(rows.repartitionById(len(cuts), part), outputs)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new folder per shard, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_shard_boundaries(
    rows: DataFrame, count: int, tolerance: float
) -> list[_Interval] | None:
    """Where `count` ranges of near-equal bytes begin; None if one must begin among equal keys."""
    totals = rows.agg(F.count("*"), sum_or_zero("size"), F.max(F.length("key")))
    row_count, byte_count, key_digits = totals.first()
    ideals = [byte_count * n / count for n in range(1, count)]
    slack = tolerance * byte_count / count
    everything = _Interval("", row_count, byte_count, 0, 0)
    cuts, intervals = [everything], [everything]
    while ideals:
        starts = [interval.bytes_below for interval in intervals]
        unsettled = []
        for ideal in ideals:
            around = intervals[bisect_right(starts, ideal) - 1]
            nearest = min(
                around,
                _empty_interval_after(around),
                key=lambda cut: abs(cut.bytes_below - ideal),
            )
            if around.rows <= 1 or abs(nearest.bytes_below - ideal) <= slack:
                cuts.append(nearest)
            elif len(around.prefix) == key_digits:
                return None
            else:
                unsettled.append((ideal, around))
        ideals = [ideal for ideal, _ in unsettled]
        if unsettled:
            intervals = _refine_intervals(rows, {around for _, around in unsettled})
    return sorted(cuts)


def _empty_interval_after(interval: _Interval) -> _Interval:
    """An empty interval just above the given one: "~" sorts after every digit."""
    prefix, rows, size, rows_below, bytes_below = interval
    return _Interval(prefix + "~", 0, 0, rows_below + rows, bytes_below + size)


def _refine_intervals(
    rows: DataFrame, intervals: Iterable[_Interval]
) -> list[_Interval]:
    """Split intervals of one depth at the next probes, with one aggregate over keys and sizes."""
    last = {
        interval.prefix: interval._replace(rows=0, bytes=0) for interval in intervals
    }
    depth = len(next(iter(last)))
    histogram = (
        rows.filter(F.substring("key", 1, depth).isin(list(last)))
        .groupBy(F.substring("key", 1, depth + DIGITS_PER_PASS))
        .agg(F.count("*"), F.sum("size"))
    )
    refined = []
    for prefix, count, size in sorted(histogram.collect()):
        refined.append(
            _empty_interval_after(last[prefix[:depth]])._replace(
                prefix=prefix, rows=count, bytes=size
            )
        )
        last[prefix[:depth]] = refined[-1]
    return refined


def _to_sortable_hex(name: str) -> Column:
    """A signed 64-bit number as sixteen digits that sort as it does."""
    return F.lpad(F.hex(F.col(name).bitwiseXOR(-(1 << 63))), 16, "0")


def _string_array_literal(values: Sequence[object]) -> Column:
    """A constant array of strings, sent to the JVM in one call however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _search_splitters(splitters: Sequence[str], key: Column) -> Column:
    """The position of the last splitter that is at most `key`, by binary search."""
    table = _string_array_literal(splitters)
    steps = F.lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: low
        + F.when(F.get(table, low + step) <= key, step).otherwise(0),
    )
