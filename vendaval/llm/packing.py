"""Pack document pieces into training sequences by best-fit decreasing, without further splitting.

Pieces are placed longest first, each into the open sequence with the smallest remaining capacity
that fits it. A segment tree over remaining capacities finds that sequence in logarithmic time (Ding
et al., "Fewer truncations improve language modeling", 2024).
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm import tables


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pieces_per_task: int = 100_000
) -> DataFrame:
    """Assign every row a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Rows are hash-partitioned into groups of about `pieces_per_task`, which are packed independently.
    Each group follows the corpus's length distribution, so the overhead is about one sequence per
    group. Payload columns are not passed to the packing UDF, which only needs the lengths.

    Duplicate rows are packed separately, and rows of equal length are packed in input order. A null
    `length` is treated as 0. Raises ValueError if a length exceeds `capacity`.
    """
    length = F.greatest(F.col("length").cast("long"), F.lit(0))
    wrapped_df = tables.materialize_with_row_ids(
        tables.wrap_columns(pieces, {"length": length}), "number"
    )
    num_pieces, max_length = wrapped_df.agg(F.count("*"), F.max("length")).first()
    if num_pieces and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    num_groups = max(1, ceil(num_pieces / pieces_per_task))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        assignments = np.array(
            list(best_fit(group["length"].to_numpy().tolist(), capacity)), np.int64
        )
        sequence_id = assignments[:, 0] * num_groups + group["group"][0].as_py()
        return pa.table(
            {
                "number": group["number"],
                "sequence_id": sequence_id,
                "offset": assignments[:, 1],
            }
        )

    assignments_df = (
        wrapped_df.select(
            "number",
            "length",
            F.pmod(F.xxhash64("number"), F.lit(num_groups)).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    output_columns = {name: F.col(name) for name in ("sequence_id", "offset")}
    return tables.unwrap_columns(
        wrapped_df.join(assignments_df, "number"), output_columns
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated token `ids` and piece start `offsets` for each `sequence_id`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit (bin id, offset) for each length, in input order."""
    bins, num_bins = _OpenBins(capacity), 0
    for length in lengths:
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.put(bin_id, free_space - length)
        yield bin_id, capacity - free_space


class _OpenBins:
    """Open bins indexed by free space in a segment tree.

    Leaf r counts the bins with free space r, and each internal node sums its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` as (bin id, free space), or return None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._bins[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node >>= 1
