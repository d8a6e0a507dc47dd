"""Compute corpus-wide n-gram counts and join them back to the source documents.

Documents are processed in *chunks*. N-grams are pre-aggregated per chunk, so even the most frequent
is emitted once per chunk, and shuffled as one row per chunk and hash bucket. Each bucket's rows are
aggregated into its partition of the count table and then joined to it. The joined counts preserve
n-gram order, so document ids never need to be shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.aggregates import sum_or_zero
from vendaval.llm import arrays, tables
from vendaval.session import shuffle_partitions

CHUNK_BYTES = 6 << 20
NGRAMS_PER_BUCKET = 2_000_000
# Frequent n-grams occur in every chunk, so buckets are salted beyond this many chunks.
CHUNKS_PER_SALT = 1_000_000
# Joined counts take one byte each. This sentinel means: read the next 64-bit `large_counts` value.
LARGE_COUNT = 255
JOINED_SCHEMA = "chunk long, bucket long, counts binary, large_counts binary"

Chunk = pa.Table | pa.RecordBatch
NgramExtractor = Callable[[Chunk], np.ndarray]
KeyType = type[np.unsignedinteger]


def word_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize `text` on ASCII whitespace, lowercasing A-Z, and materialize one row per `chunk`.

    The other columns of `docs` become struct fields in the `documents` array.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, CHUNK_BYTES):
            words = arrays.split_words(pc.ascii_lower(batch["text"]))
            documents = batch.drop_columns("text").to_struct_array()
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays([0, len(batch)], documents),
                    "n_words": [len(words.ids)],
                    "lengths": [words.lengths.tobytes()],
                    "vocabulary": [arrays.hash_strings(words.vocabulary).tobytes()],
                    "words": [words.ids.tobytes()],
                }
            )

    schema = (
        f"documents array<{docs.drop('text').schema.simpleString()}>, "
        "n_words long, lengths binary, vocabulary binary, words binary"
    )
    return tables.materialize_with_row_ids(docs.mapInArrow(encode, schema), "chunk")


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Iterate over the output of `word_chunks` as single-row batches."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def word_counts(chunk: Chunk) -> np.ndarray:
    """Return the word count of each document in a chunk."""
    return arrays.unpack_binary(chunk["lengths"], np.int64)


def word_hashes(chunk: Chunk) -> np.ndarray:
    """Return the 64-bit hashes of all words in a chunk, in document order."""
    vocabulary = arrays.unpack_binary(chunk["vocabulary"], np.uint64)
    return vocabulary.take(arrays.unpack_binary(chunk["words"], np.int32))


def unpack_joined_counts(rows: pa.Table) -> np.ndarray:
    """Decode one chunk's `Buckets.join` rows into a count per distinct n-gram, in hash order."""
    rows = rows.sort_by("bucket")
    counts = arrays.unpack_binary(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == LARGE_COUNT] = arrays.unpack_binary(rows["large_counts"], np.int64)
    return counts


@dataclass(frozen=True)
class Buckets:
    """Partitioning scheme for a count table: hash ranges, each salted across `salts` tasks.

    Within a bucket, an n-gram is keyed by the low bits of its hash that fit in the `key` type.
    """

    ranges: int
    salts: int
    key: KeyType

    @classmethod
    def sized_for(cls, chunks: DataFrame, key: KeyType = np.uint64) -> "Buckets":
        """Choose enough hash ranges and salts to bound the per-task input from `chunks`."""
        chunk_count, word_count = chunks.agg(
            F.count("*"), sum_or_zero("n_words")
        ).first()
        ranges = tables.bucket_count(chunks, word_count, NGRAMS_PER_BUCKET)
        return cls(ranges, chunk_count // CHUNKS_PER_SALT + 1, key)

    def explode(self, chunks: DataFrame, ngrams_of: NgramExtractor) -> DataFrame:
        """Emit one row per chunk and bucket with its distinct n-grams and their local counts."""
        exploded = chunks.mapInArrow(
            partial(
                _partition_ngrams, ngrams_of=ngrams_of, ranges=self.ranges, key=self.key
            ),
            "chunk long, bucket long, ngrams binary, counts binary",
        ).withColumn("salt", F.pmod(F.hash("chunk"), F.lit(self.salts)))
        # Repartition explicitly so the aggregation and the join share one exchange.
        return exploded.repartition(
            shuffle_partitions(chunks.sparkSession), "bucket", "salt"
        )

    def count_table(self, exploded: DataFrame, min_count: int) -> DataFrame:
        """Aggregate each bucket into sorted n-grams and `totals`, dropping any below `min_count`."""
        key = self.key
        schema = "bucket long, ngrams binary, totals binary"

        def sum_counts(df: DataFrame, by: list[str], threshold: int) -> DataFrame:
            return df.groupBy(*by).applyInArrow(
                lambda group: _merge_counts(group, threshold, key), schema
            )

        if self.salts == 1:
            return sum_counts(exploded, ["bucket", "salt"], min_count)
        return sum_counts(
            sum_counts(exploded, ["bucket", "salt"], 1), ["bucket"], min_count
        )

    def join(self, exploded: DataFrame, totals: DataFrame) -> DataFrame:
        """Look up n-gram `counts` in `totals` for each `chunk` and `bucket`, defaulting to 0."""
        totals = totals.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )
        cogrouped = exploded.groupBy("bucket", "salt").cogroup(
            totals.groupBy("bucket", "salt")
        )
        key = self.key
        return cogrouped.applyInArrow(
            lambda rows, lookup: _lookup_counts(rows, lookup, key), JOINED_SCHEMA
        )

    def self_join(self, exploded: DataFrame, min_count: int) -> DataFrame:
        """Join n-grams to their own `count_table`.

        An unsalted bucket has all the input for its partition of the table, so a single task can
        aggregate and join it, fetching and sorting the n-grams only once.
        """
        if self.salts > 1:
            return self.join(exploded, self.count_table(exploded, min_count))
        key = self.key
        grouped = exploded.groupBy("bucket", "salt")
        return grouped.applyInArrow(
            lambda rows: _self_join_counts(rows, min_count, key), JOINED_SCHEMA
        )


def _partition_ngrams(
    batches: Iterable[pa.RecordBatch],
    ngrams_of: NgramExtractor,
    ranges: int,
    key: KeyType,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngrams, counts = np.unique(ngrams_of(chunk), return_counts=True)
        bucket = ((ngrams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = arrays.run_starts(bucket)
        offsets = np.append(starts, len(ngrams))
        yield pa.record_batch(
            {
                "chunk": np.full(len(starts), chunk["chunk"][0].as_py()),
                "bucket": bucket[starts].view(np.int64),
                "ngrams": arrays.pack_binary(ngrams.astype(key, copy=False), offsets),
                "counts": arrays.pack_binary(counts.astype(np.int32), offsets),
            }
        )


def _merge_counts(rows: pa.Table, min_count: int, key: KeyType) -> pa.Table:
    """Sum one bucket's per-chunk `counts` or partial `totals` by n-gram."""
    column, dtype = (
        ("counts", np.int32) if "counts" in rows.column_names else ("totals", np.int64)
    )
    ngrams, order = arrays.sort_hashes(arrays.unpack_binary(rows["ngrams"], key))
    starts = arrays.run_starts(ngrams)
    totals = np.add.reduceat(
        arrays.unpack_binary(rows[column], dtype)[order], starts, dtype=np.int64
    )
    is_frequent = totals >= min_count
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "ngrams": [ngrams[starts[is_frequent]].tobytes()],
            "totals": [totals[is_frequent].tobytes()],
        }
    )


def _lookup_counts(rows: pa.Table, lookup: pa.Table, key: KeyType) -> pa.Table:
    # Probe in sorted order for CPU cache locality, however many chunks the rows come from.
    probe_keys, order = arrays.sort_hashes(arrays.unpack_binary(rows["ngrams"], key))
    lookup_keys = arrays.unpack_binary(lookup["ngrams"], key)
    indices = np.searchsorted(lookup_keys, probe_keys)
    totals = np.append(arrays.unpack_binary(lookup["totals"], np.int64), 0)
    counts = np.where(
        np.append(lookup_keys, key(0))[indices] == probe_keys, totals[indices], 0
    )
    return _build_joined_table(rows, counts, order, key)


def _self_join_counts(rows: pa.Table, min_count: int, key: KeyType) -> pa.Table:
    ngrams, order = arrays.sort_hashes(arrays.unpack_binary(rows["ngrams"], key))
    rank = arrays.dense_ranks(ngrams)
    totals = np.bincount(
        rank, arrays.unpack_binary(rows["counts"], np.int32).take(order)
    ).astype(np.int64)
    totals *= totals >= min_count
    return _build_joined_table(rows, totals.take(rank), order, key)


def _build_joined_table(
    rows: pa.Table, sorted_counts: np.ndarray, order: np.ndarray, key: KeyType
) -> pa.Table:
    """Undo the sort permutation `order` and pack the n-gram counts of each input row."""
    counts = np.empty_like(sorted_counts)
    counts[order] = sorted_counts
    offsets = arrays.lengths_to_offsets(
        arrays.byte_lengths(rows["ngrams"]) // np.dtype(key).itemsize
    )
    small_counts = counts.astype(np.uint8)
    large_indices = np.flatnonzero(counts >= LARGE_COUNT)
    small_counts[large_indices] = LARGE_COUNT
    return (
        rows.select(["chunk", "bucket"])
        .append_column("counts", arrays.pack_binary(small_counts, offsets))
        .append_column(
            "large_counts",
            arrays.pack_binary(
                counts[large_indices], large_indices.searchsorted(offsets)
            ),
        )
    )
