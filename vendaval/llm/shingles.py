"""Word shingle sets for documents, ordered by ascending corpus frequency.

A set is keyed by its `fingerprint` and `size`, so documents with identical sets are deduplicated up
front. A shingle's *token* holds 56 bits of its hash in the low bits and the log-scaled number of
sets containing it in the high bits, so sorting tokens puts rare shingles first.

Every shingle of every set is counted, keyed by its bucket and 32 more hash bits. About one in 2,000
collides with another shingle, which overestimates its frequency. This does not affect which sets
are linked: any ordering gives the same links, as long as all sets use it.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm import arrays, tables
from vendaval.llm.counting import (
    Buckets,
    Chunk,
    iter_chunks,
    unpack_joined_counts,
    word_counts,
    word_hashes,
)

HASH_BITS = 56
LEVELS_PER_DOUBLING = 4
MAX_FREQUENCY_LEVEL = 127

SET_KEY = ["fingerprint", "size"]


def fingerprint_shingle_sets(chunks: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document in `counting.word_chunks` with `chunk`, `place` (index) and SET_KEY."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            documents = pa.RecordBatch.from_struct_array(chunk["documents"].flatten())
            doc_indices = np.arange(len(documents))
            sizes, shingles = _shingle_sets(chunk, doc_indices, shingle_size)
            yield pa.record_batch(
                dict(zip(documents.column_names, documents.columns))
                | {
                    "chunk": chunk["chunk"].take(np.zeros_like(doc_indices)),
                    "place": doc_indices,
                }
                | {"fingerprint": _fingerprints(sizes, shingles), "size": sizes}
            )

    fields = chunks.schema["documents"].dataType.elementType.toDDL()
    return chunks.mapInArrow(
        fingerprint_batches,
        f"{fields}, chunk long, place long, fingerprint long, size long",
    )


def build_ranked_sets(
    chunks: DataFrame, fingerprinted: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return the distinct sets that share at least `min_percent` of their shingles with other sets.

    `tokens` holds a set's shared tokens, sorted and packed, and `prefix` lists those among its
    rarest 100 - `min_percent` percent. Shingles that occur once always sort first and cannot match,
    so they are counted but not stored. Sets whose prefix contains only such shingles are dropped.
    """
    chunks = chunks.drop("documents").join(
        _select_representatives(fingerprinted), "chunk"
    )
    buckets = Buckets.sized_for(chunks, np.uint32)
    exploded = buckets.explode(
        chunks, lambda chunk: _representative_shingle_sets(chunk, shingle_size)[1]
    )
    # Leave the counts unmaterialized so both uses of the chunks share a single exchange.
    counts = buckets.join(exploded, buckets.count_table(exploded, min_count=2))
    return (
        chunks.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, chunk_counts: _rank_chunk(
                chunk, chunk_counts, shingle_size, min_percent
            ),
            "fingerprint long, size long, shared long, tokens binary, prefix array<long>",
        )
    )


def _select_representatives(fingerprinted: DataFrame) -> DataFrame:
    """Select one document per non-empty set and collect their indices (`places`) by `chunk`."""
    first_location = F.min(F.struct("chunk", "place")).alias("first")
    representatives = (
        fingerprinted.filter(F.col("size") > 0)
        .groupBy(*SET_KEY)
        .agg(first_location)
        .select("first.*")
    )
    return tables.store(
        representatives.groupBy("chunk").agg(F.collect_list("place").alias("places"))
    )


def _representative_shingle_sets(
    chunk: Chunk, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    return _shingle_sets(
        chunk, pc.list_flatten(chunk["places"]).to_numpy(), shingle_size
    )


def _shingle_sets(
    chunk: Chunk, doc_indices: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and concatenated shingle sets of the selected documents in a chunk."""
    lengths = word_counts(chunk)
    word_offsets = arrays.lengths_to_offsets(lengths)[doc_indices]
    lengths = lengths[doc_indices]
    hashes = word_hashes(chunk)[arrays.ragged_range(word_offsets, lengths)]
    # Zero-pad each text so that one shorter than `shingle_size` still produces a single shingle.
    starts = arrays.lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    padded[arrays.ragged_range(starts[:-1], lengths)] = hashes
    shingles = padded[: starts[-1]]
    for shift in range(1, shingle_size):
        shingles = arrays.chain_hash(shingles, padded[shift : shift + starts[-1]])

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = shingles[arrays.ragged_range(starts[:-1], counts)]
    _sort_runs(shingles, counts)
    set_ids = arrays.lengths_to_run_ids(counts)
    distinct = arrays.run_starts(set_ids, shingles)
    return (
        np.bincount(set_ids[distinct], minlength=len(doc_indices)),
        shingles[distinct],
    )


def _fingerprints(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(sizes), np.uint64)
    np.add.at(
        sums, arrays.lengths_to_run_ids(sizes), arrays.chain_hash(shingles, shingles)
    )
    return sums.view(np.int64)


def _rank_chunk(
    chunk: pa.Table, chunk_counts: pa.Table, shingle_size: int, min_percent: int
) -> pa.Table:
    sizes, shingles = _representative_shingle_sets(chunk, shingle_size)
    set_ids = arrays.lengths_to_run_ids(sizes)
    frequency = unpack_joined_counts(chunk_counts)[
        np.unique(shingles, return_inverse=True)[1]
    ]
    shared_counts = np.bincount(set_ids[frequency > 1], minlength=len(sizes))
    prefix_lengths = shared_counts - (min_percent * sizes + 99) // 100 + 1
    has_prefix = prefix_lengths > 0

    shingle_mask = (frequency > 1) & has_prefix[set_ids]
    level = np.minimum(
        np.ceil(LEVELS_PER_DOUBLING * np.log2(frequency[shingle_mask])),
        MAX_FREQUENCY_LEVEL,
    )
    hashes = (shingles[shingle_mask] >> np.uint64(64 - HASH_BITS)).view(np.int64)
    tokens = level.astype(np.int64) << HASH_BITS | hashes
    offsets = arrays.lengths_to_offsets(shared_counts[has_prefix])
    _sort_runs(tokens, shared_counts[has_prefix])
    prefixes = tokens[arrays.ragged_range(offsets[:-1], prefix_lengths[has_prefix])]
    return pa.table(
        {
            "fingerprint": _fingerprints(sizes, shingles)[has_prefix],
            "size": sizes[has_prefix],
            "shared": shared_counts[has_prefix],
            "tokens": arrays.pack_binary(tokens, offsets),
            "prefix": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(prefix_lengths[has_prefix]), prefixes
            ),
        }
    )


def _sort_runs(values: np.ndarray, lengths: np.ndarray) -> None:
    for start, stop in pairwise(arrays.lengths_to_offsets(lengths).tolist()):
        values[start:stop].sort()
