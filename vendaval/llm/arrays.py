"""Vectorized helpers for processing Arrow batches inside a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per slice. A document longer than this is processed whole.
SLICE_BYTES = 2 << 20
# Approximate number of cells per block when computing a large matrix.
MATRIX_CELLS = 1 << 20
# Minimum per-key cap: this few duplicates in a slice may be chance and do not indicate skew.
MIN_FAIR_SHARE = 4

# 2^64 divided by the golden ratio: the standard odd multiplier for hash mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, the word ids and the word count of each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        for start, stop in split_by_weight(byte_lengths(batch["text"]), target_bytes):
            yield batch.slice(start, stop - start)
    # Return freed pages to the OS, or Arrow would hold on to them while the worker is idle.
    pa.default_memory_pool().release_unused()


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that weigh less than `limit`, excluding their last item."""
    return pairwise(
        [*run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist(), len(weights)]
    )


def row_blocks(rows: int, columns: int) -> Iterator[tuple[int, int]]:
    """Split a matrix into consecutive row ranges of about MATRIX_CELLS cells each."""
    return pairwise([*range(0, rows, MATRIX_CELLS // (columns + 1) + 1), rows])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, treating null as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_word = byte_lengths(words) > 0
    lengths = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next 64-bit value of its sequence."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += values
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned hashes and return them with their original indices.

    A direct sort is several times faster than argsort, so the indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.left_shift(hashes, np.uint64(64 - 8 * hashes.itemsize), dtype=np.uint64)
    keys &= ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint32)
    keys.sort()
    indices = (keys & index_mask).view(np.int64)
    sorted_hashes = hashes.take(indices)
    # Hashes that differ only in the overwritten low bits may still be out of order.
    tied_keys = np.unique(
        keys[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    starts = keys.searchsorted(tied_keys)
    tied = ragged_range(
        starts, keys.searchsorted(tied_keys | index_mask, "right") - starts
    )
    reordered = tied[np.argsort(sorted_hashes[tied], kind="stable")]
    sorted_hashes[tied], indices[tied] = sorted_hashes[reordered], indices[reordered]
    return sorted_hashes, indices


def dense_ranks(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value in a sorted array."""
    ranks = np.zeros(len(sorted_values), np.int64)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=ranks[1:])
    return np.cumsum(ranks, out=ranks)


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's frequency and whether it is the first occurrence of its value."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    lengths = np.diff(starts, append=len(values))
    counts = np.empty(len(values), np.int32)
    is_first = np.zeros(len(values), bool)
    counts[order] = np.repeat(lengths, lengths)
    is_first[np.minimum.reduceat(order, starts)] = True
    return counts, is_first


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Test each value for membership in `sorted_keys` using binary search."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(sorted_keys.searchsorted(values), mode="clip") == values


def fair_share(num_items: int, num_buckets: int) -> int:
    """Return the per-key item cap for a slice: roughly its average number of items per bucket.

    Applying the cap to every slice stops a hot key from overloading its bucket at any corpus size.
    """
    return max(MIN_FAIR_SHARE, num_items // num_buckets)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of `values` into one binary value to avoid per-element overhead in Spark."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate the values of a binary or string column into a flat array of `dtype`."""
    values = (
        pa.chunked_array(column).drop_null().cast(pa.large_binary()).combine_chunks()
    )
    as_list = pa.ListArray.from_arrays([0, len(values)], values)
    return np.frombuffer(
        pc.binary_join(as_list, pa.scalar(b"", values.type))[0].as_buffer(), dtype
    )
