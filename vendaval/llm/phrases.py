"""Prefix-free parsing and suffix sorting for the texts within a single task.

Texts are split at *triggers*: windows selected by a rolling hash of their bytes. A *phrase* runs
from the start of one trigger to the end of the next, so no phrase suffix longer than a trigger is a
proper prefix of another. Corpus suffixes can therefore be sorted first by their rank among the
dictionary suffixes, then by the rank of the remaining parse (Boucher et al., "Prefix-free parsing
for building big BWTs", 2019).

A window is a trigger if its minimum hash is at its first or last position (Edgar, "Syncmers", 2021).
Unlike the "hash divisible by p" rule, this bounds the phrase length for any input.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vendaval.llm.arrays import (
    GOLDEN_RATIO_64,
    chain_hash,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
    run_starts,
)

GRAM_BYTES = 8


class ParsedPhrases(NamedTuple):
    """Phrases in which a substring of the match length starts.

    `head` is the length of the part of a phrase before its closing trigger. A phrase's *context*
    spans `start` to `end`, the furthest a match starting in the head can extend. Positions are byte
    offsets into the concatenated texts.
    """

    text: np.ndarray
    start: np.ndarray
    head: np.ndarray
    end: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted suffixes, each identified by a context index and an offset into that context's head.

    `shared[i]` is the longest common prefix (LCP) length of suffixes i and i + 1 within their
    contexts, or 0 if they already differ within their phrases.
    """

    context: np.ndarray
    offset: np.ndarray
    shared: np.ndarray


def trigger_width(match_bytes: int) -> int:
    """Return the largest trigger width for which no phrase exceeds `match_bytes`."""
    return (match_bytes + GRAM_BYTES) // 2


def rolling_grams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte n-gram starting at each position as a uint64."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def fingerprints(
    grams: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the `width` bytes at each start offset."""
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in (*range(0, width - GRAM_BYTES, GRAM_BYTES), width - GRAM_BYTES):
        hashes = chain_hash(hashes, grams[starts + offset])
    return hashes


def parse(grams: np.ndarray, lengths: np.ndarray, match_bytes: int) -> ParsedPhrases:
    """Split concatenated texts of the given lengths into phrases."""
    width = trigger_width(match_bytes)
    bounds = lengths_to_offsets(lengths)
    triggers = _trigger_positions(grams, width)
    text_idx = np.searchsorted(bounds, triggers, "right") - 1
    start = np.maximum(np.concatenate([[0], triggers])[:-1], bounds[text_idx])
    end = np.minimum(triggers - 1 + match_bytes, bounds[text_idx + 1])
    is_valid = (start < triggers) & (start + match_bytes <= end)
    return ParsedPhrases(
        text_idx[is_valid], start[is_valid], (triggers - start)[is_valid], end[is_valid]
    )


def fingerprint_phrases(
    grams: np.ndarray, phrases: ParsedPhrases, match_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of each phrase's closing trigger and of its full context."""
    context_hashes = (phrases.end - phrases.start).astype(np.uint64)
    for starts in (phrases.start, phrases.end - match_bytes):
        context_hashes = chain_hash(
            context_hashes, fingerprints(grams, starts, match_bytes)
        )
    return (
        fingerprints(grams, phrases.start + phrases.head, trigger_width(match_bytes)),
        context_hashes,
    )


def suffix_order(
    data: np.ndarray, lengths: np.ndarray, head_lengths: np.ndarray, match_bytes: int
) -> SuffixOrder:
    """Sort the suffixes that start in the heads of concatenated contexts."""
    width = trigger_width(match_bytes)
    starts = lengths_to_offsets(lengths)[:-1]
    phrases = _padded_rows(data, starts, head_lengths + width, 2 * match_bytes)
    phrase_id, unique_idx = _dense_ranks(phrases)

    # Build the dictionary suffix array from every suffix starting in a distinct phrase's head.
    suffixes = sliding_window_view(phrases[unique_idx], match_bytes, axis=1)
    entry_head_lengths = head_lengths[unique_idx]
    entry_offsets = ragged_range(np.zeros_like(entry_head_lengths), entry_head_lengths)
    dictionary_rank, _ = _dense_ranks(
        suffixes[lengths_to_run_ids(entry_head_lengths), entry_offsets]
    )

    # Build the parse suffix array. Phrases are prefix-free, so phrase sequences sort in byte order.
    tail_lengths = lengths - head_lengths - width
    tails = _padded_rows(
        data, starts + head_lengths + width, tail_lengths, match_bytes - width
    )
    parse_order = np.lexsort((tail_lengths, _dense_ranks(tails)[0]))

    # Starting from parse order, a stable sort by dictionary rank gives the corpus suffix order.
    context_idx = np.repeat(parse_order, head_lengths[parse_order])
    offset = ragged_range(np.zeros_like(head_lengths), head_lengths[parse_order])
    rank = dictionary_rank[
        lengths_to_offsets(entry_head_lengths)[phrase_id[context_idx]] + offset
    ]
    order = np.argsort(rank, kind="stable")
    context_idx = context_idx[order]
    offset = offset[order]
    rank = rank[order]

    tie_idx = np.flatnonzero(rank[:-1] == rank[1:])
    left_idx = context_idx[tie_idx]
    right_idx = context_idx[tie_idx + 1]
    mismatches = tails[left_idx] != tails[right_idx]
    mismatches[
        np.arange(len(tie_idx)),
        np.minimum(tail_lengths[left_idx], tail_lengths[right_idx]),
    ] = True
    lcp = np.zeros(len(context_idx) - 1, np.int64)
    lcp[tie_idx] = (
        head_lengths[left_idx] - offset[tie_idx] + width + mismatches.argmax(axis=1)
    )
    return SuffixOrder(context_idx, offset, lcp)


def _trigger_positions(grams: np.ndarray, width: int) -> np.ndarray:
    span = width - GRAM_BYTES + 1
    if len(grams) < span:
        return np.empty(0, np.int64)
    hashes = ((grams * GOLDEN_RATIO_64) >> np.uint64(32)).astype(np.uint32)
    window_min, window_size = hashes, 1
    while window_size < span:
        step = min(window_size, span - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (window_min == hashes[: len(window_min)]) | (window_min == hashes[span - 1 :])
    )


def _padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def _dense_ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each byte row and the index of the first row with each rank."""
    strings = rows.view(f"S{rows.shape[1]}").ravel()
    order = np.argsort(strings, kind="stable")
    starts = run_starts(strings[order])
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_run_ids(np.diff(starts, append=len(order)))
    return ranks, order[starts]
