"""Stupid backoff language model scoring, by joining n-grams to hash-partitioned count tables.

The model follows Brants et al., "Large language models in machine translation", 2007. For each
order, the exploded n-grams are aggregated into a count table and joined to it (see `counting`). The
counts are then cogrouped with their document chunk, and scores are summed per document. The count
tables are never broadcast or pruned for size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.frames import union_all
from vendaval.llm import arrays, tables
from vendaval.llm.counting import (
    Buckets,
    Chunk,
    unpack_joined_counts,
    word_chunks,
    word_counts,
    word_hashes,
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_backoffs`, `log10_score` and `perplexity` of each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A word's score is the count of the
    longest known n-gram ending in it, divided by the count of its context (for a unigram, the total
    word count), times `penalty` per backoff step. An out-of-vocabulary word takes one extra backoff
    step and gets a count of 1. N-grams are compared by 64-bit hash.

    Counts come from all of `corpus`. If it is omitted, scoring is leave-one-out: each document is
    scored against all *other* rows of `docs`, since it would otherwise match all its own n-grams.
    Duplicate rows count as separate documents. Null or blank text has no words, a score of 0 and a
    null perplexity. Ids may be null or non-unique.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be positive, and penalty above 0 and at most 1")
    leave_one_out = corpus is None
    text = F.col(text_column).alias("text")
    chunks = word_chunks(docs.select(F.col(id_column).cast("long").alias("id"), text))
    reference = (
        chunks
        if leave_one_out
        else word_chunks(corpus.select(F.lit(0).alias("id"), text))
    )
    total_words = tables.sum_column(reference, "n_words")
    buckets = Buckets.sized_for(chunks if leave_one_out else chunks.union(reference))

    def explode_ngrams(df: DataFrame, n: int) -> DataFrame:
        return buckets.explode(
            df.drop("documents"), lambda chunk: _hash_ngrams(chunk, n)[1]
        )

    def count_ngrams(n: int) -> DataFrame:
        ngrams = explode_ngrams(chunks, n)
        # An n-gram that occurs only once has a leave-one-out count of 0, so it can be dropped.
        joined = (
            buckets.self_join(ngrams, min_count=2)
            if leave_one_out
            else buckets.join(
                ngrams, buckets.count_table(explode_ngrams(reference, n), min_count=1)
            )
        )
        return tables.store(joined).withColumn("n", F.lit(n))

    def sum_scores(chunk: pa.Table, joined: pa.Table) -> pa.Table:
        return _score_chunk(chunk, joined, order, penalty, total_words, leave_one_out)

    counts = union_all(count_ngrams(n) for n in range(order, 0, -1))
    scores = (
        chunks.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(
            sum_scores, "id long, n_words long, n_backoffs long, log10_score double"
        )
    )
    perplexity = F.pow(10.0, F.try_divide(-F.col("log10_score"), F.col("n_words")))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def _hash_ngrams(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words in a chunk that end an n-gram, and the n-gram hashes."""
    lengths = word_counts(chunk)
    words = word_hashes(chunk)
    hashes = words
    for _ in range(n - 1):
        hashes = arrays.chain_hash(np.roll(hashes, 1), words)
    is_end = np.ones(len(words), bool)
    is_end[
        arrays.ragged_range(
            arrays.lengths_to_offsets(lengths)[:-1], np.minimum(lengths, n - 1)
        )
    ] = False
    return is_end, hashes[is_end]


def _lookup_ngram_counts(
    chunk: Chunk, n: int, totals: np.ndarray, doc_indices: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the words that end a known n-gram, and the counts of those n-grams.

    `totals` holds the counts of the chunk's distinct n-grams in hash order. If `doc_indices` is
    given, occurrences in a word's own document are excluded.
    """
    is_end, ngrams = _hash_ngrams(chunk, n)
    ngrams, positions = arrays.sort_hashes(ngrams)
    rank = arrays.dense_ranks(ngrams)
    matched = np.flatnonzero((totals > 0).take(rank))
    word_indices = np.flatnonzero(is_end).take(positions.take(matched))
    rank = rank.take(matched)
    counts = totals.take(rank)
    if doc_indices is not None:
        # The sort is stable, so equal n-grams from the same document are contiguous.
        run_ids = arrays.dense_ranks(rank << 32 | doc_indices.take(word_indices))
        counts -= np.bincount(run_ids).take(run_ids)
    return word_indices, counts


def _score_chunk(
    chunk: pa.Table,
    joined: pa.Table,
    order: int,
    penalty: float,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths = word_counts(chunk)
    doc_indices = arrays.lengths_to_run_ids(lengths)

    context_counts = np.repeat(
        np.maximum(total_words - leave_one_out * lengths, 1), lengths
    )
    rel_freq = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int32)
    for n in range(1, order + 1):
        totals = unpack_joined_counts(joined.filter(pc.equal(joined["n"], n)))
        word_indices, ngram_counts = _lookup_ngram_counts(
            chunk, n, totals, doc_indices if leave_one_out else None
        )
        counts = np.zeros(len(doc_indices), np.int64)
        counts[word_indices] = ngram_counts
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        rel_freq[seen], matched_order[seen] = (
            counts.take(seen) / context_counts.take(seen),
            n,
        )
        context_counts = np.roll(counts, 1)

    backoffs = (
        np.minimum(arrays.ragged_range(np.ones_like(lengths), lengths), order)
        - matched_order
    )
    log_scores = np.log10(rel_freq) + backoffs * np.log10(penalty)
    return pa.table(
        {
            "id": pc.struct_field(pc.list_flatten(chunk["documents"]), "id"),
            "n_words": lengths,
            "n_backoffs": np.bincount(doc_indices, backoffs, len(lengths)).astype(
                np.int64
            ),
            "log10_score": np.bincount(doc_indices, log_scores, len(lengths)).astype(
                np.float64
            ),
        }
    )
