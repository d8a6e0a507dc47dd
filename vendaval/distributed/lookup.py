"""Bloom filter lookups that find a batch's keys in a large table without a full shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import is_broadcastable, lookup_join

# Maximum number of 64-bit words (one per row) in the filter, regardless of batch size.
BLOOM_FILTER_WORDS = 1 << 21


def bloom_prefilter(history_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `history_df` whose `key` may be in `batch_df`, using a Bloom filter.

    The false positive rate is about 1% for a batch of ten million keys.
    """
    return _probe_bloom_filter(
        history_df,
        _build_bloom_filter(batch_df, F.xxhash64(key)),
        F.xxhash64(key),
        "left_semi",
    )


def filter_by_keys(
    history_df: DataFrame,
    keys_df: DataFrame,
    key: str,
    how: Literal["left_semi", "inner"] = "left_semi",
) -> DataFrame:
    """Return the rows of `history_df` whose `key` is in the materialized, distinct `keys_df`."""
    return lookup_join(bloom_prefilter(history_df, keys_df, key), keys_df, [key], how)


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized `df` into rows whose `keys` may be in `other_df` and definite misses."""
    return _split_by_membership(
        df, _build_bloom_filter(other_df, F.xxhash64(*keys)), F.xxhash64(*keys)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized `df` into possible duplicates on `keys` and rows known to be unique.

    Only the key hashes are shuffled. Hash collisions are treated as possible duplicates.
    """
    if is_broadcastable(df):
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_hash")).count().filter(F.col("count") > 1)
    )
    return _split_by_membership(
        df, _build_bloom_filter(duplicate_hashes, F.col("_hash")), key_hash
    )


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join a materialized `df` to `other_df` on `keys`, shuffling only possible matches."""
    if is_broadcastable(df) or is_broadcastable(other_df):
        return df.join(other_df, list(keys), "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, other_df, keys)
    return candidates_df.join(other_df, list(keys), "left_anti").unionByName(
        unmatched_df
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(
        bit3
    )


def _build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(key_hash)
    bloom_df = df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    # Spark infers these null checks only for semi joins. Adding them explicitly lets an anti join
    # reuse the same broadcast.
    return F.broadcast(bloom_df.filter(F.isnotnull("_word") & F.isnotnull("_bits")))


def _probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, key_hash: Column, how: str
) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(F.col("_hash"))
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    # Use a generator so the hash is not recomputed for each reference in the join condition.
    probe_df = df.withColumn("_hash", F.explode(F.array(key_hash)))
    return probe_df.join(bloom_df, might_contain, how).drop("_hash")


def _split_by_membership(
    df: DataFrame, bloom_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    return _probe_bloom_filter(
        df, bloom_df, key_hash, "left_semi"
    ), _probe_bloom_filter(df, bloom_df, key_hash, "left_anti")
