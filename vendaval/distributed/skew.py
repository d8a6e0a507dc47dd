"""A many-to-one join that handles data skew by salting hot keys."""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import estimated_bytes
from vendaval.session import shuffle_partitions
from vendaval.sources.scratch import materialize

# Keys with fewer rows than this are not worth salting.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, spreading hot keys across tasks.

    A lookup table within Spark's broadcast threshold needs no shuffle. For a larger one, a
    frequent-items sketch finds the hot keys in one pass over the join keys. Their rows are salted,
    and only their lookup rows are replicated per salt. Adaptive query execution is not enough: it
    does not split a skewed join when an aggregation on the same key precedes or follows it.

    The result always equals that of an unsalted join. Both sides should be stored or materialized:
    `lookup_df` so that its size is known, and `rows` because it may be read twice.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        {} if is_broadcastable(lookup_df) else _salts_for_hot_keys(rows, key_hash)
    )
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)

    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    num_salts = F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(
        1
    )
    # Derive the salt from the row's content and input partition so task retries are deterministic.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, using a join to avoid the skew of a window function."""
    rows = materialize(df)
    totals_df = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(rows, totals_df, keys)


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salts_for_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salt buckets by key hash, for at most MAX_HOT_KEYS hot keys.

    Each bucket is a quarter of an average partition, so a task can receive several without skew.
    """
    sketch = F.expr(f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})")
    row_count, top_keys = (
        rows.select(key_hash.alias("key_hash")).agg(F.count("*"), sketch).first()
    )
    bucket_size = (
        max(HOT_KEY_ROWS, row_count / shuffle_partitions(rows.sparkSession)) / 4
    )
    threshold = max(HOT_KEY_ROWS, bucket_size)
    return {
        key: ceil(count / bucket_size) for key, count in top_keys if count > threshold
    }
