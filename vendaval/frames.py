"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each expression or constant with its key."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that expands each input row into one row per mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but keep downstream filters from re-evaluating them.

    Predicate pushdown inlines a projected expression into every predicate that references it, so
    a range check would parse the same text three times. Generators block pushdown, so the results
    are passed through a single-row generator.
    """
    return df.withColumns(dict(columns)).selectExpr("inline(array(struct(*)))")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the file size for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def group_duplicates(
    df: DataFrame, *aggregates: Column, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, optionally aggregating those that differ only in the `ignoring` columns.

    Rows are grouped by a single struct, which is hashed, compared and copied as one block. For
    sixteen string columns, this takes a third less time than grouping by the individual columns.
    """
    packed_df = df.select(F.struct(df.drop(*ignoring).columns).alias("_row"), *ignoring)
    grouped_df = (
        packed_df.groupBy("_row").agg(*aggregates)
        if aggregates
        else packed_df.distinct()
    )
    return grouped_df.select("_row.*", *grouped_df.columns[1:])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with different column names into one row."""
    union_df = union_all(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in a single scan, returning one row."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of metadata or metrics without starting a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_rows(rows))
