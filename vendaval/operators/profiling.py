"""Data profiling for raw tables. Runs before cleaning, so counts include duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import (
    constant_rows,
    alias_columns,
    explode_rows,
    combine_summaries,
)
from vendaval.functions.aggregates import max_by_weight, sum_or_zero
from vendaval.functions.parsing import parse_integer
from vendaval.functions.text import normalize_text, format_signature
from vendaval.operators.cleaning import Parser, dedup_exact


def is_nonstandard_money(text: Column) -> Column:
    """Check for any character other than a digit, dot or minus sign, including whitespace."""
    return text.rlike("[^0-9.-]")


def has_percent_symbol(text: Column) -> Column:
    return text.contains("%")


def is_uncastable_integer(text: Column) -> Column:
    return parse_integer(text).isNull()


# Maps each known format problem to its staging column and the predicate that detects it.
FORMAT_PROBLEMS = {
    "uncastable_quantity": ("quantity", is_uncastable_integer),
    "nonstandard_money": ("unit_price", is_nonstandard_money),
    "percent_symbol": ("discount_pct", has_percent_symbol),
}


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count as `raw_rows`."""
    return df.agg(F.count("*").alias("raw_rows"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column, in schema order, with its data type and nullability."""
    return constant_rows(
        df.sparkSession,
        [
            {
                "column_name": field.name,
                "data_type": field.dataType.simpleString().upper(),
                "is_nullable": "YES" if field.nullable else "NO",
                "ordinal_position": F.lit(position).cast("bigint"),
            }
            for position, field in enumerate(df.schema, start=1)
        ],
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    return dedup_exact(df).agg(*alias_columns(duplicate_count_aggregates()))


def duplicate_count_aggregates() -> dict[str, Column]:
    """Build the `duplicate_counts` aggregates for deduplicated rows with a `copies` column."""
    raw_rows = sum_or_zero("copies")
    return {
        "raw_rows": raw_rows,
        "unique_raw_rows": F.count("*"),
        "exact_duplicate_rows": raw_rows - F.count("*"),
    }


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per value or combination of values as `total_rows`, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("total_rows"))


def sorted_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return a column's value counts in descending order of frequency."""
    return value_counts(df, column).orderBy(F.desc("total_rows"), column)


def find_uncastable_values(
    df: DataFrame, key: str, column: str, parser: Parser
) -> DataFrame:
    """Return the key and value of rows that `parser` cannot parse, including nulls and blanks."""
    return df.filter(parser(F.col(column)).isNull()).select(key, column)


def find_nonstandard_money_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the key and value of rows whose amount is not formatted as a plain number."""
    return df.filter(is_nonstandard_money(F.col(column))).select(key, column)


def find_percent_symbol_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the key and value of rows where `column` contains a percent sign."""
    return df.filter(has_percent_symbol(F.col(column))).select(key, column)


def find_format_problems(raw_df: DataFrame) -> DataFrame:
    """Return one row for each format problem in each staging row, using a single scan."""
    candidates = explode_rows(
        {
            "problem": F.when(predicate(F.col(column)), problem),
            "order_id": F.col("order_id"),
            "raw_value": F.col(column),
        }
        for problem, (column, predicate) in FORMAT_PROBLEMS.items()
    )
    return raw_df.select(candidates).filter(F.col("problem").isNotNull())


def staging_summary(
    raw_df: DataFrame, known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Summarize staging volume, duplicates, status spellings and format problems in one row.

    Pass precomputed `duplicate_counts` as `known_counts` to avoid a full shuffle.
    """
    conditions = {
        "uncastable_quantity_rows": is_uncastable_integer(F.col("quantity")),
        "nonstandard_price_rows": is_nonstandard_money(F.col("unit_price")),
        "percent_discount_rows": has_percent_symbol(F.col("discount_pct")),
    }
    status_counts_df = raw_df.groupBy("payment_status").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    formats_df = status_counts_df.agg(
        F.count("*").alias("status_spellings"),
        *(sum_or_zero(name).alias(name) for name in conditions),
    )
    if known_counts:
        summary_df = formats_df.withColumns(
            {k: F.lit(v).cast("bigint") for k, v in known_counts.items()}
        )
    else:
        summary_df = combine_summaries(duplicate_counts(raw_df), formats_df)
    return summary_df.select(
        "raw_rows",
        F.lit(len(raw_df.columns)).cast("bigint").alias("column_count"),
        "unique_raw_rows",
        "exact_duplicate_rows",
        *formats_df.columns,
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column's nulls, blanks, padding, cardinality, max length and mode.

    Pre-aggregates by value so that each distinct value is evaluated only once.
    """
    unpivoted_df = raw_df.unpivot([], raw_df.columns, "column_name", "value")
    counts_df = value_counts(unpivoted_df, "column_name", "value")
    # Add a zero-count row per column so that every column appears even if the table is empty.
    placeholder_df = constant_rows(
        raw_df.sparkSession,
        [{"column_name": name, "total_rows": 0} for name in raw_df.columns],
    )
    value = F.col("value")
    total_rows = F.col("total_rows")
    trimmed = F.col("trimmed")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, total_rows).otherwise(0))

    measures = {
        "null_rows": count_rows_where(value.isNull()),
        "blank_rows": count_rows_where(value.isNotNull() & trimmed.isNull()),
        "padded_rows": count_rows_where(trimmed != value),
        "distinct_values": F.count(value),
        "max_length": F.max(F.length(value)).cast("bigint"),
        "top_value": max_by_weight("value", "total_rows"),
        "top_value_rows": F.max(F.when(value.isNotNull(), total_rows).otherwise(0)),
    }
    return (
        counts_df.withColumn("trimmed", normalize_text(value))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*alias_columns(measures))
    )


def profile_value_formats(
    raw_df: DataFrame, parsers: Mapping[str, Parser]
) -> DataFrame:
    """Count rows and parse failures for each format pattern found in each column."""
    unpivoted_df = raw_df.unpivot([], list(parsers), "column_name", "value")
    value = F.col("value")
    total_rows = F.col("total_rows")
    is_unparseable = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parser(value).isNull())
            for name, parser in parsers.items()
        )
    )
    return (
        value_counts(unpivoted_df, "column_name", "value")
        .withColumn("unreadable_rows", F.when(is_unparseable, total_rows).otherwise(0))
        .groupBy("column_name", format_signature(value).alias("shape"))
        .agg(
            F.sum(total_rows).alias("total_rows"),
            F.sum("unreadable_rows").alias("unreadable_rows"),
            F.min(value).alias("example"),
        )
    )
