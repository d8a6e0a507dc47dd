"""Data quality metrics and checks for typed sales tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import (
    count_where,
    alias_columns,
    explode_rows,
    combine_summaries,
    union_all,
)
from vendaval.operators import cleaning
from vendaval.operators.marts import summary_measures
from vendaval.operators.profiling import duplicate_count_aggregates, value_counts

REQUIRED_COLUMNS = ("order_id", "order_date", "quantity", "unit_price", "discount_pct")
REVENUE_INPUTS = ("quantity", "unit_price", "discount_pct")
STATUS_COLUMNS = ("payment_status", "returned")
NULL_COUNTERS = tuple(f"null_{name}" for name in (*REQUIRED_COLUMNS, "net_revenue"))
RAW_COUNTS = ("raw_rows", "unique_raw_rows", "exact_duplicate_rows")
VOLUME_FUNNEL = (*RAW_COUNTS, "clean_rows", "revenue_eligible_rows")

# Maps each numeric column to the counter that reports its out-of-range values.
RANGE_COUNTERS = {
    "quantity": "invalid_quantity",
    "unit_price": "invalid_unit_price",
    "discount_pct": "invalid_discount",
    "shipping_cost": "invalid_shipping_cost",
}
# Rejection reason for each column that fails type conversion; only the first match is reported.
REJECTION_REASONS = {"quantity": "invalid_quantity", "order_date": "invalid_date"}


class CheckFailed(RuntimeError):
    """Raised when stored data fails a blocking data quality check."""


@dataclass(frozen=True)
class ExpectedCounts:
    """Expected counts for a load. Fields left as None are not checked."""

    raw_rows: int | None = None
    exact_duplicate_rows: int | None = None
    clean_rows: int | None = None
    revenue_eligible_rows: int | None = None
    total_months: int | None = None


NO_EXPECTATIONS = ExpectedCounts()


def check_status(passed: Column) -> Column:
    """Return 'PASS' where the condition is true and 'FAIL' where it is false or null."""
    return F.when(passed, "PASS").otherwise("FAIL").alias("validation_status")


def fact_measures(fact_df: DataFrame) -> DataFrame:
    """Compute all fact table metrics for the summary, quality report and validation in one row."""
    conditions = _null_conditions(fact_df, REQUIRED_COLUMNS) | _range_conditions()
    counters = {name: F.count_if(condition) for name, condition in conditions.items()}
    checklist_aggs = _checklist_measures(F.lit(True), F.col("is_revenue_eligible"))
    return fact_df.agg(*alias_columns(checklist_aggs | counters | summary_measures()))


def staging_funnel(raw_df: DataFrame) -> DataFrame:
    """Compute the VOLUME_FUNNEL counts in a single pass, without writing the fact table."""
    is_valid = cleaning.is_valid()
    return cleaning.type_rows(cleaning.dedup_exact(raw_df)).agg(
        *alias_columns(duplicate_count_aggregates()),
        F.count_if(is_valid).alias("clean_rows"),
        F.count_if(is_valid & cleaning.is_revenue_eligible()).alias(
            "revenue_eligible_rows"
        ),
    )


def count_nulls(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return a single row with the null count of each column and of net revenue.

    If there is no `net_revenue` column, rows with a null revenue input are counted instead.
    """
    return count_where(df, _null_conditions(df, columns))


def count_range_violations(df: DataFrame) -> DataFrame:
    """Return a single row with the out-of-range count of each numeric column, ignoring nulls."""
    return count_where(df, _range_conditions())


def count_value_combinations(
    df: DataFrame, columns: Sequence[str] = STATUS_COLUMNS
) -> DataFrame:
    """Count rows per combination of values, sorted by `columns`."""
    return value_counts(df, *columns).orderBy(*columns)


def count_valid_rows_by_status(typed_df: DataFrame) -> DataFrame:
    """Count all (`typed_rows`) and valid (`total_rows`) rows per payment status and return flag."""
    return (
        typed_df.groupBy(*STATUS_COLUMNS)
        .agg(
            F.count("*").alias("typed_rows"),
            F.count_if(cleaning.is_valid()).alias("total_rows"),
        )
        .orderBy(*STATUS_COLUMNS)
    )


def find_conversion_rejects(raw_df: DataFrame) -> DataFrame:
    """Return distinct raw rows whose quantity or date fails type conversion, with the reason."""
    reason = F.coalesce(
        *(
            F.when(cleaning.typed(name).isNull(), code)
            for name, code in REJECTION_REASONS.items()
        )
    )
    # Filter before deduplicating so that only the few rejected rows are shuffled.
    rejected_df = cleaning.distinct_records(raw_df.filter(reason.isNotNull()))
    return rejected_df.select(
        "order_id",
        "order_date",
        "product_name",
        *REVENUE_INPUTS,
        reason.alias("rejection_reason"),
    )


def quality_overview(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five quality report sections into (section, item, total) rows."""
    status_label = F.format_string("%s/%s", *STATUS_COLUMNS)
    conditions = {
        code: F.col("rejection_reason") == code for code in REJECTION_REASONS.values()
    }
    counters = {name: sections[name] for name in ("volume", "nulls", "ranges")}
    counters["rejected"] = count_where(sections["rejected"], conditions)
    items = {
        name: df.unpivot([], df.columns, "item", "total")
        for name, df in counters.items()
    }
    items["values"] = (
        sections["values"].select(status_label, "total_rows").toDF("item", "total")
    )
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in items.items()
    )


def metric_checks(summary_df: DataFrame, expected: ExpectedCounts) -> DataFrame:
    """Compare a `fact_summary` with the expected row, eligible-row and month counts."""
    metric_columns = {
        "clean_rows": "total_rows",
        "revenue_eligible_rows": "revenue_eligible_rows",
        "total_months": "total_months",
    }
    checks = explode_rows(
        {
            "name": name,
            "actual": F.col(column),
            "expected": _count(getattr(expected, name)),
        }
        for name, column in metric_columns.items()
    )
    return summary_df.select(checks).withColumn(
        "passed", F.col("actual") == F.col("expected")
    )


def assert_metrics(summary_df: DataFrame, expected: ExpectedCounts) -> None:
    """Raise CheckFailed for the first failure in `metric_checks`, if any."""
    if expected == NO_EXPECTATIONS:
        return
    failed = metric_checks(summary_df, expected).filter(~F.col("passed")).first()
    if failed:
        raise CheckFailed(
            f"{failed.name} is {failed.actual}, but {failed.expected} was expected"
        )


def build_checklist(
    raw_counts_df: DataFrame, fact_df: DataFrame, expected: ExpectedCounts
) -> DataFrame:
    """Run `evaluate_checklist` on the staging `duplicate_counts` and a stored fact table."""
    return evaluate_checklist(
        combine_summaries(raw_counts_df, fact_measures(fact_df)), expected
    )


def build_pre_post_filter_checklist(
    raw_df: DataFrame, expected: ExpectedCounts
) -> DataFrame:
    """Build the checklist for valid rows ('fact') and all typed rows ('unfiltered') in one pass."""
    subject_filters = {"fact": cleaning.is_valid(), "unfiltered": F.lit(True)}
    is_eligible = cleaning.is_revenue_eligible()
    subject_metrics = F.array(
        *(
            F.struct(
                *alias_columns(
                    {"subject": name, **_checklist_measures(F.col(name), is_eligible)}
                )
            )
            for name in subject_filters
        )
    )
    metrics_df = (
        cleaning.type_rows(cleaning.dedup_exact(raw_df))
        .withColumns(subject_filters)
        .agg(
            *alias_columns(duplicate_count_aggregates()),
            subject_metrics.alias("per_subject"),
        )
        .select("*", F.inline("per_subject"))
    )
    return evaluate_checklist(metrics_df, expected, "subject")


def evaluate_checklist(
    metrics_df: DataFrame, expected: ExpectedCounts, *labels: str
) -> DataFrame:
    """Evaluate six ordered count checks. The status is null for checks with no expected count."""
    volume_metrics = (
        "raw_rows",
        "exact_duplicate_rows",
        "clean_rows",
        "revenue_eligible_rows",
    )
    expected_counts = {name: getattr(expected, name) for name in volume_metrics}
    expected_counts |= {"null_required_fields": 0, "invalid_numeric_values": 0}
    checks = explode_rows(
        {
            "validation_order": position,
            "validation_name": name,
            "actual_value": F.col(name).cast("string"),
            "expected_value": _count(expected_count).cast("string"),
        }
        for position, (name, expected_count) in enumerate(
            expected_counts.items(), start=1
        )
    )
    actual_value = F.col("actual_value")
    expected_value = F.col("expected_value")
    status = F.when(
        expected_value.isNotNull(), check_status(actual_value == expected_value)
    )
    return metrics_df.select(*labels, checks).withColumn("validation_status", status)


def _null_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    inputs = ["net_revenue"] if "net_revenue" in df.columns else REVENUE_INPUTS
    conditions = {f"null_{name}": F.isnull(name) for name in columns}
    return conditions | {
        "null_net_revenue": _count_true([F.isnull(name) for name in inputs]) > 0
    }


def _range_conditions() -> dict[str, Column]:
    rules = cleaning.VALIDITY_RULES
    return {
        counter: ~rules[name](F.col(name)) for name, counter in RANGE_COUNTERS.items()
    }


def _checklist_measures(row_filter: Column, is_eligible: Column) -> dict[str, Column]:
    counts = {
        "clean_rows": F.lit(1),
        "revenue_eligible_rows": is_eligible.cast("int"),
        "null_required_fields": _count_true(
            [F.isnull("order_id"), F.isnull("order_date")]
        ),
        "invalid_numeric_values": _count_true(
            [~cleaning.passes(name) for name in RANGE_COUNTERS]
        ),
    }
    return {
        name: F.coalesce(F.sum(F.when(row_filter, n)), F.lit(0))
        for name, n in counts.items()
    }


def _count_true(conditions: Sequence[Column]) -> Column:
    return reduce(add, (condition.cast("int") for condition in conditions))


def _count(value: int | None) -> Column:
    return F.lit(value).cast("bigint")
