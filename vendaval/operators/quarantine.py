"""Failure analysis and recovery for records rejected during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import constant_rows, alias_columns, explode_rows, union_all
from vendaval.functions.text import normalize_text
from vendaval.operators import cleaning, corrections
from vendaval.operators.cleaning import VALIDITY_RULES
from vendaval.schema import SALES_COLUMNS
from vendaval.session import once_per_application


def parse_distinct_records(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and parse raw records, keeping the original strings in the `raw` struct."""
    return cleaning.type_rows(cleaning.distinct_records(raw_df), keep_raw=True)


def rejected_records(inspected: DataFrame) -> DataFrame:
    """Return invalid records as raw strings, listing the failing columns in `failed_rules`."""
    extra_columns = [
        name for name in inspected.columns if name not in (*SALES_COLUMNS, "raw")
    ]
    return inspected.filter(~cleaning.is_valid()).select(
        "raw.*", _failed_rules(), *extra_columns
    )


def rule_failure_summary(inspected: DataFrame) -> DataFrame:
    """Count records with a missing, unparseable or out-of-range value per validity rule."""
    rule_inputs = explode_rows(
        {
            "rule_name": name,
            "raw_value": F.col(f"raw.{name}"),
            "is_null": F.isnull(name),
        }
        for name in VALIDITY_RULES
    )
    cause = (
        F.when(normalize_text(F.col("raw_value")).isNull(), "missing")
        .when(F.col("is_null"), "unreadable")
        .otherwise("out_of_range")
    )
    failures_df = (
        inspected.filter(~cleaning.is_valid())
        .select("*", _failed_rules())
        .select("failed_rules", rule_inputs)
        .filter(F.array_contains("failed_rules", F.col("rule_name")))
        .select(
            "rule_name",
            cause.alias("cause"),
            (F.size("failed_rules") == 1).alias("is_sole"),
        )
    )
    all_rules_df = constant_rows(
        inspected.sparkSession, [{"rule_name": name} for name in VALIDITY_RULES]
    )
    counts = {
        f"{failure_type}_rows": F.count_if(F.col("cause") == failure_type)
        for failure_type in ("missing", "unreadable", "out_of_range")
    }
    counts |= {
        "failed_rows": F.count("cause"),
        "sole_failure_rows": F.count_if("is_sole"),
    }
    return (
        union_all([failures_df, all_rules_df])
        .groupBy("rule_name")
        .agg(*alias_columns(counts))
    )


def parse_repaired_records(rejected: DataFrame) -> DataFrame:
    """Apply known repairs to rejected records and reparse; `raw` keeps the original strings."""
    original_df = rejected.select(*SALES_COLUMNS, F.struct(*SALES_COLUMNS).alias("raw"))
    return cleaning.type_rows(
        original_df.withColumns(corrections.build_repair_expressions())
    )


@once_per_application
def _failed_rules() -> Column:
    failed_rules = F.array(
        *(F.when(~cleaning.passes(name), name) for name in VALIDITY_RULES)
    )
    return F.array_compact(failed_rules).alias("failed_rules")
