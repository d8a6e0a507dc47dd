"""Learn validation rules from a trusted load and check new deliveries against them.

Even a trusted load contains bad data, so each rule records its baseline violation rate as
`trusted_share`. A delivery fails a rule only if its violation rate is significantly higher.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.frames import (
    constant_rows,
    evaluate_once,
    group_duplicates,
    alias_columns,
    explode_rows,
    union_all,
)
from vendaval.functions.dates import utc_date
from vendaval.functions.text import format_signature
from vendaval.models import volumes
from vendaval.operators import cleaning
from vendaval.schema import SALES_COLUMNS
from vendaval.sources.scratch import materialize

NUMERIC_COLUMNS = ("quantity", "unit_price", "discount_pct", "shipping_cost")
FORMATTED_COLUMNS = ("order_id", "order_date", "customer_id", *NUMERIC_COLUMNS)
CODED_COLUMNS = (
    "region",
    "state",
    "channel",
    "product_category",
    "payment_status",
    "returned",
)

# Range rules exclude this fraction of the trusted values from each tail.
RANGE_TAIL = 0.001
# Widens the trusted load's low and high daily row count percentiles to get the volume bounds.
VOLUME_TOLERANCE_FACTOR = 1.5
# A sender's daily volume fails below this fraction of its median, if the drop is significant.
MIN_SENDER_SHARE = 0.1
# A delivery fails if its excess violations meet both the effect size and significance thresholds.
MIN_EXCESS_SHARE = 0.05
FALSE_ALARM_PROBABILITY = 1e-6

RULE_KEY = ["column_name", "rule_type"]
DELIVERY_KEY = ["delivery_date", "source_system"]


class Rule(NamedTuple):
    """A row of the rules table.

    The types are 'required' (parseable and not blank), 'format' and 'values' (one of `allowed`),
    'range' and 'daily_volume' (from `lower_bound` to `upper_bound`), and 'sender_volume' (at least
    `lower_bound` times the sender's median daily volume). Only `suggested` rules are checked.
    """

    column_name: str
    rule_type: str
    allowed: list[str] | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    trusted_share: float = 0.0
    suggested: bool = True

    def observed(self) -> Column:
        """Return the value to check, from a typed row, its `raw` text or a daily row count."""
        if self.rule_type == "daily_volume":
            return F.col("checked_rows")
        if self.rule_type == "format":
            return format_signature(F.col(f"raw.{self.column_name}"))
        return F.col(self.column_name).cast(
            "double" if self.rule_type == "range" else "string"
        )

    def is_broken(self) -> Column:
        """Return whether the observed value violates the rule. Nulls violate only 'required'."""
        if self.rule_type == "required":
            return F.isnull(self.column_name)
        if self.allowed is not None:
            return self.observed().isin(self.allowed).eqNullSafe(False)
        return (
            self.observed()
            .between(self.lower_bound, self.upper_bound)
            .eqNullSafe(False)
        )


def learn_rules(
    trusted: DataFrame,
    min_allowed_share: float = 0.002,
    max_trusted_share: float = 0.05,
) -> DataFrame:
    """Suggest rules from raw sales rows, without shuffling them.

    Rules are learned from fixed-size sketches of the valid rows only, so that common errors are not
    accepted. A value or format is allowed if it occurs in at least `min_allowed_share` of those
    rows. A second scan measures each candidate's violation rate over all rows. Rules with a rate
    above `max_trusted_share` are still returned, but not marked `suggested`.
    """
    typed = cleaning.type_rows(trusted, keep_raw=True)
    candidates = [Rule(name, "required") for name in SALES_COLUMNS]
    candidates += _propose_rules(cleaning.filter_valid_rows(typed), min_allowed_share)
    row_count, violation_counts = _count_violations(typed, candidates).first()
    rules = [
        rule._replace(
            trusted_share=violations / row_count,
            suggested=violations <= max_trusted_share * row_count,
        )
        for rule, violations in zip(candidates, violation_counts)
        if row_count
    ]
    volume_rules = [
        _learn_volume_rule(trusted),
        Rule("*", "sender_volume", lower_bound=MIN_SENDER_SHARE),
    ]
    return _rules_to_df(trusted.sparkSession, rules + volume_rules)


def check_deliveries(
    rules: DataFrame, feed: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Return one row per rule and delivery, with a `passed` flag.

    A delivery is one sender's messages for one UTC day. Volumes are checked on every day of the
    `period`, including days with no messages, both per sender and across all senders (with
    `source_system` set to '*'). The period defaults to the feed's date range, so pass it explicitly
    to detect an ongoing outage.
    """
    active_rules = [
        Rule(*row) for row in rules.filter("suggested").select(*Rule._fields).collect()
    ]
    row_rules = [rule for rule in active_rules if rule.column_name != "*"]
    messages = cleaning.type_rows(group_duplicates(feed), keep_raw=True)
    messages = messages.withColumn("delivery_date", utc_date("received_at"))
    deliveries = materialize(_count_violations(messages, row_rules, DELIVERY_KEY))

    results = []
    if row_rules:
        per_rule = explode_rows(
            {
                **_rule_key_values(rule),
                "trusted_share": rule.trusted_share,
                "violating_rows": F.col("violations")[index],
            }
            for index, rule in enumerate(row_rules)
        )
        results.append(
            deliveries.select("*", per_rule).withColumn(
                "passed", ~_is_significant_excess()
            )
        )
    period = (
        period or deliveries.agg(F.min("delivery_date"), F.max("delivery_date")).first()
    )
    results += [
        _check_volume(rule, deliveries, *period)
        for rule in active_rules
        if rule not in row_rules
    ]
    return union_all(results).select(
        *DELIVERY_KEY, *RULE_KEY, "checked_rows", "violating_rows", "passed"
    )


def build_rule_report(rules: DataFrame, checks: DataFrame) -> DataFrame:
    """Summarize the violating rows and failed deliveries for each rule."""
    failed = ~F.col("passed")
    metrics = {
        "checked_rows": F.sum("checked_rows"),
        "violating_rows": F.sum("violating_rows"),
        "checked_deliveries": F.count("*"),
        "failed_deliveries": F.count_if(failed),
        "first_failure": F.min(F.when(failed, F.col("delivery_date"))),
        "last_failure": F.max(F.when(failed, F.col("delivery_date"))),
    }
    return rules.join(
        checks.groupBy(RULE_KEY).agg(*alias_columns(metrics)), RULE_KEY, "left"
    )


def _check_volume(
    rule: Rule, deliveries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    result_cols = {
        **_rule_key_values(rule),
        "violating_rows": F.lit(None).cast("bigint"),
    }
    if rule.rule_type == "daily_volume":
        daily_counts = volumes.daily_volumes(deliveries, first_day, last_day)
        return daily_counts.select(
            "*",
            *alias_columns(
                result_cols | {"source_system": "*", "passed": ~rule.is_broken()}
            ),
        )
    observed = F.col("checked_rows")
    expected = F.col("usual_rows")
    is_significant = (
        volumes.chernoff_bound(observed, expected) < FALSE_ALARM_PROBABILITY
    )
    is_low_volume = (observed < rule.lower_bound * expected) & is_significant
    daily_counts = volumes.sender_volumes(deliveries, last_day)
    return daily_counts.select(
        "*", *alias_columns(result_cols | {"passed": ~is_low_volume})
    )


def _propose_rules(valid: DataFrame, min_allowed_share: float) -> Iterator[Rule]:
    candidates = [Rule(name, "format") for name in FORMATTED_COLUMNS]
    candidates += [Rule(name, "values") for name in CODED_COLUMNS]
    candidates += [Rule(name, "range") for name in NUMERIC_COLUMNS]
    top_k = round(1 / min_allowed_share)

    def build_sketch(rule: Rule) -> Column:
        if rule.rule_type == "range":
            return F.percentile_approx(rule.observed(), [RANGE_TAIL, 1 - RANGE_TAIL])
        return F.call_function(
            "approx_top_k", rule.observed(), F.lit(top_k), F.lit(20 * top_k)
        )

    row_count, *sketches = valid.agg(
        F.count("*"), *map(build_sketch, candidates)
    ).first()
    for rule, sketch in zip(candidates, sketches):
        if sketch and rule.rule_type == "range":
            yield rule._replace(lower_bound=sketch[0], upper_bound=sketch[1])
        elif sketch:
            frequent_values = {
                value
                for value, count in sketch
                if count >= min_allowed_share * row_count
            }
            yield rule._replace(allowed=sorted(frequent_values - {None}))


def _learn_volume_rule(trusted: DataFrame) -> Rule:
    daily_counts = (
        trusted.groupBy(cleaning.typed("order_date").alias("day")).count().dropna()
    )
    (quantiles,) = daily_counts.agg(F.percentile_approx("count", [0.02, 0.98])).first()
    bounds = (
        (quantiles[0] / VOLUME_TOLERANCE_FACTOR, quantiles[1] * VOLUME_TOLERANCE_FACTOR)
        if quantiles
        else ()
    )
    return Rule("*", "daily_volume", None, *bounds)


def _count_violations(
    typed: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    flags = {f"breaks_{index}": rule.is_broken() for index, rule in enumerate(rules)}
    violations = (
        F.array(*map(F.count_if, flags)).cast("array<bigint>").alias("violations")
    )
    checked_rows = F.count("*").alias("checked_rows")
    return (
        evaluate_once(typed, flags).groupBy(*group_cols).agg(checked_rows, violations)
    )


def _rules_to_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    nullable_types = {
        "allowed": "array<string>",
        "lower_bound": "double",
        "upper_bound": "double",
    }
    df = constant_rows(spark, [rule._asdict() for rule in rules])
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in nullable_types.items()}
    )


def _rule_key_values(rule: Rule) -> dict[str, str]:
    return {"column_name": rule.column_name, "rule_type": rule.rule_type}


def _is_significant_excess() -> Column:
    """Return whether the violation rate significantly exceeds `trusted_share`."""
    row_count = F.col("checked_rows")
    observed = F.col("violating_rows")
    expected = row_count * F.greatest("trusted_share", F.lit(RANGE_TAIL))
    is_large = observed - expected > MIN_EXCESS_SHARE * row_count
    return is_large & (
        volumes.chernoff_bound(observed, expected) < FALSE_ALARM_PROBABILITY
    )
