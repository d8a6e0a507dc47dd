"""Build fact rows from raw text: deduplicate, parse, validate and add revenue columns.

Columns other than the sixteen sales export columns pass through every step unchanged. The larger
expressions are cached, since building one takes hundreds of calls into the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.lookup import split_duplicate_candidates
from vendaval.frames import evaluate_once, group_duplicates, union_all
from vendaval.functions import money, parsing
from vendaval.functions.text import normalize_case, normalize_text
from vendaval.schema import LINE_MONEY_TYPE, PAYMENT_STATUSES, SALES_COLUMNS
from vendaval.session import once_per_application
from vendaval.sources.scratch import materialize

Parser = Callable[[Column], Column]
Rule = Callable[[Column], Column]

CONVERTERS: Mapping[str, Parser] = {
    "order_date": parsing.parse_date,
    "quantity": parsing.parse_integer,
    "unit_price": parsing.parse_money,
    "discount_pct": parsing.parse_percent,
    "shipping_cost": parsing.parse_money,
    "returned": parsing.parse_boolean,
}
PARSERS: Mapping[str, Parser] = {
    **dict.fromkeys(SALES_COLUMNS, normalize_text),
    "state": partial(normalize_case, case="upper"),
    "payment_status": partial(normalize_case, case="lower"),
    **CONVERTERS,
}

# Validation rules for the parsed value of each column. Null fails every rule.
VALIDITY_RULES: Mapping[str, Rule] = {
    "order_id": F.isnotnull,
    "order_date": F.isnotnull,
    "product_category": F.isnotnull,
    "product_name": F.isnotnull,
    "region": F.isnotnull,
    "channel": F.isnotnull,
    "quantity": lambda value: value > 0,
    "unit_price": lambda value: value >= 0,
    "discount_pct": lambda value: value.between(0, 1),
    "shipping_cost": lambda value: value >= 0,
    "payment_status": lambda value: value.isin(*PAYMENT_STATUSES),
    "returned": F.isnotnull,
}


def build_fact(raw: DataFrame, *, is_stored: bool = False) -> DataFrame:
    """Build one fact row per distinct valid sales record in a staging table or feed.

    Deduplication runs before parsing, so records that differ only in padding are both kept. Columns
    without a validation rule are parsed last, so Spark can prune those that a query does not use.
    """
    records = distinct_records(raw, is_stored=is_stored)
    validated = to_fact_rows(type_rows(records, list(VALIDITY_RULES)))
    return validated.withColumns(
        {name: typed(name) for name in SALES_COLUMNS if name not in VALIDITY_RULES}
    )


def build_merged_fact(
    staging: DataFrame, feed: DataFrame, staged_fact: DataFrame | None = None
) -> DataFrame:
    """Build fact rows from two stored sources; `is_staged` flags the rows present in staging.

    If `staged_fact`, the stored fact for this staging table, is given, only new records from the
    feed are cleaned. They are materialized, so the result can be reread without recomputation.
    """
    records = union_all(
        source.select(*SALES_COLUMNS, F.lit(is_staged).alias("is_staged"))
        for source, is_staged in ((staging, True), (feed, False))
    )
    is_staged = F.bool_or("is_staged").alias("is_staged")
    candidates, unique = split_duplicate_candidates(records, SALES_COLUMNS)
    merged = group_duplicates(
        candidates, is_staged, ignoring=["is_staged"]
    ).unionByName(unique)
    if staged_fact is None:
        return to_fact_rows(type_rows(merged))
    new_rows = materialize(to_fact_rows(type_rows(merged.filter("NOT is_staged"))))
    return new_rows.unionByName(staged_fact.withColumn("is_staged", F.lit(True)))


def distinct_records(raw: DataFrame, *, is_stored: bool = False) -> DataFrame:
    """Deduplicate raw rows on the sales columns, dropping all other columns.

    With `is_stored`, `raw` is scanned three times and only duplicate candidates are shuffled.
    """
    records = raw.select(*SALES_COLUMNS)
    if not is_stored:
        return group_duplicates(records)
    candidates, unique = split_duplicate_candidates(records, SALES_COLUMNS)
    return group_duplicates(candidates).unionByName(unique)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows and record each row's occurrence count in `copies`."""
    return group_duplicates(df, F.count("*").alias("copies"))


@once_per_application
def typed(name: str) -> Column:
    """Return the expression that parses the raw sales column `name`."""
    return PARSERS[name](F.col(name))


def type_rows(
    raw: DataFrame, columns: Sequence[str] = SALES_COLUMNS, *, keep_raw: bool = False
) -> DataFrame:
    """Parse raw sales columns into their types; unparseable values become null.

    With `keep_raw`, the original text of those columns is preserved in the struct `raw`.
    """
    if keep_raw:
        raw = raw.withColumn("raw", F.struct(*columns))
    # In a single step, the generated method would exceed the JIT size limit and run interpreted.
    converted = evaluate_once(
        raw, {name: typed(name) for name in columns if name in CONVERTERS}
    )
    text_exprs = {name: typed(name) for name in columns if name not in CONVERTERS}
    return evaluate_once(converted, text_exprs) if text_exprs else converted


@once_per_application
def passes(name: str) -> Column:
    """Return whether the typed column `name` passes its validation rule; never null."""
    return VALIDITY_RULES[name](F.col(name)).eqNullSafe(True)


@once_per_application
def is_valid() -> Column:
    """Return whether a typed row passes every validation rule; never null."""
    return reduce(and_, map(passes, VALIDITY_RULES))


def filter_valid_rows(
    rows: DataFrame, rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Keep the typed rows that pass all `rules`, which default to VALIDITY_RULES."""
    if rules is None:
        return rows.filter(is_valid())
    return rows.filter(
        reduce(and_, (rule(F.col(name)) for name, rule in rules.items()))
    )


@once_per_application
def line_revenue() -> Column:
    """Return the net revenue of a valid typed row, excluding shipping."""
    return money.net_revenue(
        F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    )


@once_per_application
def is_revenue_eligible() -> Column:
    """Return whether a typed row is paid and not returned."""
    return (F.col("payment_status") == "paid") & ~F.col("returned")


def add_recognized_revenue(rows: DataFrame) -> DataFrame:
    """Set `is_revenue_eligible` and `recognized_net_revenue` from status, return and revenue."""
    eligible = is_revenue_eligible()
    recognized = (
        F.when(eligible, F.col("net_revenue")).otherwise(0).cast(LINE_MONEY_TYPE)
    )
    return rows.withColumns(
        {"is_revenue_eligible": eligible, "recognized_net_revenue": recognized}
    )


def to_fact_rows(rows: DataFrame) -> DataFrame:
    """Keep the valid typed rows and add their three revenue columns."""
    return add_recognized_revenue(
        filter_valid_rows(rows).withColumn("net_revenue", line_revenue())
    )
