"""Verify that data quality checks fail on deliberately corrupted tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_dataframe, make_sale, values
from vendaval.operators import profiling, quality, reconciliation
from vendaval.operators.cleaning import build_fact
from vendaval.operators.marts import (
    CATEGORY_RETURNS,
    MARTS,
    PRODUCT_SALES,
    fact_summary,
)
from vendaval.operators.quality import CheckFailed, ExpectedCounts
from vendaval.sources.scratch import materialize

EXPECTED_COUNTS = ExpectedCounts(
    raw_rows=5,
    exact_duplicate_rows=1,
    clean_rows=3,
    revenue_eligible_rows=2,
    total_months=1,
)


@pytest.fixture(scope="module")
def raw(spark):
    other_sales = [
        make_sale(product_category="Pet", returned="true"),
        make_sale(product_category="Casa"),
    ]
    return create_dataframe(
        spark,
        "stg_sales_raw",
        [make_sale(), make_sale(), make_sale(quantity="dois"), *other_sales],
    )


@pytest.fixture(scope="module")
def fact(raw):
    return materialize(build_fact(raw))


@pytest.fixture(scope="module")
def stored(fact):
    return {mart.name: materialize(mart.build(fact)) for mart in MARTS}


def corrupt_table(df, **overrides):
    """Override the given columns for rows in the 'Pet' category."""
    is_pet = F.col("product_category") == "Pet"
    return df.withColumns(
        {n: F.when(is_pet, v).otherwise(F.col(n)) for n, v in overrides.items()}
    )


def get_failed_checks(checks_df, *columns):
    return values(checks_df.filter(F.col("validation_status") == "FAIL"), *columns)


def test_nulls_and_range_violations_are_counted_separately(fact):
    corrupted_df = corrupt_table(
        fact, quantity=None, net_revenue=None, unit_price=-1, discount_pct=2
    )
    assert values(quality.count_nulls(corrupted_df)) == [(0, 0, 1, 0, 0, 1)]
    assert values(quality.count_range_violations(corrupted_df)) == [(0, 1, 1, 0)]


def test_checklist_passes_valid_fact_and_counts_violations_in_corrupted_fact(raw, fact):
    raw_counts_df = profiling.duplicate_counts(raw)
    assert (
        values(
            quality.build_checklist(raw_counts_df, fact, EXPECTED_COUNTS),
            "validation_status",
        )
        == ["PASS"] * 6
    )
    corrupted_df = corrupt_table(
        fact, order_id=None, order_date=None, quantity=None, shipping_cost=-1
    )
    checks_df = quality.build_checklist(raw_counts_df, corrupted_df, EXPECTED_COUNTS)
    failed = get_failed_checks(checks_df, "validation_name", "actual_value")
    assert failed == [("invalid_numeric_values", "2"), ("null_required_fields", "2")]


def test_status_is_null_without_expected_count(raw, fact):
    checks_df = quality.build_checklist(
        profiling.duplicate_counts(raw), fact, ExpectedCounts(clean_rows=4)
    )
    statuses = [check.validation_status for check in checks_df.collect()]
    assert statuses == [None, None, "FAIL", None, "PASS", "PASS"]


def test_assert_metrics_reports_first_mismatched_count(fact):
    summary_df = fact_summary(fact)
    quality.assert_metrics(summary_df, EXPECTED_COUNTS)
    with pytest.raises(
        CheckFailed, match="revenue_eligible_rows is 2, but 3 was expected"
    ):
        quality.assert_metrics(
            summary_df, ExpectedCounts(revenue_eligible_rows=3, total_months=9)
        )


def test_one_cent_discrepancy_fails_only_affected_mart(fact, stored):
    corrupted_marts = {
        PRODUCT_SALES.name: corrupt_table(
            stored[PRODUCT_SALES.name], net_revenue=Decimal("100.01")
        )
    }
    checks_df = reconciliation.reconcile_totals(fact, stored | corrupted_marts)
    assert get_failed_checks(checks_df, "validation_name", "difference") == [
        ("product_net", Decimal("0.01"))
    ]


def test_return_count_mismatch_fails_affected_category(fact, stored):
    returns_df = corrupt_table(stored[CATEGORY_RETURNS.name], returned_orders=0)
    checks_df = reconciliation.reconcile_return_rates(fact, returns_df)
    assert get_failed_checks(checks_df, "product_category") == ["Pet"]


def test_missing_mart_category_is_detected_only_by_full_outer_join(fact, stored):
    returns_df = stored[CATEGORY_RETURNS.name].filter("product_category != 'Pet'")
    inner_join_df = reconciliation.reconcile_return_rates(fact, returns_df)
    assert values(inner_join_df, "validation_status") == ["PASS", "PASS"]
    full_join_df = reconciliation.reconcile_return_rates(fact, returns_df, how="full")
    assert get_failed_checks(full_join_df, "product_category") == ["Pet"]


def test_finds_missing_orphaned_and_mismatched_mart_rows(fact, stored):
    mart_df = corrupt_table(stored[PRODUCT_SALES.name], quantity_sold=2).filter(
        "product_category != 'Casa'"
    )
    updated_fact_df = fact.filter("product_category != 'Moda'")
    mismatches_df = reconciliation.find_mismatched_rows(
        PRODUCT_SALES, mart_df, updated_fact_df
    )
    assert values(mismatches_df, "product_category", "finding", "difference") == [
        ("Casa", "missing", -100),
        ("Moda", "orphan", 100),
        ("Pet", "different", 0),
    ]
