"""Test fact table, mart and report logic on datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tests.support import assert_equal_frames, make_sale, values
from vendaval.operators import cleaning, marts, profiling, quality, quarantine, reports
from vendaval.operators.corrections import build_corrected_fact
from vendaval.schema import SALES_COLUMNS
from vendaval.sources.inputs import read_input


def test_removes_only_exact_raw_duplicates(staged):
    raw_df = staged(
        make_sale(),
        make_sale(),
        make_sale(region=" Sul"),
        make_sale(payment_status="PAID"),
    )
    assert (
        values(cleaning.build_fact(raw_df), "region", "payment_status")
        == [("Sul", "paid")] * 3
    )


def test_corrected_fact_repairs_reparses_and_deduplicates_normalized_rows(staged):
    raw_df = staged(
        make_sale(),
        make_sale(region=" Sul"),
        make_sale(order_date="05/03/2024"),
        make_sale(quantity="2,0"),
        make_sale(unit_price="R$ 1.000", discount_pct="5,5%"),
    )
    assert values(cleaning.build_fact(raw_df), "net_revenue") == [
        Decimal("0.45"),
        100,
        100,
    ]
    assert values(build_corrected_fact(raw_df), "net_revenue") == [100, 200, 945]


def test_duplicate_counts_include_rows_with_nulls(staged):
    null_row = dict.fromkeys(SALES_COLUMNS)
    raw_df = staged(
        null_row, null_row, null_row, make_sale(state=None), make_sale(state="")
    )
    assert values(profiling.duplicate_counts(raw_df)) == [(5, 3, 2)]


def test_each_validation_rule_rejects_its_invalid_value(staged):
    invalid_values = {
        "order_id": " ",
        "order_date": "05/03/2024",
        "product_category": None,
        "product_name": "",
        "region": "\t",
        "channel": None,
        "quantity": "0",
        "unit_price": "-0.01",
        "discount_pct": "101%",
        "shipping_cost": "grátis",
        "payment_status": "refunded",
        "returned": "yes",
    }
    raw_df = staged(
        *(
            make_sale(**{name: value, "salesperson": name})
            for name, value in invalid_values.items()
        )
    )
    rejected_df = quarantine.rejected_records(quarantine.parse_distinct_records(raw_df))
    failed_rules = dict(values(rejected_df, "salesperson", "failed_rules"))
    assert failed_rules == {name: [name] for name in invalid_values}
    assert cleaning.build_fact(raw_df).isEmpty()
    assert values(quality.find_conversion_rejects(raw_df), "rejection_reason") == [
        "invalid_date"
    ]


def test_null_optional_columns_and_boundary_values_are_valid(fact_of):
    null_optional_fields = dict.fromkeys(
        ["customer_id", "customer_name", "state", "salesperson"]
    )
    fact_df = fact_of(
        make_sale(**null_optional_fields),
        make_sale(unit_price="0"),
        make_sale(discount_pct="1"),
    )
    assert values(fact_df, "net_revenue") == [0, 0, 100]


def test_accepts_custom_validation_rules(staged):
    typed_df = cleaning.type_rows(
        staged(
            make_sale(quantity="5"), make_sale(quantity="50"), make_sale(quantity=None)
        )
    )
    valid_df = cleaning.filter_valid_rows(
        typed_df, {"quantity": lambda value: value < 10}
    )
    assert values(valid_df, "quantity") == [5]


def test_recognizes_revenue_only_for_paid_unreturned_sales(fact_of):
    fact_df = fact_of(
        make_sale(), make_sale(returned="true"), make_sale(payment_status="pending")
    )
    revenue = values(
        fact_df, "net_revenue", "is_revenue_eligible", "recognized_net_revenue"
    )
    assert revenue == [(100, False, 0), (100, False, 0), (100, True, 100)]


def test_decimal_overflow_raises_only_for_valid_rows(staged):
    overflow_sale = make_sale(quantity=str(10**10))
    assert cleaning.build_fact(staged(overflow_sale | {"region": None})).collect() == []
    with pytest.raises(ArithmeticException):
        cleaning.build_fact(staged(overflow_sale)).collect()


def test_fact_is_unaffected_by_partitioning_or_duplicate_input(spark, awkward_tables):
    raw_df = read_input(spark, awkward_tables, "stg_sales_raw")
    repartitioned_df = raw_df.union(raw_df).repartition(5)
    assert_equal_frames(
        cleaning.build_fact(repartitioned_df), cleaning.build_fact(raw_df)
    )


def test_counts_each_order_once_per_group(fact_of):
    fact_df = fact_of(
        make_sale(),
        make_sale(product_name="Saia", returned="true"),
        make_sale(order_date="2024-05-01", returned="true"),
    )
    assert values(marts.MONTHLY_SALES.build(fact_df)) == [
        (date(2024, 3, 1), 200, 1, 100, 1),
        (date(2024, 5, 1), 100, 1, 0, 0),
    ]
    assert values(marts.CATEGORY_SALES.build(fact_df)) == [("Moda", 300, 1, 300, 100)]
    assert values(marts.CATEGORY_RETURNS.build(fact_df)) == [("Moda", 1, 1, 100.0)]
    assert marts.fact_summary(fact_df).first().total_months == 2


def test_reports_use_documented_sort_order(fact_of):
    fact_df = fact_of(
        make_sale(
            order_date="2024-02-01",
            product_category="B",
            product_name="x",
            unit_price="5",
        ),
        make_sale(
            order_date="2024-01-01",
            product_category="A",
            product_name="x",
            unit_price="5",
        ),
        make_sale(
            product_category="C", product_name="w", unit_price="5", region="Norte"
        ),
        make_sale(
            product_category="D", unit_price="20", channel="Site", returned="true"
        ),
    )

    def collect_report(report, mart, *columns):
        return [
            tuple(row[name] for name in columns)
            for row in report(mart.build(fact_df)).collect()
        ]

    months = collect_report(reports.monthly_revenue, marts.MONTHLY_SALES, "order_month")
    assert months == [(date(2024, month, 1),) for month in (1, 2, 3)]
    ranking = collect_report(
        reports.category_ranking, marts.CATEGORY_SALES, "product_category"
    )
    rates = collect_report(
        reports.return_rates, marts.CATEGORY_RETURNS, "product_category"
    )
    assert ranking == rates == [("D",), ("A",), ("B",), ("C",)]
    top_products = collect_report(
        reports.top_products, marts.PRODUCT_SALES, "place", "product_category"
    )
    assert top_products == [(1, "D"), (2, "C"), (3, "A")]
    pairs = collect_report(
        reports.region_channel_revenue, marts.REGION_CHANNEL_SALES, "region", "channel"
    )
    assert pairs == [("Norte", "Loja"), ("Sul", "Site"), ("Sul", "Loja")]
