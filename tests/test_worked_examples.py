"""Boundary tests for each business rule, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal
from math import log

import pytest

from tests.support import (
    CSV_HEADER,
    at,
    make_csv_line,
    make_export_file,
    make_export_lines,
    make_message,
    make_sale,
    update,
    values,
    write_inputs,
)
from vendaval.queries.catalog import all_queries
from vendaval.schema import WALK_IN_CUSTOMER

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *sales, **tables):
        return all_queries()[query_name](
            spark, write_inputs(tmp_path, stg_sales_raw=sales, **tables)
        )

    return run_query


def make_priced_sale(price, order_date="2024-03-05", **overrides):
    return make_sale(unit_price=str(price), order_date=order_date, **overrides)


def test_monthly_growth_uses_calendar_months_and_resets_ytd(run):
    amounts = {
        "unit_price": Decimal(40),
        "discount_pct": Decimal(0),
        "shipping_cost": Decimal(0),
    }
    archived_sale = make_sale(
        order_date=date(2022, 12, 9), quantity=1, returned=False, **amounts
    )
    sales = [
        make_priced_sale(100, "2023-12-31"),
        make_priced_sale(0, "2024-01-01"),
        make_priced_sale(30, "2024-02-01"),
    ]
    growth_df = run(
        "report_monthly_growth",
        *sales,
        make_priced_sale(7, "2024-04-01"),
        sales_archive=[archived_sale],
    )
    assert values(growth_df.drop("product_category")) == [
        (date(2022, 12, 1), 40, None, None, None, None, 40),
        (date(2023, 12, 1), 100, None, 40, None, 2.5, 100),
        (JANUARY, 0, 100, None, 0.0, None, 0),
        (FEBRUARY, 30, 0, None, None, None, 30),
        (date(2024, 4, 1), 7, None, None, None, None, 37),
    ]


def test_cube_counts_multi_category_order_once_in_rollups(run):
    cube_df = run(
        "sales_cube",
        make_priced_sale(100),
        make_priced_sale(30, product_category="Pet", returned="true"),
    )
    by_category = [
        (None, 130, 100, 1, 1),
        ("Moda", 100, 100, 1, 0),
        ("Pet", 30, 0, 1, 1),
    ]
    assert values(cube_df) == [
        (month, category, region, channel, *measures)
        for month in (None, MARCH)
        for category, *measures in by_category
        for region in (None, "Sul")
        for channel in (None, "Loja")
    ]


def test_rolling_windows_span_exactly_7_and_28_days(run):
    customer_by_day = {1: "a", 7: "a", 8: None, 28: "b", 29: "c"}
    sales = [
        make_priced_sale(n, f"2024-03-{n}", order_id=str(n), customer_id=customer_id)
        for n, customer_id in customer_by_day.items()
    ]
    assert [
        (order_date.day, *rest)
        for _, order_date, *rest in values(run("rolling_daily_sales", *sales))
    ] == [
        (1, 1, 1, 1, 1),
        (7, 7, 8, 2, 1),
        (8, 8, 15, 3, 1),
        (28, 28, 28, 4, 2),
        (29, 29, 57, 4, 3),
    ]


def test_revenue_bridge_classifies_returned_unpaid_sale_by_payment_status(run):
    bridge_df = run(
        "revenue_bridge",
        make_priced_sale(100, discount_pct="10%"),
        make_priced_sale("0.005"),
        make_priced_sale(20, returned="true"),
        make_priced_sale(7, payment_status="pending", returned="true"),
        make_priced_sale(3, payment_status="cancelled"),
    )
    gross, net, recognized = map(Decimal, ("130.01", "120.01", "90.01"))
    assert values(bridge_df) == [(MARCH, "Moda", gross, 10, net, 3, 7, 20, recognized)]


def test_deviation_of_exactly_five_times_spread_is_not_an_anomaly(run):
    mondays = [
        str(date.fromordinal(JANUARY.toordinal() + 7 * week)) for week in range(9)
    ]
    sales = [
        make_priced_sale(price, day, channel=channel)
        for channel, last_price in (("at", 145), ("beyond", "145.01"))
        for price, day in zip([10, 20, 30, 40, 50, 60, 70, 80, last_price], mondays)
    ]
    daily_df = run("detect_revenue_anomalies", *sales)
    assert values(
        daily_df.filter(daily_df.order_date == date(2024, 2, 26)).drop("order_date")
    ) == [
        ("at", 145, 45, 20, False),
        ("beyond", Decimal("145.01"), 45, 20, True),
    ]


def test_abc_class_changes_after_80_and_95_percent_thresholds(run):
    sales = [
        make_priced_sale(price, product_name=name)
        for name, price in zip("abcde", (50, 30, 10, 5, 5))
    ]
    assert values(run("product_abc_classes", *sales).drop("product_category")) == [
        ("a", 50, 1, 50, "A"),
        ("b", 30, 2, 80, "A"),
        ("c", 10, 3, 90, "B"),
        ("d", 5, 4, 95, "B"),
        ("e", 5, 5, 100, "C"),
    ]


def test_salespeople_with_equal_revenue_share_a_rank(run):
    ranking_df = run(
        "salesperson_ranking",
        make_priced_sale("10.00", salesperson="Ada"),
        make_priced_sale("0.01", salesperson="Ada", order_id="2", returned="true"),
        make_priced_sale("10.01", salesperson="Bia"),
        make_priced_sale(5, salesperson="Caio"),
        make_priced_sale(99, salesperson=None),
    )
    tied_revenue = Decimal("10.01")
    assert values(ranking_df.drop("order_month", "region")) == [
        ("Ada", tied_revenue, 10, 2, 1, Decimal("5.01"), 1),
        ("Bia", tied_revenue, tied_revenue, 1, 0, tied_revenue, 1),
        ("Caio", 5, 5, 1, 0, 5, 3),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    sales = [
        make_priced_sale(
            price,
            f"2024-03-{day}",
            customer_id=customer_id,
            order_id=f"{customer_id}{day}",
        )
        for customer_id, day, price in zip(
            "abcdee", (1, 2, 2, 4, 3, 5), (50, 40, 30, 30, 5, 5)
        )
    ]
    scores_df = run(
        "customer_rfm_scores",
        *sales,
        make_priced_sale(999, customer_id=WALK_IN_CUSTOMER),
    )
    assert [
        (customer_id, last_order_date.day, *rest)
        for customer_id, last_order_date, *rest in values(scores_df)
    ] == [
        ("a", 1, 1, 50, 1, 1, 5),
        ("b", 2, 1, 40, 2, 1, 4),
        ("c", 2, 1, 30, 2, 1, 2),
        ("d", 4, 1, 30, 4, 1, 2),
        ("e", 5, 2, 10, 5, 5, 1),
    ]


def test_cohort_retention_uses_calendar_months(run):
    january_cohort_orders = [
        ("a", "2024-01-31"),
        ("a", "2024-02-01"),
        ("b", "2024-01-01"),
        ("b", "2025-01-31"),
    ]
    march_orders = [("c", "2024-03-01"), (None, "2024-03-01")]
    sales = [
        make_priced_sale(10, day, customer_id=customer_id)
        for customer_id, day in january_cohort_orders + march_orders
    ]
    assert values(run("customer_cohort_retention", *sales)) == [
        (JANUARY, 0, 2, 2, 20, 1.0),
        (JANUARY, 1, 2, 1, 10, 0.5),
        (JANUARY, 12, 2, 1, 10, 0.5),
        (MARCH, 0, 1, 1, 10, 1.0),
    ]


def test_price_of_exactly_ten_times_median_is_not_an_outlier(run):
    sales = [
        make_priced_sale(price, order_id=str(price))
        for price in ("0.99", 1, 10, 20, 100, "100.01")
    ]
    small_sample_sales = [
        make_priced_sale(price, product_name="Saia") for price in (1, 2, 3, 999)
    ]
    outliers_df = run("find_price_outliers", *sales, *small_sample_sales)
    actual = values(outliers_df, "order_id", "median_price", "direction")
    assert actual == [("0.99", 10, "low"), ("100.01", 10, "high")]


def test_detects_feed_drift_in_region_distribution(run):
    sales = [make_sale(order_id=order_id) for order_id in "123"]
    drift_df = run(
        "detect_feed_drift",
        *sales,
        sales_feed=[make_message(n, region="Norte") for n in (1, 2)],
    )
    # The region proportions shift from 7/8 and 1/8 to 1/4 and 3/4.
    expected_psi = pytest.approx(5 / 8 * log(7 / 2) + 5 / 8 * log(6))
    assert {name: tuple(rest) for name, *rest in values(drift_df)} == {
        "region": (2, 3, 1, expected_psi),
        **dict.fromkeys(
            ("state", "channel", "product_category", "payment_status", "returned"),
            (1, 3, 1, 0.0),
        ),
    }


def test_update_received_at_cutoff_applies_to_next_close(run):
    updates = [
        update(1, "2024-12-30", received="2025-01-01T00:00", payment_status="paid"),
        update(2, "2025-01-05", received="2025-02-28T23:59:59", returned="true"),
    ]
    restated_df = run(
        "restate_recognized_revenue",
        make_sale(payment_status="pending"),
        status_updates=updates,
    )
    assert [
        (close_date.month, *rest) for close_date, _, *rest in values(restated_df)
    ] == [
        (1, 0, 0, 0),
        (2, 100, 1, 100),
        (3, 0, 0, -100),
        (4, 0, 0, 0),
    ]


def test_file_audit_assigns_first_matching_status(run):
    # The malformed lines are synthetic test data.
    lines_by_file = {
        1: [CSV_HEADER, make_csv_line()],
        3: [CSV_HEADER.upper(), "cut off"],
        4: [CSV_HEADER, make_csv_line(), "cut off"],
        5: [CSV_HEADER, make_csv_line(), make_csv_line()],
        6: ["﻿" + CSV_HEADER, make_csv_line(), "  "],
    }
    audit_df = run(
        "audit_export_files",
        export_files=[
            make_export_file(file_id, "a.csv", declared=1) for file_id in range(2, 7)
        ],
        export_lines=[
            line
            for file_id, lines in lines_by_file.items()
            for line in make_export_lines(file_id, *lines)
        ],
    )
    assert values(audit_df.drop("file_name", "declared_rows")) == [
        (1, 1, 0, True, "unlogged"),
        (2, 0, 0, False, "missing"),
        (3, 0, 1, False, "bad_header"),
        (4, 1, 1, True, "malformed"),
        (5, 2, 0, True, "count_mismatch"),
        (6, 1, 0, True, "ok"),
    ]


def test_resent_export_is_diffed_against_first_version_including_duplicates(run):
    orders_by_file = {1: "aabc", 2: "z", 3: "abbd", 4: ""}
    diff_df = run(
        "diff_resent_exports",
        export_files=[
            make_export_file(file_id, "a.csv", f"2025-03-0{file_id}")
            for file_id in orders_by_file
        ],
        export_lines=[
            line
            for file_id, order_ids in orders_by_file.items()
            for line in make_export_lines(
                file_id,
                CSV_HEADER,
                *(make_csv_line(order_id=order_id) for order_id in order_ids),
            )
        ],
    )
    assert values(diff_df) == [("a.csv", 1, 3, 2, 2, 2)]


def test_corrected_cleaning_deduplicates_and_reparses_discount_and_date(run):
    sales = [
        make_sale(),
        make_sale(region="Sul "),
        make_sale(discount_pct="5,5%"),
        make_sale(order_date="01/02/2024"),
    ]
    assert values(run("report_cleaning_impact", *sales)) == [
        (FEBRUARY, 0, 1, 0, 100, 100),
        (MARCH, 3, 2, 245, Decimal("194.50"), Decimal("-50.50")),
    ]


def test_payments_match_from_one_hour_before_to_72_hours_after(run):
    payment_times = {
        "early": "2025-01-10T10:59:59.999999",
        "first": "2025-01-10T11:00",
        "last": "2025-01-13T12:00",
        "late": "2025-01-13T12:00:00.000001",
    }
    feed = [
        make_message(n, "2025-01-10T12:00", order_id=order_id, payment_status="pending")
        for n, order_id in enumerate(payment_times)
    ]
    updates = [
        update(n, payment_times[order_id], order_id=order_id, payment_status="paid")
        for n, order_id in enumerate(payment_times)
    ]
    matches_df = run("stream_payment_matching", sales_feed=feed, status_updates=updates)
    assert values(matches_df, "order_id", "paid_at", "overdue") == [
        ("early", None, True),
        ("first", at(payment_times["first"]), False),
        ("last", at(payment_times["last"]), False),
        ("late", None, True),
    ]


def test_alert_requires_five_invalid_messages_and_invalid_rate_above_20_percent(run):
    message_specs = [
        *[("2025-01-10T00:00", {})] * 20,
        *[("2025-01-10T06:00", {"quantity": "x"})] * 4,
        ("2025-01-10T17:59:59", {"order_date": "x"}),
    ]
    feed = [
        make_message(n, received_at, **overrides)
        for n, (received_at, overrides) in enumerate(message_specs)
    ]
    windows_df = run("stream_quality_monitor", sales_feed=feed + feed[-1:])
    assert values(windows_df.drop("source_system")) == [
        (at("2025-01-09T06:00"), 20, 0, 0, 0, False),
        (at("2025-01-09T12:00"), 24, 4, 0, 4, False),
        (at("2025-01-09T18:00"), 25, 5, 1, 4, False),
        (at("2025-01-10T00:00"), 25, 5, 1, 4, False),
        (at("2025-01-10T06:00"), 5, 5, 1, 4, True),
        (at("2025-01-10T12:00"), 1, 1, 1, 0, False),
    ]
