"""Test sketch estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from tests.support import assert_equal_frames, run_sql, make_sale, values
from vendaval.operators import sampling, sketches
from vendaval.queries import analysis, investigations, profiles
from vendaval.queries.definitions import load_sql_definition


@pytest.fixture(scope="module", params=["generated", "awkward"])
def data_dir(request, sample_tables, awkward_tables):
    return (
        awkward_tables if request.param == "awkward" else str(sample_tables / "sf0.01")
    )


@pytest.fixture(scope="module")
def raw(data_dir):
    return pd.read_parquet(f"{data_dir}/stg_sales_raw.parquet")


@pytest.fixture(scope="module")
def fact(data_dir):
    fact_pdf = run_sql(load_sql_definition("build_sales_fact"), data_dir).to_pandas()
    return fact_pdf.assign(
        order_month=[day.replace(day=1) for day in fact_pdf.order_date]
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_distinct_profile(spark, data_dir, raw):
    expected = {
        name: (raw[name].count(), approx_count(raw[name].nunique())) for name in raw
    }
    expected["*"] = (len(raw), approx_count(len(raw.drop_duplicates())))
    profile = values(profiles.approx_staging_profile(spark, data_dir))
    assert {
        name: (non_null, distinct) for name, non_null, distinct in profile
    } == expected


def test_distinct_row_count_respects_null_position(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('', NULL), (NULL, NULL), ('a', NULL)"
    )
    assert values(sketches.approx_distinct_counts(df)) == [
        ("*", 5, 4),
        ("col1", 3, 2),
        ("col2", 1, 1),
    ]


def test_frequent_values(spark, data_dir, raw):
    estimates = {
        row[:2]: row[2]
        for row in values(profiles.approx_frequent_values(spark, data_dir))
    }
    exact_counts = {
        (name, value): count
        for name in ("order_id", "customer_id", "product_name")
        for value, count in raw[name].value_counts().items()
    }
    assert {
        key for key, count in exact_counts.items() if count > 0.01 * len(raw)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(raw) >= abs(estimate - exact_counts[key])
        )


def test_order_rollup(spark, data_dir, fact):
    expected = {}
    for rolled_up_columns in (
        [],
        ["order_month"],
        ["product_category"],
        sketches.ROLLUP_GRAIN,
    ):
        level_pdf = fact.assign(**dict.fromkeys(rolled_up_columns, ""))
        for key, group in level_pdf.groupby(list(sketches.ROLLUP_GRAIN)):
            counts = (
                approx_count(group[name].nunique())
                for name in ("order_id", "customer_id")
            )
            expected[tuple(part or None for part in key)] = (
                group.net_revenue.sum(),
                *counts,
            )
    rollup = values(analysis.approx_order_rollup(spark, data_dir))
    assert {row[:2]: row[2:] for row in rollup} == expected


def test_order_value_quantiles(spark, data_dir, fact):
    order_values = fact.groupby(["product_category", "order_id"]).net_revenue.sum()
    quantiles = values(analysis.approx_ticket_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * fact.product_category.nunique()
    for category, percentile, count, estimate in quantiles:
        sorted_values = sorted(order_values[category])
        tolerance = 0.005 * count + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_preserve_precision_for_large_order_values(fact_of):
    price = "123456789012345678.91"
    quantiles_df = sketches.order_value_quantiles(fact_of(make_sale(unit_price=price)))
    assert values(quantiles_df, "ticket") == [Decimal(price)] * 5


def test_audit_sample_covers_every_stratum_with_weights(spark, data_dir, fact):
    sample_pdf = (
        investigations.sample_orders_for_audit(spark, data_dir).toArrow().to_pandas()
    )
    samples_by_stratum = dict(list(sample_pdf.groupby(sampling.STRATUM_COLUMNS)))
    for stratum, group in fact.groupby(sampling.STRATUM_COLUMNS):
        orders = group.groupby("order_id").net_revenue.sum()
        sample = samples_by_stratum.pop(stratum)
        assert sorted(sample.draw) == list(range(1, min(20, len(orders)) + 1))
        assert sample.order_id.is_unique and list(sample.net_revenue) == list(
            orders[sample.order_id]
        )
        assert (
            sample.weight.sum()
            == pytest.approx(len(orders))
            == sample.stratum_orders.iloc[0]
        )
    assert not samples_by_stratum


def test_audit_sample_is_deterministic_and_unbiased(fact_of):
    fact_df = fact_of(
        *(
            make_sale(region=str(stratum), order_id=str(order), quantity=str(line + 1))
            for stratum in range(400)
            for order in range(4)
            for line in range(order + 1)
        )
    )
    sample_df = sampling.draw_audit_sample(fact_df, size=1)
    assert_equal_frames(
        sampling.draw_audit_sample(fact_df.repartition(3), size=1), sample_df
    )
    assert values(sampling.draw_audit_sample(fact_df, size=1, seed=1)) != values(
        sample_df
    )
    assert (
        list(Counter(values(sample_df, "order_id")).values())
        == [pytest.approx(100, abs=30)] * 4
    )
