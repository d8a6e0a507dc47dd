"""Tests that building and replacing marts does not clean or aggregate the same sales twice."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_equal_frames, make_sale, stopping, values
from tests.test_costs import measuring
from vendaval.operators import cleaning
from vendaval.operators.marts import MARTS, PRODUCT_SALES
from vendaval.plans import layers
from vendaval.sources.scratch import materialize

ORDERS = [make_sale(order_id=str(n)) for n in range(200)]


@pytest.mark.parametrize("is_large", [False, True])
def test_merge_with_stored_fact_matches_full_rebuild(
    warehouse, staged, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # These two distinct records cause a hash collision because Spark's hash skips nulls.
    null_name = make_sale(customer_id="x", customer_name=None)
    null_id = make_sale(customer_id=None, customer_name="x")
    invalid_rows = [
        make_sale(order_id=None),
        make_sale(quantity="dois"),
        dict.fromkeys(make_sale()),
    ]
    staging_df = staged(make_sale(), make_sale(), null_name, *invalid_rows)
    feed_df = staged(
        make_sale(),
        make_sale(region=" Sul"),
        null_name,
        null_id,
        null_id,
        *invalid_rows
    )
    for raw_df, new_df, expected_count in (
        (staging_df, feed_df, 4),
        (staging_df, staged(), 2),
        (staged(), feed_df, 4),
    ):
        merged_df = cleaning.build_merged_fact(
            raw_df, new_df, layers.store_fact(warehouse, raw_df)
        )
        expected_df = cleaning.build_merged_fact(raw_df, new_df)
        assert (merged_df.dtypes, merged_df.count()) == (
            expected_df.dtypes,
            expected_count,
        )
        assert_equal_frames(merged_df, expected_df)


def test_merge_does_not_recompute_stored_fact(staged, fact_of):
    stored_df = fact_of(make_sale()).withColumn("salesperson", F.lit("stored"))
    merged_df = cleaning.build_merged_fact(
        staged(make_sale()), staged(make_sale(), ORDERS[0]), stored_df
    )
    assert values(merged_df, "salesperson", "is_staged") == [
        ("Rui", False),
        ("stored", True),
    ]


def test_marts_with_same_grain_share_one_order_shuffle(spark, warehouse, staged):
    layers.store_fact(warehouse, staged(*ORDERS))
    with measuring(spark) as metrics:
        layers.store_marts(warehouse)
    order_shuffles = [stage for stage in metrics.stages if sum(stage) >= len(ORDERS)]
    assert len(order_shuffles) == len({mart.grain for mart in MARTS}) < len(MARTS)


def test_mart_replacement_reuses_materialized_totals_across_retries(
    spark, warehouse, fact_of
):
    valid_df = fact_of(
        make_sale(), make_sale(product_name="Meia", returned="true"), *ORDERS[:3]
    )
    null_key_dfs = [
        valid_df.withColumn(name, F.lit(None))
        for name in ("order_id", "product_category")
    ]
    fact_df = materialize(valid_df.union(null_key_dfs[0]).union(null_key_dfs[1]))
    totals = layers.materialize_grain_totals(fact_df)
    with measuring(spark) as metrics:
        with stopping(warehouse, "replace", PRODUCT_SALES.name):
            layers.replace_marts_sequentially(warehouse, fact_df, totals)
        layers.replace_marts_sequentially(warehouse, fact_df, totals)
    assert sum(map(sum, metrics.stages)) == 0
    for mart in MARTS:
        assert_equal_frames(warehouse.read(mart.name), mart.build(fact_df))
