"""Test the code paths for large or skewed tables by forcing them on small inputs."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_equal_frames,
    assert_same_rows,
    run_sql,
    make_sale,
    values,
    write_inputs,
)
from vendaval.distributed import components, ordering
from vendaval.distributed.skew import lookup_join
from vendaval.operators import matching
from vendaval.queries.catalog import all_queries
from vendaval.queries.definitions import load_sql_definition

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = [rng.choice(["hot"] * 6 + [None, None, f"key{n % 40}"]) for n in range(300)]
    numbers = [rng.choice([0, 0, rng.randrange(50)]) for _ in keys]
    return spark.createDataFrame(
        pa.table({"id": range(300), "key": keys, "number": numbers})
    )


def assert_matches_sql(spark, data_dir, *query_names):
    def check_query(name):
        result = all_queries()[name](spark, data_dir).toArrow()
        assert_same_rows(result, run_sql(load_sql_definition(name), data_dir))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_query, query_names))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("id < 150").groupBy("key").agg(F.max("id").alias("last"))
    assert_equal_frames(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        key_partitions = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len({row.task for row in key_partitions if row.key == "hot"}) >= 6


@pytest.mark.parametrize("by", [[], ["key"]])
def test_range_partitioned_sums_and_ranks_match_window_functions(skewed, by):
    order = [F.desc("number"), "id"]
    window = Window.partitionBy(*by)
    expected_sums = {
        "sum": F.sum("id").over(window.orderBy(order)),
        "sum_total": F.sum("id").over(window),
    }
    sums_df = ordering.running_sums(skewed, by, order, {"sum": F.col("id")})
    assert_equal_frames(sums_df, skewed.withColumns(expected_sums))
    ranked_df = ordering.rank(skewed, by, "number", descending=True)
    assert_equal_frames(
        ranked_df, skewed.withColumn("place", F.rank().over(window.orderBy(order[0])))
    )


def test_exact_quantiles_match_nearest_rank_values(skewed):
    groups = {}
    for key, number in values(skewed, "key", "number"):
        groups.setdefault(key, []).append(number)
    expected = {
        (key, quartile, numbers[-(-len(numbers) * quartile // 4) - 1], len(numbers))
        for key, numbers in groups.items()
        for quartile in (1, 2, 3)
    }
    actual = values(ordering.exact_quantiles(skewed, ["key"], "number", parts=4))
    assert len(actual) == len(expected) and set(actual) == expected


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    chain = random.Random(2).sample(range(150), 150)
    star = range(200, 260)
    pairs = [(n, n + 1) for n in range(300, 340, 2)]
    edges = [*zip(chain, chain[1:]), *((node, 230) for node in star), *pairs, *pairs]
    table = pa.table(list(zip(*edges)), names=["node", "neighbor"])
    nodes_by_component = {}
    for node, component in values(
        components.connected_components(spark.createDataFrame(table))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain),
        list(star),
        *map(list, pairs),
    ]


def test_single_edits_are_found_across_block_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_LENGTH", 3)
    rng, names = random.Random(4), []
    for length in range(4, 12):
        for position in range(length + 1):
            for num_deleted, inserted in [
                (0, "é"),
                (1, ""),
                (1, "😀"),
                (1, "éé"),
                (2, ""),
            ]:
                name = "".join(rng.choices("abcdefgh", k=length))
                names += [
                    name,
                    name[:position] + inserted + name[position + num_deleted :],
                ]
    data_dir = write_inputs(
        tmp_path, stg_sales_raw=[make_sale(product_name=name) for name in names]
    )
    assert_matches_sql(spark, data_dir, "cluster_product_spellings")


def test_basket_analysis_is_exact_when_orders_contain_most_products(spark, tmp_path):
    rng = random.Random(5)
    order_sizes = [40, 38, 30, 12, 9, 5] + [4, 3, 2, 2, 1] * 40
    sales = [
        make_sale(order_id=str(order), product_name=f"product {product}")
        for order, size in enumerate(order_sizes)
        for product in rng.sample(range(40 if size > 4 or order % 3 == 0 else 7), size)
    ]
    data_dir = write_inputs(tmp_path, stg_sales_raw=sales)
    assert_matches_sql(
        spark, data_dir, "product_pair_affinity", "frequent_product_sets"
    )


def test_queries_match_reference_sql_on_large_table_code_paths(spark, awkward_tables):
    assert_matches_sql(
        spark,
        awkward_tables,
        "answer_business_questions",
        "cluster_customer_identities",
        "customer_rfm_scores",
        "find_order_conflicts",
        "find_price_outliers",
        "find_spelling_variants",
        "load_exports_by_header",
        "product_abc_classes",
        "publish_validated_batches",
        "refresh_marts_incrementally",
        "replace_resent_exports",
        "salesperson_ranking",
        "stream_payment_matching",
        "upsert_order_status",
    )
