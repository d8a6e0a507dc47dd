"""Tests for how often the jobs that store sales shuffle full records."""

import random
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_dataframe,
    make_message,
    make_sale,
    update,
    values,
    write_inputs,
)
from tests.test_costs import measuring
from vendaval.operators import cleaning, customers
from vendaval.plans import incremental, layers
from vendaval.plans.incremental import fact_table, runs
from vendaval.queries.fact import export_fact_csv
from vendaval.queries.updates import build_customer_dimension
from vendaval.schema import FACT_TABLE

pytestmark = pytest.mark.usefixtures("as_if_large")

# Salesperson names are synthetic random strings, which shuffle compression cannot shrink.
SALES = [
    make_sale(
        order_id=f"{n:03}",
        customer_id="c",
        salesperson=random.Random(n).randbytes(2_000).hex(),
    )
    for n in range(200)
]
SELLERS = sorted(row["salesperson"] for row in SALES)
SALES_BYTES = sum(map(len, SELLERS))


@contextmanager
def shuffling_less_than(spark, share_of_sales: float):
    with measuring(spark) as metrics:
        yield
    status_store = spark._jsc.sc().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stage_ids = {
        stage_id
        for job_id in metrics.jobs
        for stage_id in as_list(status_store.job(job_id).stageIds())
    }
    shuffle_bytes = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
    assert 0 < shuffle_bytes < share_of_sales * SALES_BYTES


def test_initial_fact_load_shuffles_only_candidate_duplicates(spark, warehouse, staged):
    # These two distinct records cause a hash collision because Spark's hash skips nulls.
    colliding_rows = [
        make_sale(customer_id="x", customer_name=None, salesperson="z"),
        make_sale(customer_id=None, customer_name="x", salesperson="z"),
    ]
    with shuffling_less_than(spark, 0.1):
        fact_df = incremental.start_fact(
            warehouse, staged(*SALES, *SALES[:3], *colliding_rows)
        )
    assert values(fact_df, "salesperson") == [*SELLERS, "z", "z"]


def test_processed_messages_are_not_reshuffled(spark, warehouse):
    feed_df = create_dataframe(
        spark, "sales_feed", [make_message(n, **row) for n, row in enumerate(SALES)]
    )
    warehouse.append_batch(
        "intake", 1, feed_df.filter("message_id < 120").select("message_id")
    )
    with shuffling_less_than(spark, 0.1):
        unprocessed_df = runs._filter_unprocessed_rows(
            warehouse, "intake", feed_df, "message_id", 2
        )
    assert values(unprocessed_df, "message_id") == list(range(120, 200))


def test_stored_and_merged_facts_shuffle_sales_once_in_total(spark, warehouse, staged):
    with shuffling_less_than(spark, 1.3):
        stored_df = layers.store_fact(warehouse, staged(*SALES, SALES[0]))
        merged_df = cleaning.build_merged_fact(
            staged(*SALES[:150]), staged(*SALES[148:])
        )
        merged_rows = values(merged_df, "salesperson", "is_staged")
    assert values(stored_df, "salesperson") == SELLERS
    assert merged_rows == sorted(
        (row["salesperson"], n < 150) for n, row in enumerate(SALES)
    )


def test_fact_update_and_read_shuffle_only_updated_lines(spark, warehouse, staged):
    incremental.start_fact(warehouse, staged(*SALES))
    return_updates = [
        update(n, "2025-01-09", order_id=f"{n:03}", returned="true") for n in range(20)
    ]
    with shuffling_less_than(spark, 0.5):
        incremental.apply_status_updates(
            warehouse, create_dataframe(spark, "status_updates", return_updates)
        )
        actual = values(warehouse.read(FACT_TABLE), "salesperson", "returned")
    assert actual == sorted((row["salesperson"], n < 20) for n, row in enumerate(SALES))


def test_line_history_does_not_shuffle_unchanged_lines(spark, warehouse, staged):
    fact_df = incremental.start_fact(warehouse, staged(*SALES))
    changed_df = fact_df.filter("order_id = '000'").withColumn(
        "load_id", fact_df.load_id + 1
    )
    warehouse.upsert(FACT_TABLE, 1, changed_df, ["order_month", "record_hash"])
    with shuffling_less_than(spark, 0.1):
        history_df = fact_table.read_line_history_superset(
            warehouse, staged(*SALES).select("order_id")
        )
        actual = values(
            history_df, "order_id", "load_id", "superseded_by", "salesperson"
        )
    unchanged = [(row["order_id"], 0, None) for row in SALES[1:]]
    assert [row[:3] for row in actual] == [("000", 0, 1), ("000", 1, None), *unchanged]


def test_customer_dimension_does_not_shuffle_full_records(spark, tmp_path):
    feed = [make_message(n, **row) for n, row in enumerate(SALES[148:])]
    data_dir = write_inputs(tmp_path, stg_sales_raw=SALES[:150], sales_feed=feed)
    with shuffling_less_than(spark, 0.2):
        versions = values(
            build_customer_dimension(spark, data_dir), "version", "fact_rows"
        )
    assert versions == [(1, len(SALES))]


def test_version_coverage_check_shuffles_order_dates_once(spark):
    first_date = date(2024, 3, 5)
    second_date = date(2024, 3, 6)
    customer_dates = [
        (customer_id, day)
        for customer_id in SELLERS
        for day in (first_date, second_date, second_date)
    ]
    fact_df = spark.createDataFrame(
        [*customer_dates, ("undated", None)], "customer_id string, order_date date"
    )
    validity_ranges = [(customer_id, first_date, None) for customer_id in SELLERS[1:]]
    versions_df = spark.createDataFrame(
        [
            *validity_ranges,
            (SELLERS[0], first_date, second_date),
            (SELLERS[1], second_date, None),
        ],
        "customer_id string, valid_from date, valid_to date",
    )
    # The long customer IDs are shuffled once with the order dates and once with the versions.
    with shuffling_less_than(spark, 2.3):
        actual = values(customers.find_version_coverage_errors(fact_df, versions_df))
    assert actual == [
        (SELLERS[0], second_date, 0),
        (SELLERS[1], second_date, 2),
        ("undated", None, 0),
    ]


def test_reading_single_upsert_does_not_shuffle_its_rows(spark, warehouse, staged):
    warehouse.replace(
        "sales", staged(make_sale(order_id="000"), make_sale(salesperson="z"))
    )
    warehouse.upsert("sales", 1, staged(*SALES), ["order_id"])
    with shuffling_less_than(spark, 0.1):
        actual = values(warehouse.read("sales"), "salesperson")
    assert actual == [*SELLERS, "z"]


def test_compaction_keeps_latest_upsert(warehouse, staged):
    sales_df = staged(make_sale(), make_sale(order_id="PED-2", state="SC"))
    warehouse.replace("sales", sales_df, partition_by=["state"])
    for batch_id in (1, 2):
        updated_df = sales_df.withColumn("region", F.lit(f"r{batch_id}"))
        warehouse.upsert("sales", batch_id, updated_df, ["order_id"])
    warehouse.replace_partition("sales", "SC", sales_df.filter("state = 'SC'"))
    assert values(warehouse.read("sales"), "state", "region") == [
        ("RS", "r2"),
        ("SC", "Sul"),
    ]


def test_merge_shuffles_only_candidate_duplicates(spark, warehouse, staged):
    incremental.start_fact(warehouse, staged(*SALES[:5]))
    with shuffling_less_than(spark, 0.2):
        incremental.merge_batch(
            warehouse, staged(*SALES, SALES[9], make_sale(quantity="dois"))
        )
    assert values(warehouse.read(FACT_TABLE), "salesperson") == SELLERS
    assert values(warehouse.read(incremental.FEED_QUARANTINE_TABLE), "quantity") == [
        "dois"
    ]


def test_export_shuffles_sales_once(spark, tmp_path):
    data_dir = write_inputs(tmp_path, stg_sales_raw=[*SALES, SALES[0]])
    with shuffling_less_than(spark, 1.3):
        exported_df = export_fact_csv(spark, data_dir)
    assert values(exported_df, "salesperson") == SELLERS
