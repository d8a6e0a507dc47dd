"""Test job shuffle volume using Spark task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest

from tests.support import (
    CSV_HEADER,
    create_arrow_table,
    make_csv_line,
    write_stream_file,
    create_dataframe,
    make_message,
    make_sale,
    update,
    values,
)
from vendaval.operators import baskets
from vendaval.plans.refresh import full_refresh
from vendaval.sources.inputs import stream_input
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming import orders, totals

FEED, UPDATES = "sales_feed", "status_updates"


class JobMetrics(NamedTuple):
    """Executed job IDs and the shuffle records read per task, grouped by stage."""

    jobs: list[int]
    stages: list[list[int]]


@contextmanager
def measuring(spark) -> Iterator[JobMetrics]:
    sc = spark._jsc.sc()
    store = sc.statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_job_id() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    metrics = JobMetrics([], [])
    yield metrics
    metrics.jobs.extend(range(first_job_id, get_next_job_id()))
    for stage in {
        stage for job in metrics.jobs for stage in as_list(store.job(job).stageIds())
    }:
        task_metrics = (
            task.taskMetrics().get()
            for task in as_list(store.taskList(stage, 0, 1_000))
        )
        metrics.stages.append(
            [task.shuffleReadMetrics().recordsRead() for task in task_metrics]
        )


@pytest.mark.parametrize("name", ["late_revenue", "payment_matching"])
def test_micro_batch_shuffle_does_not_grow_with_history(
    spark, tmp_path, as_if_large, name
):
    def count_shuffled_records(history_size: int) -> int:
        input_dir = tmp_path / str(history_size)
        warehouse = Warehouse(spark, str(input_dir / "warehouse"))
        staging_df = create_dataframe(
            spark,
            "stg_sales_raw",
            [make_sale(order_id=f"old{n}") for n in range(history_size)],
        )

        def ingest_batch(file_number: int, ids: range) -> None:
            pending = [
                make_message(n, order_id=str(n), payment_status="pending") for n in ids
            ]
            paid = [
                update(n, "2025-01-11", order_id=str(n), payment_status="paid")
                for n in ids
            ]
            write_stream_file(
                input_dir, FEED, file_number, create_arrow_table(FEED, pending)
            )
            write_stream_file(
                input_dir, UPDATES, file_number, create_arrow_table(UPDATES, paid)
            )
            feed_df, updates_df = (
                stream_input(spark, str(input_dir), table) for table in (FEED, UPDATES)
            )
            if name == "late_revenue":
                totals.late_revenue(warehouse, feed_df, staging_df).catch_up()
            else:
                orders.payment_matching(warehouse, feed_df, updates_df).catch_up()

        ingest_batch(0, range(100, 100 + history_size))
        with measuring(spark) as metrics:
            ingest_batch(1, range(90, 110))
        return sum(map(sum, metrics.stages))

    assert 0 < count_shuffled_records(5_000) <= count_shuffled_records(500) < 500


def test_replayed_updates_do_not_cause_task_skew(spark, warehouse, tmp_path):
    duplicate_updates = [update(1, "2025-01-11", payment_status="paid")] * 8_000
    write_stream_file(
        tmp_path, UPDATES, 0, create_arrow_table(UPDATES, duplicate_updates)
    )
    with measuring(spark) as metrics:
        status_df = orders.order_status(
            warehouse, stream_input(spark, str(tmp_path), UPDATES)
        ).catch_up()
    assert values(status_df, "update_count") == [1]
    assert (
        max(records_read for stage in metrics.stages for records_read in stage)
        < len(duplicate_updates) / 4
    )


def test_full_refresh_deduplicates_staging_once(spark, warehouse, tmp_path):
    # With a single order, only the deduplication and clustering shuffles can include every row.
    lines = [make_csv_line(customer_name=str(number)) for number in range(1_000)]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\n".join([CSV_HEADER, *lines]), encoding="utf-8"
    )
    with measuring(spark) as metrics:
        full_refresh(warehouse, str(tmp_path / "exports"))
    assert [sum(stage) for stage in metrics.stages if sum(stage) > 100] == [
        1_000,
        1_000,
    ]
    assert len(metrics.jobs) <= 75


def test_large_orders_do_not_materialize_pairs_below_min_support(fact_of, monkeypatch):
    large_order_sales = [
        make_sale(order_id=order, product_name=str(n))
        for order in "xy"
        for n in range(300)
    ]
    rare_pairs = [(n, n + step) for n in range(300, 340) for step in (1, 2, 3)]
    small_order_sales = [
        make_sale(order_id=str(pair), product_name=str(n))
        for pair in [(0, 1), *rare_pairs]
        for n in pair
    ]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    pairs_df = baskets.compute_pair_affinity(
        fact_of(*large_order_sales, *small_order_sales)
    )
    assert values(pairs_df, "product_a", "product_b", "pair_orders") == [("0", "1", 3)]
    assert {df.count() for df in materialized_dfs if "a" in df.columns} == {1}
