"""Tests that streaming results are independent of arrival order, batch sizes and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    CSV_HEADER,
    Stopped,
    create_arrow_table,
    assert_same_rows,
    backdate,
    make_csv_line,
    data_files,
    write_stream_file,
    evict_cached_blocks,
    make_message,
    run_sql,
    stopping,
    values,
)
from vendaval.queries.definitions import load_sql_definition
from vendaval.sources.inputs import read_input, stream_input
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming import loading, orders, totals
from vendaval.streaming.job import STATE_STORE_SETTING

FEED = "sales_feed"
UPDATES = "status_updates"
STAGING = "stg_sales_raw"
JOBS = {
    "stream_clean_sales": (loading.clean_sales, FEED),
    "stream_monthly_sales": (totals.monthly_sales, FEED),
    "stream_top_products": (totals.top_products, FEED),
    "stream_quality_monitor": (totals.quality_monitor, FEED),
    "stream_late_revenue": (totals.late_revenue, FEED, STAGING),
    "stream_order_status": (orders.order_status, UPDATES),
    "stream_payment_matching": (orders.payment_matching, FEED, UPDATES),
}


def run_with_restart(spark, job_name: str, data_dir: str, landing_dir: Path):
    """Run a job on three files of out-of-order messages, restarting it after an injected failure.

    The job fails once, after writing the second batch. Each file is dated 30 days earlier than
    the previous one.
    """
    job_factory, *input_tables = JOBS[job_name]
    warehouse = Warehouse(spark, str(landing_dir / "warehouse"))

    def write_input_batch(batch_index: int) -> None:
        for table in (FEED, UPDATES):
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            permutation = random.Random(3).sample(range(len(rows)), len(rows))
            write_stream_file(
                landing_dir,
                table,
                batch_index,
                rows.take(permutation[batch_index::3]),
                days_old=30 * batch_index,
            )

    def create_job():
        sources = {
            table: stream_input(spark, str(landing_dir), table, 1)
            for table in (FEED, UPDATES)
        }
        sources[STAGING] = read_input(spark, data_dir, STAGING)
        return job_factory(warehouse, *(sources[table] for table in input_tables))

    def write_then_fail(batch_df, batch_id):
        failing_job.write_batch(batch_df, batch_id)
        raise Stopped

    write_input_batch(0)
    create_job().catch_up()
    write_input_batch(1)
    failing_job = create_job()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(failing_job, write_batch=write_then_fail).catch_up()
    write_input_batch(2)
    return create_job().catch_up().toArrow()


@pytest.fixture(scope="module")
def resumed(spark, awkward_tables, tmp_path_factory):
    def run_job(name):
        return run_with_restart(
            spark, name, awkward_tables, tmp_path_factory.mktemp(name)
        )

    frequent_compaction = patch("vendaval.sources.warehouse.UPSERTS_PER_COMPACTION", 2)
    with frequent_compaction, ThreadPoolExecutor(len(JOBS)) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_input_and_batch_replay(
    resumed, awkward_tables, name
):
    assert_same_rows(
        resumed[name].result(), run_sql(load_sql_definition(name), awkward_tables)
    )


def test_invalid_records_are_quarantined_after_cache_eviction(
    spark, warehouse, tmp_path, monkeypatch
):
    original_append_batch = warehouse.append_batch

    def append_and_evict_cache(*args):
        original_append_batch(*args)
        assert evict_cached_blocks(spark)

    monkeypatch.setattr(warehouse, "append_batch", append_and_evict_cache)
    messages = [
        make_message(1),
        make_message(2, quantity="dois"),
        make_message(3, quantity="3"),
    ]
    write_stream_file(tmp_path, FEED, 0, create_arrow_table(FEED, messages[:2]))
    write_stream_file(tmp_path, FEED, 1, create_arrow_table(FEED, messages))
    job = loading.clean_sales(warehouse, stream_input(spark, str(tmp_path), FEED, 1))
    assert values(job.catch_up(), "quantity") == [1, 3]
    assert values(warehouse.read(loading.QUARANTINE_TABLE), "quantity") == ["dois"]


def test_each_landing_file_is_ingested_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_export(name: str) -> None:
        """Write a synthetic export with a deliberately malformed last line."""
        (landing_dir / name).write_bytes(
            f"{CSV_HEADER}\n{make_csv_line(order_id=name)}\ncut off".encode()
        )

    job = loading.ingest_csv(warehouse, str(landing_dir), files_per_batch=1)
    assert job.catch_up().isEmpty()
    write_export("a")
    with stopping(warehouse, "append_batch", loading.MALFORMED_TABLE):
        job.catch_up()
    write_export("b")
    backdate(landing_dir / "b", days=30)
    assert values(job.catch_up(), "order_id") == ["a", "b"]
    quarantined = values(warehouse.read(loading.MALFORMED_TABLE), "source_file")
    assert [Path(file).name for file in quarantined] == ["a", "b"]


def test_running_stream_rewrites_only_changed_months_and_uses_rocksdb_state_store(
    spark, warehouse, tmp_path
):
    write_stream_file(tmp_path, FEED, 0, create_arrow_table(FEED, [make_message(1)]))
    job = totals.monthly_sales(warehouse, stream_input(spark, str(tmp_path), FEED))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        march_files = data_files(warehouse, job.table)
        duplicate_and_april_sale = [
            make_message(2),
            make_message(3, order_date="2024-04-01"),
        ]
        write_stream_file(
            tmp_path, FEED, 1, create_arrow_table(FEED, duplicate_and_april_sale)
        )
        query.processAllAvailable()
        metrics = query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        query.stop()
    assert values(job.result(), "net_revenue") == [100, 100]
    assert march_files < data_files(warehouse, job.table)
    assert any(metric.startswith("rocksdb") for metric in metrics)
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
