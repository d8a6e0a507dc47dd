"""Test that table writes limit the number of rows sorted per task."""

import pyarrow.parquet as pq

from tests.support import create_arrow_table, data_files, make_sale, values
from vendaval.plans import incremental
from vendaval.schema import FACT_TABLE
from vendaval.sources import layout


def test_customer_versions_are_sorted_in_bounded_partitions(
    spark, warehouse, staged, as_if_large, monkeypatch
):
    monkeypatch.setattr(layout, "SORTABLE_ROWS", 30)
    customer_ids = [f"{n:03}" for n in range(600)]
    conf_keys = (layout.SHUFFLE_PARTITIONS_SETTING, layout.COALESCE_PARTITIONS_SETTING)
    original_conf = [spark.conf.get(key) for key in conf_keys]

    incremental.start_fact(
        warehouse,
        staged(*(make_sale(customer_id=customer_id) for customer_id in customer_ids)),
    )
    incremental.refresh_customers(warehouse)
    late_sales = (
        make_sale(customer_id=customer_id, order_date="2024-03-01")
        for customer_id in customer_ids
    )
    incremental.merge_batch(warehouse, staged(*late_sales))
    versions_df = incremental.refresh_customers(warehouse)

    files = data_files(warehouse, incremental.CUSTOMER_TABLE)
    assert max(pq.read_metadata(file).num_rows for file in files) <= 60
    assert values(versions_df, "customer_id", "fact_rows") == [
        (customer_id, 2) for customer_id in customer_ids
    ]
    assert [spark.conf.get(key) for key in conf_keys] == original_conf


def test_small_files_with_many_rows_are_sorted_in_bounded_partitions(
    spark, warehouse, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(layout, "SORTABLE_ROWS", 500)
    monkeypatch.setattr(layout, "MIN_SPLIT_BYTES", 1)
    order_ids = [f"{n:04}" for n in range(6_000)]
    path = tmp_path / "staging.parquet"
    staging = create_arrow_table(
        "stg_sales_raw", (make_sale(order_id=order_id) for order_id in order_ids)
    )
    pq.write_table(staging, path, row_group_size=250, write_statistics=False)
    original_max_bytes = spark.conf.get(layout.MAX_PARTITION_BYTES_SETTING)

    fact_df = incremental.start_fact(warehouse, spark.read.parquet(str(path)))

    # All sales are in the same month partition, so each task writes one file.
    assert (
        max(pq.read_metadata(f).num_rows for f in data_files(warehouse, FACT_TABLE))
        <= 1_000
    )
    assert values(fact_df, "order_id") == order_ids
    assert spark.conf.get(layout.MAX_PARTITION_BYTES_SETTING) == original_max_bytes
