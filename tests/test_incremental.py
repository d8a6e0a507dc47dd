"""Test that incremental jobs write only changed data, are idempotent and recover from crashes."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_equal_frames,
    data_files,
    create_dataframe,
    make_message,
    make_sale,
    stopping,
    update,
    values,
)
from vendaval.operators.marts import MARTS, MONTHLY_SALES, PRODUCT_SALES
from vendaval.operators.quality import CheckFailed
from vendaval.plans import incremental, layers
from vendaval.schema import FACT_TABLE
from vendaval.sources.warehouse import TableNotReady

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
STAGED_SALES = [
    make_sale(payment_status="pending"),
    make_sale(order_id="PED-2", order_date="2024-04-09"),
]


@pytest.fixture
def started(warehouse, staged):
    incremental.start_fact(warehouse, staged(*STAGED_SALES))
    return warehouse


def apply_updates(warehouse, *updates):
    incremental.apply_status_updates(
        warehouse, create_dataframe(warehouse.spark, "status_updates", updates)
    )


def april_files(warehouse):
    return {
        file
        for file in data_files(warehouse, FACT_TABLE)
        if "2024-04" in file.parent.name
    }


def assert_marts_match_rebuild(warehouse):
    for mart in MARTS:
        assert_equal_frames(
            warehouse.read(mart.name), mart.build(warehouse.read(FACT_TABLE))
        )


def test_merge_is_idempotent_on_replay_and_after_crash(started, staged):
    new = make_sale(order_id="PED-3")
    padded = make_sale(order_id="PED-3 ")
    invalid = make_sale(quantity="0")
    files_before = data_files(started, FACT_TABLE)
    with stopping(started, "append_missing", FACT_TABLE, after=True):
        incremental.merge_batch(started, staged(new, invalid))
    for _ in range(2):
        incremental.merge_batch(
            started, staged(*STAGED_SALES, new, new, padded, invalid)
        )
    assert values(started.read(FACT_TABLE), "order_id") == [
        "PED-1",
        "PED-2",
        "PED-3",
        "PED-3",
    ]
    assert values(started.read(incremental.FEED_QUARANTINE_TABLE), "failed_rules") == [
        ["quantity"]
    ]
    assert files_before < data_files(started, FACT_TABLE)


def test_merge_rejects_fact_table_without_incremental_layout(warehouse, staged):
    layers.store_fact(warehouse, staged(*STAGED_SALES))
    with pytest.raises(TableNotReady, match="start_fact"):
        incremental.merge_batch(warehouse, staged(make_sale()))


def test_stale_or_replayed_updates_do_not_rewrite_files(started):
    initial_files = data_files(started, FACT_TABLE)
    payment_update = update(5, "2025-01-09", payment_status="paid")
    apply_updates(started, payment_update)
    assert initial_files < data_files(started, FACT_TABLE)

    files_after_update = data_files(started, FACT_TABLE)
    apply_updates(started, update(6, "2025-01-08", payment_status="cancelled"))
    apply_updates(started, payment_update)
    assert data_files(started, FACT_TABLE) == files_after_update
    result_df = started.read(FACT_TABLE).select(
        "recognized_net_revenue", incremental.was_changed()
    )
    assert values(result_df) == [(100, False), (100, True)]


def test_updates_are_quarantined_once_and_applied_when_order_arrives(started, staged):
    updates = [
        update(1, "2025-01-09", order_id="PED-9", returned="true"),
        update(2, None, payment_status="paid"),
        update(3, "2025-01-09", order_id=" ", payment_status="paid"),
        update(4, "2025-01-09", payment_status="refunded"),
    ]
    for _ in range(2):
        apply_updates(started, *updates)
    assert values(
        started.read(incremental.SET_ASIDE_TABLE), "update_id", "problem"
    ) == [
        (1, "unknown_order"),
        (2, "missing_changed_at"),
        (3, "missing_order_id"),
        (4, "no_usable_change"),
    ]
    incremental.merge_batch(started, staged(make_sale(order_id="PED-9")))
    assert values(started.read(FACT_TABLE).filter("returned"), "order_id") == ["PED-9"]


def test_marts_include_late_lines_without_double_counting_orders(started, staged):
    incremental.refresh_marts(started)
    incremental.merge_batch(started, staged(make_sale(product_name="Saia")))
    incremental.merge_batch(started, staged(make_sale(returned="true")))
    refreshed = incremental.refresh_marts(started)
    assert values(refreshed[MONTHLY_SALES.name], "order_month") == [MARCH]
    assert values(started.read(MONTHLY_SALES.name))[0] == (MARCH, 300, 1, 100, 1)
    assert_marts_match_rebuild(started)

    files_before = [data_files(started, mart.name) for mart in MARTS]
    incremental.merge_batch(started, staged(make_sale(returned="true")))
    incremental.refresh_marts(started)
    assert [data_files(started, mart.name) for mart in MARTS] == files_before


def test_marts_recover_from_crash_and_reflect_status_updates(started, staged):
    incremental.refresh_marts(started)
    incremental.merge_batch(started, staged(make_sale(product_name="Saia")))
    with stopping(started, "upsert", PRODUCT_SALES.name, after=True):
        incremental.refresh_marts(started)
    incremental.refresh_marts(started)
    assert_marts_match_rebuild(started)

    apply_updates(started, update(1, "2025-01-09", returned="true"))
    incremental.refresh_marts(started)
    assert_marts_match_rebuild(started)


def test_backfill_replaces_only_target_month_after_crash(started, staged):
    layers.store_marts(started, [MONTHLY_SALES])
    april_files_before = april_files(started)
    feed_df = staged(
        STAGED_SALES[0], make_sale(order_id="3"), make_sale(order_date="2024-04-01")
    )
    sources = [staged(*STAGED_SALES), feed_df]
    with stopping(started, "_publish", MONTHLY_SALES.name):
        incremental.backfill_month(started, MARCH, sources)
    for _ in range(2):
        incremental.backfill_month(started, MARCH, sources)
        mart_rows = values(
            started.read(MONTHLY_SALES.name), "order_month", "net_revenue"
        )
        assert mart_rows == [(MARCH, 200), (APRIL, 100)]
    assert april_files(started) == april_files_before


def test_partition_lost_in_crash_blocks_other_jobs_until_backfilled(started, staged):
    apply_updates(started, update(1, "2025-01-09", payment_status="cancelled"))
    with stopping(started, "replace_partition", FACT_TABLE):
        incremental.backfill_month(started, MARCH, [staged(*STAGED_SALES)])
    # Simulate a crash between deleting the old partition and moving the new one into place.
    started.replace_partition(FACT_TABLE, MARCH, started.read(FACT_TABLE).limit(0))
    with pytest.raises(TableNotReady, match="2024-03"):
        incremental.refresh_marts(started)

    incremental.backfill_month(started, MARCH, [staged(*STAGED_SALES)])
    incremental.merge_batch(started, staged(*STAGED_SALES))
    assert values(started.read(FACT_TABLE), "payment_status") == ["cancelled", "paid"]


def test_backfill_clears_month_missing_from_sources(started, staged):
    apply_updates(started, update(1, "2025-01-09", payment_status="cancelled"))
    incremental.backfill_month(started, MARCH, [staged(STAGED_SALES[1])])
    assert values(started.read(FACT_TABLE), "order_month") == [APRIL]


def test_updates_across_partitions_write_only_affected_rows_and_groups(
    warehouse, staged
):
    sales = [
        make_sale(
            order_id=f"{month}-{n}", order_date=f"2024-{month}-1", product_name=str(n)
        )
        for month in (1, 2, 3)
        for n in range(10)
    ]
    incremental.start_fact(warehouse, staged(*sales))
    incremental.refresh_marts(warehouse)
    files_before = {
        table: data_files(warehouse, table)
        for table in (FACT_TABLE, PRODUCT_SALES.name)
    }
    apply_updates(
        warehouse,
        *(
            update(n, "2025-01-09", order_id=f"{n}-0", returned="true")
            for n in (1, 2, 3)
        ),
    )
    incremental.refresh_marts(warehouse)
    for (table, files), expected_count in zip(files_before.items(), (3, 1)):
        new_files = data_files(warehouse, table) - files
        assert files < data_files(warehouse, table)
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files) == expected_count
        )
    assert_marts_match_rebuild(warehouse)


def test_refresh_handles_crashes_compaction_and_late_arriving_data(
    spark, started, monkeypatch
):
    monkeypatch.setattr("vendaval.sources.warehouse.UPSERTS_PER_COMPACTION", 2)
    message = make_message(1, "2025-02-01", quantity="2")
    late_message = make_message(2, "2025-01-01", order_id="3")
    updates = [
        update(1, "2025-01-02", "2025-01-02", payment_status="cancelled"),
        update(2, "2025-02-02", "2025-02-02", order_id="PED-2", returned="true"),
    ]

    def run_refresh(messages, cutoff=None):
        inputs = create_dataframe(spark, "sales_feed", messages), create_dataframe(
            spark, "status_updates", updates
        )
        return incremental.run_refresh(started, *inputs, cutoff)

    assert run_refresh([message], date(2025, 2, 1)) == 1
    with stopping(started, "upsert", PRODUCT_SALES.name):
        run_refresh([message])
    assert run_refresh([message, late_message, make_message(3, **STAGED_SALES[0])]) == 2
    assert values(
        started.read(FACT_TABLE), "order_id", "payment_status", "returned"
    ) == [
        ("3", "paid", False),
        ("PED-1", "cancelled", False),
        ("PED-1", "cancelled", False),
        ("PED-2", "paid", True),
    ]
    assert_marts_match_rebuild(started)
    intake_df = started.read(incremental.INTAKE_TABLES["message_id"])
    assert values(intake_df, "batch_id", "message_id") == [(2, 1), (2, 2), (2, 3)]


def test_late_sales_split_and_merge_customer_versions(warehouse, staged):
    def customer_sale(customer_id, day, state):
        return make_sale(
            customer_id=customer_id, order_date=f"2024-03-{day}", state=state
        )

    split_case = [customer_sale("a", 1, "RS"), customer_sale("a", 9, "RS")]
    merge_case = [customer_sale("b", 1, "RS"), customer_sale("b", 5, "SC")]
    incremental.start_fact(
        warehouse,
        staged(
            *split_case,
            *merge_case,
            customer_sale("a", 7, None),
            customer_sale("c", 1, None),
        ),
    )
    incremental.refresh_customers(warehouse)
    for _ in range(2):
        incremental.merge_batch(
            warehouse, staged(customer_sale("a", 5, "SC"), customer_sale("b", 5, "RS"))
        )
        versions_df = incremental.refresh_customers(warehouse)
        assert values(
            versions_df, "customer_id", "version", "state", "valid_to", "fact_rows"
        ) == [
            ("a", 1, "RS", date(2024, 3, 5), 1),
            ("a", 2, "SC", date(2024, 3, 9), 2),
            ("a", 3, "RS", None, 1),
            ("b", 1, "RS", None, 3),
            ("c", 1, None, None, 1),
        ]
    table = incremental.CUSTOMER_TABLE
    warehouse.upsert(table, 99, versions_df.filter("version = 2"), ["customer_id"])
    with pytest.raises(CheckFailed, match="a has 0 versions"):
        incremental.refresh_customers(warehouse)
