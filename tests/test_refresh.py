"""Tests for the full refresh, its quality gates and resuming after a failure."""

import pytest

from tests.support import CSV_HEADER, make_csv_line, data_files, stopping, values
from vendaval.operators.marts import MARTS, PRODUCT_SALES
from vendaval.operators.quality import CheckFailed, ExpectedCounts
from vendaval.plans import layers
from vendaval.plans.refresh import full_refresh, refresh_tables
from vendaval.schema import FACT_TABLE, STAGING_TABLE
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

TABLES = [STAGING_TABLE, FACT_TABLE, *(mart.name for mart in MARTS)]
EXPECTED_SIZES = dict(
    zip(
        TABLES, [(4, None), (2, 200), (2, 200), (1, 200), (1, 200), (1, 200), (1, None)]
    )
)


@pytest.fixture
def exports(tmp_path):
    """Write a synthetic export with one duplicate, one invalid record and one malformed line."""
    returned_line = make_csv_line(order_date="2024-04-01", returned="true")
    lines = [
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(),
        returned_line,
        make_csv_line(quantity="dois"),
        "cut off",
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "sales.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path / "exports")


def test_full_refresh_is_idempotent(warehouse, exports):
    for _ in range(2):
        summary_df = full_refresh(
            warehouse, exports, ExpectedCounts(raw_rows=4, clean_rows=2)
        )
        assert values(summary_df) == [(4, 1, 1, 1, 2, 1, 2, 200, 100, 6, 0)]
    assert values(warehouse.read("profile_quantities")) == [("PED-1", "dois")]
    assert values(warehouse.read("quality_volume")) == [(4, 3, 1, 2, 1)]
    assert values(warehouse.read("answer_top_products")) == [
        (1, "Moda", "Boné", 200, 1, 2)
    ]
    assert (
        values(warehouse.read("validation_totals"), "validation_status") == ["PASS"] * 5
    )


def test_count_mismatch_fails_before_marts_on_first_run_and_resume(warehouse, exports):
    for _ in range(2):
        with pytest.raises(CheckFailed, match="total_months"):
            full_refresh(
                warehouse, exports, ExpectedCounts(total_months=6), run_id="nightly"
            )
    assert warehouse.read(FACT_TABLE).count() == 2
    assert not any(warehouse.has(mart.name) for mart in MARTS)


@pytest.mark.parametrize(
    "stop", [STAGING_TABLE, FACT_TABLE, PRODUCT_SALES.name, TABLES[-1]]
)
def test_resume_rebuilds_uncommitted_table_and_skips_completed_tables(
    warehouse, exports, tmp_path, stop
):
    with stopping(warehouse, "_publish", stop):
        refresh_tables(warehouse, exports, "nightly")
    completed_tables = TABLES[: TABLES.index(stop)]
    files_before = {table: data_files(warehouse, table) for table in completed_tables}
    files_before[stop] = set((tmp_path / "warehouse" / stop).rglob("*.parquet"))

    progress_df = refresh_tables(
        Warehouse(warehouse.spark, warehouse.root), exports, "nightly"
    )
    assert values(progress_df) == sorted(
        (t, 1 if t in completed_tables else 2, *EXPECTED_SIZES[t]) for t in TABLES
    )
    assert all(
        data_files(warehouse, table) == files_before[table]
        for table in completed_tables
    )
    assert files_before[stop] and files_before[stop].isdisjoint(
        data_files(warehouse, stop)
    )


def test_validation_detects_stale_marts_from_stored_tables(warehouse, exports):
    refresh_tables(warehouse, exports, "nightly")
    warehouse.replace(
        FACT_TABLE, materialize(warehouse.read(FACT_TABLE).filter("NOT returned"))
    )
    checks = layers.build_validation_report(
        warehouse, layers.compute_metrics(warehouse)
    )
    assert [row.validation_status for row in checks["totals"].collect()] == [
        "FAIL"
    ] * 4 + ["PASS"]
    assert values(checks["return_rates"], "validation_status") == ["FAIL"]
    with pytest.raises(CheckFailed, match="monthly_net"):
        layers.assert_reconciled(warehouse)
