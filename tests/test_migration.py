"""Test migration of legacy tables written directly by Spark."""

from datetime import date

import pytest

from tests.support import make_sale, stopping, values
from vendaval.operators import cleaning
from vendaval.operators.quality import CheckFailed
from vendaval.plans import layers, maintenance
from vendaval.schema import FACT_TABLE
from vendaval.sources.warehouse import Warehouse

MARCH = date(2024, 3, 1)
LEGACY_FACT_TABLE = f"old.{FACT_TABLE}"


@pytest.fixture(params=["folder", "managed", "external"])
def legacy(request, spark, staged, tmp_path):
    """Write a date-partitioned table and yield a function that reads it as legacy consumers do."""
    sales = [
        make_sale(),
        make_sale(),
        make_sale(quantity="0"),
        make_sale(order_date=None),
        make_sale(returned="true"),
    ]
    writer = cleaning.type_rows(staged(*sales)).write.partitionBy("order_date")
    spark.sql("CREATE DATABASE old")
    if request.param == "folder":
        writer.parquet(str(tmp_path / FACT_TABLE))
        yield lambda: spark.read.parquet(str(tmp_path / FACT_TABLE))
    else:
        options = (
            {"path": str(tmp_path / "elsewhere")} if request.param == "external" else {}
        )
        writer.saveAsTable(LEGACY_FACT_TABLE, **options)
        yield lambda: spark.table(LEGACY_FACT_TABLE)
    spark.sql("DROP DATABASE old CASCADE")


def test_migration_requires_opt_in_recovers_from_crash_and_is_idempotent(
    spark, legacy, staged, tmp_path
):
    files_before = set(tmp_path.rglob("*"))
    raw_df = staged(make_sale(), make_sale(quantity="x"))
    for job in (maintenance.migrate_fact, layers.store_fact):
        with pytest.raises(FileExistsError, match="adopt"):
            job(Warehouse(spark, str(tmp_path), "old"), raw_df)
    assert set(tmp_path.rglob("*")) == files_before

    warehouse = Warehouse(spark, str(tmp_path), "old", adopt=[FACT_TABLE])
    with stopping(warehouse, "_publish", FACT_TABLE):
        maintenance.migrate_fact(warehouse, raw_df)
    assert legacy().count() == 5

    for _ in range(2):
        reconciliation = values(maintenance.migrate_fact(warehouse, raw_df))
        assert reconciliation == [
            (None, 1, 0, 1, 0, 0, 0, 0),
            (MARCH, 4, 1, 1, 1, 3, 300, 200),
        ]
    failed_rules = values(
        warehouse.read(maintenance.LEGACY_QUARANTINE_TABLE), "failed_rules"
    )
    assert failed_rules == [["order_date"], ["quantity"]]
    assert not any(
        column.isPartition for column in spark.catalog.listColumns(LEGACY_FACT_TABLE)
    )
    assert files_before <= set(tmp_path.rglob("*"))


def test_adopted_table_can_be_reclustered(spark, legacy, tmp_path):
    rows_before = values(legacy())
    warehouse = Warehouse(spark, str(tmp_path), "old", adopt=[FACT_TABLE])
    maintenance.recluster(warehouse, FACT_TABLE, ["region"], "Old sales")
    assert values(spark.table(LEGACY_FACT_TABLE)) == rows_before
    assert spark.catalog.getTable(LEGACY_FACT_TABLE).description == "Old sales"


@pytest.mark.parametrize("legacy", ["managed"], indirect=True)
def test_legacy_table_is_not_replaced_on_row_count_mismatch(
    spark, legacy, staged, tmp_path, monkeypatch
):
    original_to_fact_rows = cleaning.to_fact_rows
    monkeypatch.setattr(
        cleaning,
        "to_fact_rows",
        lambda df: original_to_fact_rows(df).filter("returned"),
    )
    with pytest.raises(CheckFailed, match="1 rows instead of 2"):
        maintenance.migrate_fact(
            Warehouse(spark, str(tmp_path), "old", [FACT_TABLE]), staged()
        )
    assert legacy().count() == 5
