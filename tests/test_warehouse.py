"""Tests for warehouse tables, the catalog and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import data_files, stopping, values
from vendaval.plans import layers, maintenance
from vendaval.plans.concurrent import save_results
from vendaval.schema import FACT_CLUSTERING, FACT_TABLE
from vendaval.sources import files
from vendaval.sources.catalog import scan_table
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    new_scratch_path,
)
from vendaval.sources.warehouse import TableNotReady, Warehouse


@pytest.fixture
def numbers(spark):
    return spark.range(0, 6, numPartitions=2).select(
        (F.col("id") % 3).alias("part"), "id"
    )


@pytest.fixture
def catalogued(spark, tmp_path):
    yield Warehouse(spark, str(tmp_path / "it's a folder"), "shop")
    spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_store_fact_replaces_partitioned_table_with_clustered_table(
    spark, catalogued, numbers, awkward_tables
):
    catalogued.replace(FACT_TABLE, numbers, partition_by=["part"])
    fact_df = layers.store_fact(
        catalogued, read_input(spark, awkward_tables, "stg_sales_raw")
    )

    table_name = f"shop.{FACT_TABLE}"
    assert spark.catalog.getTable(table_name).description == layers.FACT_DESCRIPTION
    assert not any(
        column.isPartition for column in spark.catalog.listColumns(table_name)
    )
    assert values(scan_table(spark, table_name, ["order_id"])) == values(
        fact_df.select("order_id")
    )
    seen_keys = set()
    for file in data_files(catalogued, FACT_TABLE):
        assert catalogued.path(FACT_TABLE).endswith(str(file.parent))
        keys = list(
            zip(
                *pq.read_table(file, columns=list(FACT_CLUSTERING)).to_pydict().values()
            )
        )
        assert keys == sorted(keys) and seen_keys.isdisjoint(keys)
        seen_keys.update(keys)


def test_catalog_reflects_partition_changes(spark, catalogued, numbers):
    catalogued.replace("numbers", numbers, partition_by=["part"])
    assert spark.table("shop.numbers").count() == 6
    catalogued.replace_partitions(
        "numbers", catalogued.read("numbers").filter("id = 3")
    )
    catalogued.replace_partition("numbers", 1, numbers.limit(0))
    catalogued.replace_partition("numbers", 7, spark.range(70, 71))
    assert values(spark.table("shop.numbers"), "part", "id") == [
        (0, 3),
        (2, 2),
        (2, 5),
        (7, 70),
    ]


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    spark, catalogued, numbers, tmp_path
):
    failing_df = numbers.filter(
        F.when(F.col("id") > 4, F.raise_error("disk full")).isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        catalogued.replace("numbers", failing_df)
    with pytest.raises(TableNotReady):
        catalogued.read("numbers")

    catalogued.replace("numbers", numbers, properties={"checked": True})
    with pytest.raises(Exception, match="disk full"):
        catalogued.replace("numbers", failing_df)
    assert values(catalogued.read("numbers")) == values(numbers)
    assert values(spark.table("shop.numbers")) == values(numbers)
    assert catalogued.properties("numbers") == {"checked": True}

    catalogued.replace("numbers", numbers.limit(2))
    catalogued.drop_superseded("numbers")
    assert (
        spark.table("shop.numbers").count() == 2
        and catalogued.properties("numbers") == {}
    )
    assert set(tmp_path.rglob("*.parquet")) == data_files(catalogued, "numbers")


def test_readers_keep_their_snapshot_during_replace(warehouse, numbers):
    def assert_old_version_visible(written_df):
        assert warehouse.read("numbers").count() == 6

    snapshot_df = warehouse.replace("numbers", numbers)
    warehouse.replace("numbers", snapshot_df.limit(2), check=assert_old_version_visible)
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (6, 2)


def test_cleanup_removes_only_versions_from_current_run(
    warehouse, numbers, monkeypatch
):
    warehouse.replace("numbers", numbers)
    monkeypatch.setattr(files, "_own_folders", set())
    for _ in range(4):
        warehouse.replace("numbers", numbers)
    assert [int(Path(folder).name) for folder in warehouse.unused_folders()] == [4, 1]


def test_upserts_keep_latest_rows_across_replays_and_compactions(spark, catalogued):
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        changed_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS version"
        )
        catalogued.upsert("things", batch_id, changed_df, ["id"], last=batch_id)
        catalogued.compact("things", min_upserts=3)
        expected = [(n, min(n, batch_id)) for n in range(batch_id + 2)]
        assert (
            values(catalogued.read("things"))
            == values(spark.table("shop.things"))
            == expected
        )
    assert catalogued.read_base("things").count() == 7
    assert catalogued.properties("things")["last"] == 6


def test_saved_result_preserves_row_order_across_files(spark, warehouse):
    result_df = spark.range(0, 5_000, numPartitions=7).select(
        F.repeat(F.col("id").cast("string"), 9).alias("n")
    )
    save_results(warehouse, "answer", {"long": result_df})
    assert len(data_files(warehouse, "answer_long")) == 7
    assert (
        Warehouse(spark, warehouse.root).read("answer_long").collect()
        == result_df.collect()
    )


def test_write_text_overwrites_on_file_system_without_overwriting_rename(
    spark, tmp_path
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.notes.link./mounted", tmp_path.as_uri())
    shared_path = files.SharedPath(spark, "viewfs://notes/mounted/note")
    for text in ("old", "new"):
        shared_path.write_text(text)
    assert shared_path.read_text() == "new"


def test_empty_partitioned_table_preserves_schema(warehouse, numbers):
    stored_df = warehouse.replace("none", numbers.limit(0), partition_by=["part"])
    assert stored_df.dtypes == numbers.dtypes


def test_appends_are_idempotent(warehouse, numbers):
    for batch_df in (numbers.filter("id < 2"), numbers, numbers):
        warehouse.append_missing("by_key", batch_df, "id")
        warehouse.append_batch("by_batch", 4, batch_df)
    for table in ("by_key", "by_batch"):
        assert values(warehouse.read(table), "id") == list(range(6))


def test_append_does_not_commit_files_from_aborted_append(warehouse, numbers):
    warehouse.append_missing("numbers", numbers.filter("id < 2"), "id")
    # Completed tasks stage their output here until the job commits.
    numbers.filter("id = 4").write.parquet(
        f"{warehouse.path('numbers')}/_temporary/0/task_1"
    )
    warehouse.append_missing("numbers", numbers, "id")
    assert values(warehouse.read("numbers"), "id") == list(range(6))


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_replace_rejects_path_unsafe_table_names(warehouse, numbers, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, numbers)


def test_replace_does_not_overwrite_unowned_directory(spark, numbers, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).replace("numbers", numbers)
    assert (tmp_path / "numbers" / "notes.txt").exists()


def test_replace_does_not_drop_managed_table_with_same_name(spark, catalogued, numbers):
    spark.sql("CREATE DATABASE shop")
    spark.range(3).write.saveAsTable("shop.numbers")
    with pytest.raises(FileExistsError):
        catalogued.replace("numbers", numbers)
    assert spark.table("shop.numbers").count() == 3 and not catalogued.has("numbers")


def test_interrupted_recluster_preserves_all_rows(warehouse, numbers):
    warehouse.replace("numbers", numbers, partition_by=["part"])
    partitioned_files = data_files(warehouse, "numbers")
    with stopping(warehouse, "_publish", "numbers"):
        maintenance.recluster(warehouse, "numbers", ["part"], "Numbers")
    assert values(warehouse.read("numbers")) == values(numbers)

    clustered_df = maintenance.recluster(warehouse, "numbers", ["part"], "Numbers")
    assert values(clustered_df) == values(numbers)
    assert not warehouse.details("numbers").partition_by
    assert not any(file.exists() for file in partitioned_files)


def test_materialize_writes_to_checkpoint_dir(spark, numbers):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in materialize(numbers).inputFiles()
    )


def test_materialize_with_cleanup_removes_only_intermediate_files(numbers):
    source_df = materialize(numbers)
    intermediate_files = []

    def build():
        intermediate_df = materialize_with_cleanup(lambda: materialize(source_df))
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return intermediate_df

    assert (
        values(materialize_with_cleanup(build)) == values(source_df) == values(numbers)
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")
