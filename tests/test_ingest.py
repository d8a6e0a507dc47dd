"""Test CSV ingestion. The malformed lines are synthetic."""

import gzip
import re

import pytest

from tests.support import (
    CSV_HEADER,
    make_csv_line,
    data_files,
    make_export_file,
    make_export_lines,
    create_dataframe,
    stopping,
    values,
)
from vendaval.operators.deliveries import lines_from_archive
from vendaval.operators.quality import CheckFailed
from vendaval.plans import ingest
from vendaval.schema import SALES_COLUMNS, STAGING_TABLE
from vendaval.sources import landing
from vendaval.streaming import loading


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_load_handles_line_endings_bom_and_compression(warehouse, folder):
    (folder / "unix.csv").write_bytes(
        f"{CSV_HEADER}\n{make_csv_line(order_id='1')}".encode()
    )
    (folder / "dos.csv").write_bytes(
        f"﻿{CSV_HEADER}\r\n{make_csv_line(order_id='2')}\r\n\r\n".encode()
    )
    (folder / "packed.csv.gz").write_bytes(
        gzip.compress(f"\n{make_csv_line(order_id='3')}\n".encode())
    )
    (folder / "empty.csv").touch()
    for _ in range(2):
        staging_df = ingest.load_staging(warehouse, str(folder), strict=True)
        assert values(staging_df, "order_id", "salesperson") == [
            (n, "Rui") for n in "123"
        ]


def test_malformed_lines_are_quarantined_or_fail_a_strict_load(warehouse, folder):
    (folder / "a.csv").write_bytes(
        "\n".join([CSV_HEADER, make_csv_line(), "too,short", '"open']).encode()
    )
    assert ingest.load_staging(warehouse, str(folder)).count() == 1
    source_uri = (folder / "a.csv").as_uri().replace("///", "/")
    quarantined = values(warehouse.read(ingest.MALFORMED_TABLE).drop("file_id"))
    assert [(file.replace("///", "/"), *rest) for file, *rest in quarantined] == [
        (source_uri, '"open', "broken_quoting"),
        (source_uri, "too,short", "wrong_field_count"),
    ]
    files_before = data_files(warehouse, STAGING_TABLE)
    with pytest.raises(CheckFailed, match="a.csv"):
        ingest.load_staging(warehouse, str(folder), strict=True)
    assert data_files(warehouse, STAGING_TABLE) == files_before


def test_multi_split_read_drops_only_the_header(spark, warehouse, folder):
    order_ids = [f"{n:04}" for n in range(500)]
    lines = [CSV_HEADER, *(make_csv_line(order_id=order_id) for order_id in order_ids)]
    (folder / "a.csv").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert (
            values(ingest.load_staging(warehouse, str(folder)), "order_id") == order_ids
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headers_are_dropped_without_caching_joining_or_shuffling(
    spark, folder, capsys
):
    for name in "abc":
        (folder / name).write_text(f"header\n{name}\nheader")
    body_df = landing.drop_header_lines(landing.read_lines(spark, str(folder)))
    assert values(body_df, "line_text") == [*"abc", *["header"] * 3]
    assert values(body_df.filter("line_text != 'header'"), "line_text") == [*"abc"]
    body_df.explain()
    assert not re.search("InMemoryTableScan|Join|Exchange", capsys.readouterr().out)


def test_headers_are_dropped_across_arrow_batch_boundaries(spark, folder):
    for line_count in range(12):
        (folder / str(line_count)).write_text("header" + "\nline" * line_count)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    body_df = landing.drop_header_lines(landing.read_lines(session, str(folder)))
    assert values(body_df, "line_text") == ["line"] * sum(range(12))


def test_malformed_lines_in_multipart_delivery_preserve_file_id(
    spark, warehouse, tmp_path
):
    lines_df = create_dataframe(
        spark, "export_lines", make_export_lines(7, CSV_HEADER, *"abc")
    )
    restore_dir = str(tmp_path / "in")
    landing.restore_deliveries(lines_df, restore_dir, lines_per_file=2)
    ingest.load_staging(warehouse, restore_dir)
    loading.ingest_csv(warehouse, restore_dir).catch_up()
    for quarantine_table in (ingest.MALFORMED_TABLE, loading.MALFORMED_TABLE):
        assert values(warehouse.read(quarantine_table), "file_id") == [7, 7, 7]


def test_restore_splits_large_delivery_into_parts_with_headers(spark, tmp_path):
    lines_df = create_dataframe(
        spark, "export_lines", reversed(make_export_lines(7, "head", *"abcde"))
    )
    landing.restore_deliveries(lines_df, str(tmp_path / "restored"), lines_per_file=2)
    parts = {
        file.parent.name: file.read_text().split() for file in tmp_path.rglob("*.txt")
    }
    assert parts == {
        "delivery=7_0": ["head", "a", "b"],
        "delivery=7_1": ["head", "c", "d"],
        "delivery=7_2": ["head", "e"],
    }


def test_load_by_header_reports_schema_drift_and_quarantines_rejected_lines(
    spark, warehouse
):
    lines = [
        *make_export_lines(1, CSV_HEADER, make_csv_line(), "too,short"),
        *make_export_lines(2, "coupon," + CSV_HEADER, "X," + make_csv_line()),
        *make_export_lines(3, CSV_HEADER.replace("state", "uf"), make_csv_line()),
        *make_export_lines(4, make_csv_line(), first=2),
    ]
    ingest.load_by_header(
        warehouse, lines_from_archive(create_dataframe(spark, "export_lines", lines))
    )
    assert warehouse.read(ingest.BY_HEADER_TABLE).columns == ["file_id", *SALES_COLUMNS]
    assert values(warehouse.read(ingest.BY_HEADER_TABLE), "order_id") == [
        "PED-1",
        "PED-1",
    ]
    layouts = values(warehouse.read(ingest.LAYOUT_TABLE), "file_id", "layout")
    assert layouts == [(2, "rearranged"), (3, "refused"), (4, "refused")]
    problems = values(warehouse.read(ingest.MALFORMED_TABLE), "file_id", "problem")
    assert problems == [
        (1, "wrong_field_count"),
        (3, "refused_file"),
        (4, "refused_file"),
    ]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1)])
def test_latest_valid_redelivery_is_used_regardless_of_load_order_or_crashes(
    spark, warehouse, order
):
    contents = {
        1: make_csv_line(order_id="first"),
        2: make_csv_line(order_id="corrected"),
        3: "cut off",
    }
    rows = [
        line
        for file_id, text in contents.items()
        for line in make_export_lines(file_id, CSV_HEADER, text)
    ]
    lines_df = lines_from_archive(create_dataframe(spark, "export_lines", rows))

    def load_files(*file_ids):
        file_log = [
            make_export_file(file_id, "march.csv", f"2025-03-0{file_id}")
            for file_id in file_ids
        ]
        return ingest.load_deliveries(
            warehouse, create_dataframe(spark, "export_files", file_log), lines_df
        )

    load_files(order[0])
    for table in (ingest.DELIVERED_TABLE, ingest.LEDGER_TABLE):
        with stopping(warehouse, "append_batch", table, after=True):
            load_files(order[1])
    assert values(load_files(*order), "file_id", "order_id") == [(2, "corrected")]
    assert values(warehouse.read(ingest.LEDGER_TABLE), "file_id") == [1, 2, 3]


def test_logged_delivery_with_late_arriving_lines_loads_exactly_once(spark, warehouse):
    file_log_df = create_dataframe(
        spark,
        "export_files",
        [make_export_file(1, "a.csv"), make_export_file(2, "b.csv")],
    )
    for arrived_ids in ([1], [1, 2], [1, 2]):
        rows = [
            line
            for file_id in arrived_ids
            for line in make_export_lines(file_id, CSV_HEADER, make_csv_line())
        ]
        loaded_df = ingest.load_deliveries(
            warehouse,
            file_log_df,
            lines_from_archive(create_dataframe(spark, "export_lines", rows)),
        )
        assert values(loaded_df, "file_id") == arrived_ids
        assert values(warehouse.read(ingest.LEDGER_TABLE), "file_id") == arrived_ids
