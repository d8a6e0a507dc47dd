"""End-to-end CLI tests covering the lifecycle of a small warehouse."""

import pytest

from tests.support import (
    CSV_HEADER,
    make_csv_line,
    make_message,
    update,
    values,
    write_inputs,
)
from vendaval.cli import main
from vendaval.operators.marts import MONTHLY_SALES


def test_refresh_merge_update_backfill_and_export(warehouse, tmp_path, capsys):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line()}", encoding="utf-8"
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        sales_feed=[make_message(1), make_message(2, order_id="PED-2")],
        status_updates=[update(1, "2025-01-01", returned="true")],
    )
    feed_path = f"{input_dir}/sales_feed.parquet"
    main(
        [
            "refresh",
            warehouse.root,
            str(tmp_path / "exports"),
            "--expect-clean-rows",
            "1",
        ]
    )
    main(["merge", warehouse.root, feed_path])
    main(["update-status", warehouse.root, f"{input_dir}/status_updates.parquet"])
    main(["backfill", warehouse.root, "2024-03", feed_path])
    assert values(warehouse.read(MONTHLY_SALES.name), *MONTHLY_SALES.columns) == [
        (200, 2, 100, 1)
    ]

    capsys.readouterr()
    main(["validate", warehouse.root])
    main(["answer", warehouse.root])
    output = capsys.readouterr().out
    assert "PASS" in output and "FAIL" not in output and "top_products" in output
    main(["export", warehouse.root, str(tmp_path / "out")])
    assert list((tmp_path / "out").rglob("*.csv"))


def test_recurring_runs_reports_and_gated_publishing(warehouse, tmp_path, capsys):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line()}", encoding="utf-8"
    )
    messages = [
        make_message(1, order_id="PED-2"),
        make_message(2, order_date="05/03/2024"),
    ]
    input_dir = write_inputs(tmp_path / "inputs", sales_feed=messages)
    table_paths = [
        f"{input_dir}/sales_feed.parquet",
        f"{input_dir}/status_updates.parquet",
    ]
    commands = {
        "refresh": ([str(tmp_path / "exports")], "clean_rows"),
        "update": ([*table_paths, "--cutoff", "2025-02-01"], "Finished run 1"),
        "customers": ([], "Ana Lima"),
        "report": ([], "question_14"),
        "publish": (table_paths[:1], "false"),
        "replay": ([], "true"),
        "list-unused": ([], "fact_sales_clean/_versions"),
    }
    for command, (args, expected_output) in commands.items():
        main([command, warehouse.root, *args])
        assert expected_output in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unless it is adopted"):
        main(["migrate", warehouse.root, table_paths[0]])


def test_streaming_commands_process_available_data_and_print_results(
    warehouse, tmp_path, capsys
):
    input_dir = write_inputs(
        tmp_path / "inputs", sales_feed=[make_message(1, received="2025-01-10")]
    )
    main(["stream", warehouse.root, input_dir, "late_revenue"])
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line()}", encoding="utf-8"
    )
    main(["watch", warehouse.root, str(tmp_path / "exports")])
    output = capsys.readouterr().out
    assert "2025-01-10" in output and "Ana Lima" in output


def test_missing_table_exits_with_error_message(warehouse):
    with pytest.raises(SystemExit, match="stg_sales_raw is missing"):
        main(["validate", warehouse.root])


def test_lists_queries_and_saves_query_results(spark, awkward_tables, tmp_path, capsys):
    main(["list-queries"])
    assert "report_top_products" in capsys.readouterr().out
    main(
        [
            "query",
            "report_top_products",
            awkward_tables,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "top")), "place") == [1, 2, 3]
