"""Helpers for building small synthetic tables and comparing results."""

import os
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from vendaval.schema import SALES_COLUMNS
from vendaval.sources.warehouse import Warehouse

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
AMOUNT_TYPE = pa.decimal128(38, 9)
TEXT_COLUMNS = dict.fromkeys(SALES_COLUMNS, pa.string())
MESSAGE_COLUMNS = {
    "message_id": pa.int64(),
    "received_at": TIMESTAMP_TYPE,
    "source_system": pa.string(),
}
INPUT_SCHEMAS = {
    "stg_sales_raw": TEXT_COLUMNS,
    "sales_feed": MESSAGE_COLUMNS | TEXT_COLUMNS,
    "status_updates": {
        "update_id": pa.int64(),
        "received_at": TIMESTAMP_TYPE,
        "changed_at": TIMESTAMP_TYPE,
        **dict.fromkeys(("order_id", "payment_status", "returned"), pa.string()),
    },
    "export_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": TIMESTAMP_TYPE,
        "declared_rows": pa.int64(),
    },
    "export_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "sales_archive": {
        **TEXT_COLUMNS,
        "order_date": pa.date32(),
        "quantity": pa.int64(),
        **dict.fromkeys(("unit_price", "discount_pct", "shipping_cost"), AMOUNT_TYPE),
        "returned": pa.bool_(),
    },
}

# A valid raw sale worth 100.00. All people and products in the tests are fictional.
DEFAULT_SALE = {
    "order_id": "PED-1",
    "order_date": "2024-03-05",
    "customer_id": "CLI-1",
    "customer_name": "Ana Lima",
    "region": "Sul",
    "state": "RS",
    "channel": "Loja",
    "product_category": "Moda",
    "product_name": "Boné",
    "quantity": "1",
    "unit_price": "100.00",
    "discount_pct": "0",
    "shipping_cost": "9.90",
    "payment_status": "paid",
    "returned": "FALSE",
    "salesperson": "Rui",
}
CSV_HEADER = ",".join(SALES_COLUMNS)


def at(moment: str) -> datetime:
    return datetime.fromisoformat(moment).replace(tzinfo=timezone.utc)


def make_sale(**changes: str | None) -> dict:
    return DEFAULT_SALE | changes


def make_csv_line(**changes: str) -> str:
    return ",".join(make_sale(**changes).values())


def make_message(
    message_id: int, received: str = "2025-01-10", source="app", **changes
) -> dict:
    envelope = {
        "message_id": message_id,
        "received_at": at(received),
        "source_system": source,
    }
    return envelope | make_sale(**changes)


def update(
    update_id: int, changed: str | None, received: str = "2025-01-20", **changes
) -> dict:
    timestamps = {"received_at": at(received), "changed_at": changed and at(changed)}
    return {"update_id": update_id, **timestamps, "order_id": "PED-1", **changes}


def make_export_file(
    file_id: int, name: str, received: str = "2025-03-01", declared=None
) -> dict:
    entry = {"file_id": file_id, "file_name": name, "received_at": at(received)}
    return entry | {"declared_rows": declared}


def make_export_lines(file_id: int, *lines: str, first: int = 1) -> list[dict]:
    numbered_lines = enumerate(lines, start=first)
    return [
        {"file_id": file_id, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


def create_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(INPUT_SCHEMAS[table]))


def create_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, ())),
            folder / f"{table}.parquet",
        )
    return str(folder)


def backdate(path: Path, days: int) -> None:
    mtime = time.time() - days * 24 * 3600
    os.utime(path, (mtime, mtime))


def write_stream_file(
    input_dir: Path, table: str, file_number: int, rows: pa.Table, days_old: int = 0
) -> None:
    """Atomically add a Parquet file to a streaming table's source directory."""
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, input_dir / "partial")
    backdate(input_dir / "partial", days_old)
    (input_dir / "partial").rename(
        input_dir / f"{table}.parquet" / f"{file_number}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is requested."""
    rows = _sorted_rows(df.select(*columns or df.columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_equal_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, comparing only the columns of `expected`."""
    assert_same_rows(actual.select(expected.columns).toArrow(), expected.toArrow())


def data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return the table's Parquet files. Every write generates new file names."""
    return set(Path(warehouse.path(table).removeprefix("file:")).rglob("*.parquet"))


def evict_cached_blocks(spark: SparkSession) -> int:
    """Evict all cached blocks to simulate executor loss; return the number of RDDs affected."""
    rdd_ids = list(spark._jsc.getPersistentRDDs().keySet())
    for rdd_id in rdd_ids:
        spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
    return len(rdd_ids)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(
    target: object, method: str, table: str, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after `method` runs for `table`; assert the block raises."""
    original = getattr(target, method)

    def inject_failure(name, *args, **kwargs):
        result = original(name, *args, **kwargs) if after or name != table else None
        if name == table:
            raise Stopped("stopped on purpose")
        return result

    with patch.object(target, method, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        keys = [(value is not None, value) for value in row]
        return [keys[index] for index in indices_floats_last]

    indices_floats_last = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
