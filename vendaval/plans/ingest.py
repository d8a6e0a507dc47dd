"""Load CSV exports into staging, with every column as a string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import is_broadcastable, lookup_join
from vendaval.operators import deliveries
from vendaval.operators.quality import CheckFailed
from vendaval.schema import SALES_COLUMNS, STAGING_TABLE
from vendaval.sources import landing
from vendaval.sources.layout import BATCH_COLUMN
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

MALFORMED_TABLE = "quarantine_malformed_lines"
BY_HEADER_TABLE = "stg_sales_by_header"
LAYOUT_TABLE = "nonstandard_export_layouts"
DELIVERED_TABLE = "stg_sales_delivered"
LEDGER_TABLE = "delivery_ledger"


def load_staging(
    warehouse: Warehouse, folder: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite staging with the records of all files under `folder`, mapping fields by position.

    Malformed lines are quarantined with their source file name. In `strict` mode any malformed line
    fails the load before staging is modified.
    """
    lines = landing.drop_header_lines(landing.read_lines(warehouse.spark, folder))
    parsed = deliveries.parse_by_position(lines)
    return _store_parsed(warehouse, parsed, STAGING_TABLE, SALES_COLUMNS, strict)


def load_by_header(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Stage records with their `file_id`, mapping fields to columns by each file's header.

    Malformed lines and all lines of rejected files are quarantined, and files with a nonstandard
    header are reported.
    """
    layouts = materialize(deliveries.detect_file_layouts(lines))
    files = (
        lines.select("file_id")
        .distinct()
        .join(layouts.drop("positions"), "file_id", "left")
    )
    nonstandard_files = files.fillna({"layout": "refused"}).filter(
        F.col("layout") != "standard"
    )
    warehouse.replace(LAYOUT_TABLE, nonstandard_files)
    parsed = deliveries.parse_by_header(lines, layouts)
    return _store_parsed(
        warehouse, parsed, BY_HEADER_TABLE, ["file_id", *SALES_COLUMNS]
    )


def load_deliveries(
    warehouse: Warehouse, export_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Load logged deliveries not yet in the ledger; a resent file replaces its earlier version.

    Each call appends one batch to the table and then to the ledger, so a call that fails in between
    is retried with the same batch ID. A delivery that is logged before its lines arrive is deferred
    to a later call. Returns the current records for every file name.
    """
    batch_id = 0
    if warehouse.has(LEDGER_TABLE):
        ledger = warehouse.read(LEDGER_TABLE)
        (batch_id,) = ledger.agg(F.coalesce(F.max(BATCH_COLUMN) + 1, F.lit(0))).first()
        export_files = export_files.join(ledger, "file_id", "left_anti")
    available_files = export_files.join(
        lines.select("file_id").distinct(), "file_id", "left_semi"
    )
    new_files = materialize(
        available_files.select("file_id", "file_name", "received_at")
    )

    data_lines = lookup_join(
        lines.filter("NOT is_header"), new_files.drop("received_at"), ["file_id"]
    )
    records = deliveries.select_records(deliveries.parse_by_position(data_lines))
    columns = ["file_name", "file_id", *SALES_COLUMNS]
    warehouse.append_batch(DELIVERED_TABLE, batch_id, records.select(columns))

    loaded = warehouse.read(DELIVERED_TABLE).filter(F.col(BATCH_COLUMN) == batch_id)
    row_counts = loaded.groupBy("file_id").agg(F.count("*").alias("loaded_rows"))
    entries = new_files.join(row_counts, "file_id", "left").fillna({"loaded_rows": 0})
    warehouse.append_batch(LEDGER_TABLE, batch_id, entries)

    _remove_superseded(warehouse)
    return warehouse.read(DELIVERED_TABLE).select(columns)


def _store_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    table: str,
    columns: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Overwrite the quarantine table and then `table`, in a single pass over the lines."""
    target_table = F.when(F.isnull("problem"), table).otherwise(MALFORMED_TABLE)
    with warehouse.writing_apart(
        deliveries.select_parse_results(parsed), target_table
    ) as publish:
        malformed = publish(
            MALFORMED_TABLE, deliveries.select_malformed_lines(parsed).columns
        )
        if strict and (line := malformed.first()):
            raise CheckFailed(
                f"{line.source_file} has a malformed line: {line.problem}"
            )
        return publish(
            table, columns, "Sales records as delivered, with every column as text"
        )


def _remove_superseded(warehouse: Warehouse) -> None:
    """Delete the rows of superseded deliveries, rewriting only the affected batch partitions."""
    latest_deliveries = materialize(
        deliveries.get_latest_deliveries(warehouse.read(LEDGER_TABLE))
    )
    delivered = warehouse.read(DELIVERED_TABLE)
    affected_batches = (
        delivered.select(BATCH_COLUMN, "file_id")
        .distinct()
        .join(latest_deliveries, "file_id", "left")
        .groupBy(BATCH_COLUMN)
        .agg(F.count("*").alias("held"), F.count("file_name").alias("kept"))
        .filter(F.col("kept") < F.col("held"))
        .collect()
    )
    batch_ids_to_rewrite = [batch.batch_id for batch in affected_batches if batch.kept]
    if batch_ids_to_rewrite:
        batch_rows = delivered.filter(F.col(BATCH_COLUMN).isin(batch_ids_to_rewrite))
        current_rows = lookup_join(
            batch_rows, latest_deliveries, ["file_id"], "left_semi"
        )
        warehouse.replace_partitions(
            DELIVERED_TABLE,
            current_rows,
            shuffle=not is_broadcastable(latest_deliveries),
        )
    for batch in affected_batches:
        if not batch.kept:
            warehouse.replace_partition(
                DELIVERED_TABLE, batch.batch_id, delivered.limit(0)
            )
