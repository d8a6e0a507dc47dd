"""The recurring refresh: load new sales and status updates, then update and reconcile the marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.lookup import bloom_prefilter
from vendaval.functions.dates import utc_midnight
from vendaval.plans.incremental.mart_refresh import refresh_marts
from vendaval.plans.incremental.records import merge_batch
from vendaval.plans.incremental.statuses import apply_status_updates
from vendaval.schema import FACT_TABLE
from vendaval.sources.layout import BATCH_COLUMN, COMPRESSION_OPTIONS
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

# Maps each input's ID column to the table that tracks processed IDs under each run's `batch_id`.
INTAKE_TABLES = {"message_id": "intake_messages", "update_id": "intake_updates"}


def run_refresh(
    warehouse: Warehouse,
    feed: DataFrame,
    updates: DataFrame,
    cutoff: date | None = None,
) -> int:
    """Load inputs received before the UTC date `cutoff` that no completed run has processed.

    Inputs are tracked by ID, so late-arriving ones are not lost. Returns the run ID, which is
    reused when an interrupted run is retried. Rebuilding the fact table resets the run IDs.
    """
    run_id = warehouse.properties(FACT_TABLE).get("last_run", 0) + 1
    before_cutoff = (
        F.col("received_at") < utc_midnight(cutoff) if cutoff else F.lit(True)
    )
    unprocessed = {
        key: _filter_unprocessed_rows(
            warehouse, table, df.filter(before_cutoff), key, run_id
        )
        for (key, table), df in zip(INTAKE_TABLES.items(), (feed, updates))
    }
    merge_batch(warehouse, unprocessed["message_id"])
    apply_status_updates(warehouse, unprocessed["update_id"])
    refresh_marts(warehouse)
    for key, table in INTAKE_TABLES.items():
        warehouse.append_batch(
            table, run_id, unprocessed[key].select(key, "received_at").distinct()
        )
    warehouse.set_properties(FACT_TABLE, last_run=run_id)
    return run_id


def _filter_unprocessed_rows(
    warehouse: Warehouse, table: str, df: DataFrame, key: str, run_id: int
) -> DataFrame:
    """Return the rows that no earlier run processed.

    A Bloom filter on the ID column drops nearly all processed rows before the exact check.
    """
    is_completed_run = F.col(BATCH_COLUMN) < run_id
    if warehouse.has(table):
        new_ids = materialize(
            warehouse.missing(table, df.select(key), key, is_completed_run)
        )
        candidates = bloom_prefilter(df, new_ids, key)
        df = warehouse.missing(table, candidates, key, is_completed_run, shuffle=False)
    return materialize(df, COMPRESSION_OPTIONS)
