"""Load raw sales records into the fact table: initial load, batch merge and monthly backfill."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import is_broadcastable
from vendaval.frames import union_all
from vendaval.functions.dates import month_start
from vendaval.functions.text import fingerprint
from vendaval.operators import cleaning, quarantine
from vendaval.operators.order_status import STATUS_FIELDS
from vendaval.plans import layers
from vendaval.plans.concurrent import run_concurrently
from vendaval.plans.incremental.fact_table import (
    begin_load,
    in_months,
    mark_dependents_stale,
    collect_order_months,
    require_initialized,
    require_complete,
    rewriting_months,
)
from vendaval.plans.incremental.mart_refresh import refresh_month
from vendaval.plans.incremental.statuses import apply_logged_updates
from vendaval.schema import FACT_CLUSTERING, FACT_TABLE, SALES_COLUMNS
from vendaval.sources.layout import COMPRESSION_OPTIONS, sortable_splits
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

FEED_QUARANTINE_TABLE = "quarantine_feed_records"


def start_fact(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Rebuild the fact table from staging, in the layout required for incremental loads.

    `staging` must be materialized, as it is read several times. Unless it is small enough to
    broadcast, rows are clustered within each task's output files, without a shuffle.
    """
    mark_dependents_stale(warehouse)
    with sortable_splits(staging):
        fact_rows = _prepare_fact_rows(
            warehouse,
            cleaning.type_rows(_distinct_records_with_hash(staging, is_stored=True)),
        )
        return warehouse.replace(
            FACT_TABLE,
            fact_rows.withColumn("load_id", F.lit(0)),
            partition_by=["order_month"],
            cluster_by=FACT_CLUSTERING,
            description=layers.FACT_DESCRIPTION,
            shuffle=is_broadcastable(staging),
        )


def merge_batch(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append valid records that are not yet in the fact table, and quarantine invalid ones.

    Only the record hashes of the batch's month partitions are read, and no existing file is
    rewritten. `messages` must be materialized, as it is read several times.
    """
    require_complete(warehouse)
    typed = cleaning.type_rows(
        _distinct_records_with_hash(messages, is_stored=True), keep_raw=True
    )
    raw_if_invalid = F.when(~cleaning.is_valid(), F.col("raw"))
    batch = materialize(typed.withColumn("raw", raw_if_invalid), COMPRESSION_OPTIONS)
    fact_rows = _assign_next_load_id(warehouse, _prepare_fact_rows(warehouse, batch))
    rejected = quarantine.rejected_records(batch)
    in_batch_months = in_months(collect_order_months(fact_rows))
    append = partial(warehouse.append_missing, shuffle=is_broadcastable(batch))
    jobs = [
        partial(append, FACT_TABLE, fact_rows, "record_hash", in_batch_months),
        partial(append, FEED_QUARANTINE_TABLE, rejected, "record_hash"),
    ]
    with sortable_splits(batch):
        run_concurrently(warehouse.spark, jobs)


def backfill_month(
    warehouse: Warehouse, month: date, sources: Sequence[DataFrame]
) -> None:
    """Reload one month of the fact table from raw sources, and refresh its monthly mart row."""
    require_initialized(warehouse)
    month = month.replace(day=1)
    raw = union_all(source.select(*SALES_COLUMNS) for source in sources)
    records = _distinct_records_with_hash(
        raw.filter(month_start(cleaning.typed("order_date")) == month)
    )
    typed = materialize(cleaning.type_rows(records))
    fact_rows = _assign_next_load_id(warehouse, _prepare_fact_rows(warehouse, typed))
    with rewriting_months(warehouse, [month]):
        warehouse.replace_partition(FACT_TABLE, month, fact_rows)
    refresh_month(warehouse, month)


def _distinct_records_with_hash(
    raw: DataFrame, *, is_stored: bool = False
) -> DataFrame:
    records = cleaning.distinct_records(raw, is_stored=is_stored)
    return records.withColumn("record_hash", fingerprint(SALES_COLUMNS))


def _assign_next_load_id(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return df.withColumn("load_id", F.lit(begin_load(warehouse, df)))


def _prepare_fact_rows(warehouse: Warehouse, typed: DataFrame) -> DataFrame:
    """Convert valid typed records to fact rows and apply any logged status updates."""
    fact_rows = cleaning.to_fact_rows(typed).withColumns(
        {
            **{f"loaded_{field}": F.col(field) for field in STATUS_FIELDS},
            "order_month": month_start("order_date"),
        }
    )
    return apply_logged_updates(warehouse, fact_rows)
