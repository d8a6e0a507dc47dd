"""Streaming jobs that load raw and cleaned sales records."""

from pyspark.sql import DataFrame

from vendaval.functions.text import fingerprint
from vendaval.operators import cleaning, deliveries, quarantine
from vendaval.schema import FACT_COLUMNS, SALES_COLUMNS
from vendaval.sources import landing
from vendaval.sources.scratch import reused
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming.job import StreamJob
from vendaval.streaming.state import deduplicate_by_id

STAGING_TABLE = "live_sales_raw"
MALFORMED_TABLE = "live_malformed_lines"
FACT_TABLE = "live_sales_clean"
QUARANTINE_TABLE = "live_invalid_records"


def ingest_csv(
    warehouse: Warehouse, landing_dir: str, files_per_batch: int | None = None
) -> StreamJob:
    """Ingest each new CSV file under `landing_dir` into the staging table exactly once.

    Records and quarantined lines retain their `source_file` and `file_id`. Files must be added
    atomically, for example by moving them into the directory. There is no maximum file age.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = deliveries.parse_by_position(landing.drop_header_lines(batch_df))
        warehouse.append_batch(
            STAGING_TABLE, batch_id, deliveries.select_records(parsed_df)
        )
        warehouse.append_batch(
            MALFORMED_TABLE, batch_id, deliveries.select_malformed_lines(parsed_df)
        )

    lines_df = landing.stream_lines(warehouse.spark, landing_dir, files_per_batch)
    return StreamJob(warehouse, STAGING_TABLE, lines_df, write_batch)


def clean_sales(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Deduplicate the feed, append valid records as facts and quarantine the rest as raw text."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(cleaning.type_rows(batch_df, keep_raw=True)) as typed_df:
            fact_df = cleaning.to_fact_rows(typed_df).select(*FACT_COLUMNS)
            warehouse.append_batch(FACT_TABLE, batch_id, fact_df)
            warehouse.append_batch(
                QUARANTINE_TABLE, batch_id, quarantine.rejected_records(typed_df)
            )

    hashed_df = feed.select(
        *SALES_COLUMNS, fingerprint(SALES_COLUMNS).alias("record_hash")
    )
    deduplicated_df = deduplicate_by_id(hashed_df, "record_hash").drop("record_hash")
    return StreamJob(warehouse, FACT_TABLE, deduplicated_df, write_batch)
