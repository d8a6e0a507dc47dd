"""Quarantine rows rejected during cleaning and recover those that can be repaired."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vendaval.operators import cleaning, quarantine
from vendaval.operators.quality import CheckFailed
from vendaval.schema import FACT_COLUMNS, SALES_COLUMNS
from vendaval.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine_invalid_rows"
UNREPAIRED_TABLE = "quarantine_unrepaired_rows"
RECOVERED_TABLE = "fact_sales_recovered"


def store_quarantine(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with invalid staging rows and reconcile the row counts."""
    records = cleaning.dedup_exact(staging.select(*SALES_COLUMNS))
    observation = Observation()
    typed_records = cleaning.type_rows(records, keep_raw=True).observe(
        observation,
        F.sum(F.col("copies") - 1).alias("duplicates"),
        F.count_if(cleaning.is_valid()).alias("clean"),
    )
    quarantined = warehouse.replace(
        QUARANTINE_TABLE,
        quarantine.rejected_records(typed_records.drop("copies")),
        description="Raw sales rows that are not valid, with the rules that they break",
    )
    raw_count = staging.count()
    counts_by_status = (
        {**observation.get, "rejected": quarantined.count()} if raw_count else {}
    )
    if sum(counts_by_status.values()) != raw_count:
        raise CheckFailed(
            f"Staging has {raw_count} rows, but they split into {counts_by_status}"
        )
    return quarantined


def repair_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined rows and write the valid ones to a separate table with the fact schema.

    The quarantine table is not modified, so this is idempotent. Rows that remain invalid are
    written to their own table, with the validation rules they still fail.
    """
    repaired = quarantine.parse_repaired_records(warehouse.read(QUARANTINE_TABLE))
    warehouse.replace(UNREPAIRED_TABLE, quarantine.rejected_records(repaired))
    return warehouse.replace(
        RECOVERED_TABLE,
        cleaning.to_fact_rows(repaired).select(*FACT_COLUMNS),
        description="Sales recovered from quarantine; not part of the fact table",
    )
