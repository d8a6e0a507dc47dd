"""Incremental loads for the fact table, the marts and the customer dimension.

To support them, the fact table is partitioned by order month and has these extra columns:

- `record_hash`: the hash of the raw record, used to avoid merging a record twice;
- `load_id`: the load that inserted or last updated the row, so that downstream tables can process
  only new changes;
- `loaded_payment_status` and `loaded_returned`: the original values, before any status update.

Every job derives its pending work from the stored state, so it does not need to know whether an
earlier run completed.
"""

from vendaval.plans.incremental.dimension import refresh_customers
from vendaval.plans.incremental.fact_table import CUSTOMER_TABLE, is_started
from vendaval.plans.incremental.mart_refresh import refresh_marts
from vendaval.plans.incremental.records import (
    FEED_QUARANTINE_TABLE,
    backfill_month,
    merge_batch,
    start_fact,
)
from vendaval.plans.incremental.runs import INTAKE_TABLES, run_refresh
from vendaval.plans.incremental.statuses import (
    SET_ASIDE_TABLE,
    apply_status_updates,
    was_changed,
)

__all__ = [
    "CUSTOMER_TABLE",
    "FEED_QUARANTINE_TABLE",
    "INTAKE_TABLES",
    "SET_ASIDE_TABLE",
    "apply_status_updates",
    "backfill_month",
    "is_started",
    "merge_batch",
    "refresh_customers",
    "refresh_marts",
    "run_refresh",
    "start_fact",
    "was_changed",
]
