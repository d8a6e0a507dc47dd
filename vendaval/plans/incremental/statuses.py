"""Apply order status updates (payments, cancellations and returns) to the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.lookup import filter_by_keys, split_by_bloom_filter
from vendaval.distributed.skew import is_broadcastable, lookup_join
from vendaval.operators import cleaning, order_status
from vendaval.operators.order_status import STATUS_FIELDS
from vendaval.plans.incremental.fact_table import (
    begin_load,
    read_line_history,
    require_complete,
)
from vendaval.schema import FACT_TABLE
from vendaval.sources.layout import COMPRESSION_OPTIONS
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

UPDATE_LOG_TABLE = "status_update_log"
SET_ASIDE_TABLE = "quarantine_status_updates"


def apply_status_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply a batch of order updates, upserting only the fact rows that change.

    The current status is resolved from the full update log, so a late-arriving older update has no
    effect. Invalid updates and those for unknown orders are quarantined; the latter also stay in
    the log and take effect if their order is merged later.
    """
    require_complete(warehouse)
    parsed = materialize(order_status.parse_updates(updates.distinct()))
    warehouse.append_missing(
        UPDATE_LOG_TABLE, order_status.filter_valid_updates(parsed), "update_id"
    )

    orders = _distinct_order_ids(order_status.filter_valid_updates(parsed))
    statuses = materialize(
        orders.join(_logged_statuses(warehouse, orders), "order_id", "left")
    )
    lines = read_line_history(warehouse, statuses).filter(F.isnull("superseded_by"))
    lines = lines.withColumns({f"old_{name}": F.col(name) for name in STATUS_FIELDS})
    updated = materialize(_apply_new_statuses(lines), COMPRESSION_OPTIONS)
    _set_aside(warehouse, parsed, updated)

    changed = updated.filter(_status_differs("old"))
    if not changed.isEmpty():
        load_id = begin_load(warehouse, changed)
        fact_rows = changed.withColumn("load_id", F.lit(load_id))
        warehouse.upsert(FACT_TABLE, load_id, fact_rows, ["order_month", "record_hash"])


def apply_logged_updates(warehouse: Warehouse, fact_rows: DataFrame) -> DataFrame:
    """Apply previously logged status updates to fact rows that are about to be written."""
    if not warehouse.has(UPDATE_LOG_TABLE):
        return fact_rows
    statuses = materialize(_logged_statuses(warehouse, _distinct_order_ids(fact_rows)))

    def apply_updates(df: DataFrame) -> DataFrame:
        return _apply_new_statuses(lookup_join(df, statuses, ["order_id"], "left"))[
            fact_rows.columns
        ]

    if is_broadcastable(statuses):
        return apply_updates(fact_rows)
    candidates, unmatched = split_by_bloom_filter(fact_rows, statuses, ["order_id"])
    return materialize(apply_updates(candidates), COMPRESSION_OPTIONS).union(unmatched)


def was_changed() -> Column:
    """Flag fact rows whose payment status or return flag differs from the value first loaded."""
    return _status_differs("loaded").alias("was_changed")


def _set_aside(
    warehouse: Warehouse, parsed: DataFrame, matched_lines: DataFrame
) -> None:
    """Quarantine updates that are invalid or match no order, keeping their raw values."""
    problem = F.coalesce("problem", F.lit("unknown_order"))
    known_orders = matched_lines.select(
        "order_id", F.lit(True).alias("is_known")
    ).distinct()
    rejected = (
        lookup_join(parsed, known_orders, ["order_id"], "left")
        .filter(F.isnotnull("problem") | F.isnull("is_known"))
        .select(
            "update_id", "received_at", "changed_at", "raw.*", problem.alias("problem")
        )
    )
    warehouse.append_missing(SET_ASIDE_TABLE, rejected, "update_id")


def _distinct_order_ids(df: DataFrame) -> DataFrame:
    return materialize(df.select("order_id").distinct())


def _logged_statuses(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return each order's latest logged payment status and return flag as `new_*` columns."""
    updates = filter_by_keys(warehouse.read(UPDATE_LOG_TABLE), orders, "order_id")
    new_columns = (F.col(field).alias(f"new_{field}") for field in STATUS_FIELDS)
    return order_status.get_current_status(updates).select("order_id", *new_columns)


def _apply_new_statuses(df: DataFrame) -> DataFrame:
    fields = {field: F.coalesce(f"new_{field}", field) for field in STATUS_FIELDS}
    return cleaning.add_recognized_revenue(df.withColumns(fields))


def _status_differs(prefix: str) -> Column:
    status_changed, returned_changed = (
        F.col(field) != F.col(f"{prefix}_{field}") for field in STATUS_FIELDS
    )
    return status_changed | returned_changed
