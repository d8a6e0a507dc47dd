"""Fact table state tracking and read helpers shared by the incremental jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.distributed.lookup import (
    filter_by_keys,
    bloom_prefilter,
    split_by_bloom_filter,
)
from vendaval.operators.marts import MARTS
from vendaval.schema import FACT_TABLE
from vendaval.sources.layout import BATCH_COLUMN
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import TableNotReady, Warehouse

CUSTOMER_TABLE = "dim_customer"
# The orders and months affected by each load, partitioned by `batch_id`. May have extra entries.
ORDER_INDEX_TABLE = "fact_order_months"


def is_started(warehouse: Warehouse) -> bool:
    """Return whether the fact table has the `start_fact` layout. A full refresh resets it."""
    return (
        warehouse.has(FACT_TABLE)
        and "record_hash" in warehouse.details(FACT_TABLE).columns
    )


def require_initialized(warehouse: Warehouse) -> None:
    if not is_started(warehouse):
        raise TableNotReady(
            f"{FACT_TABLE} must be built by start_fact before it can be updated"
        )


def require_complete(warehouse: Warehouse) -> None:
    """Raise TableNotReady if an interrupted backfill left the fact table missing a month."""
    require_initialized(warehouse)
    if unfinished := _unfinished_months(warehouse):
        present = collect_order_months(
            warehouse.read_base(FACT_TABLE).filter(in_months(unfinished))
        )
        if missing := unfinished.difference(present):
            raise TableNotReady(
                f"{FACT_TABLE} lacks the month of {min(missing)}; backfill it first"
            )


def read_fact(warehouse: Warehouse) -> DataFrame:
    require_complete(warehouse)
    return warehouse.read(FACT_TABLE)


@contextmanager
def rewriting_months(warehouse: Warehouse, months: Collection[date]) -> Iterator[None]:
    """Mark month partitions as being rewritten until the block completes successfully."""
    other_months = _unfinished_months(warehouse).difference(months)
    mark_dependents_stale(warehouse)
    warehouse.set_properties(
        FACT_TABLE, rewriting=[str(month) for month in (*other_months, *months)]
    )
    yield
    warehouse.set_properties(
        FACT_TABLE, rewriting=[str(month) for month in other_months]
    )


def mark_dependents_stale(warehouse: Warehouse) -> None:
    """Clear the `last_load` watermark of downstream tables to force a rebuild.

    Call this before rewriting fact rows, after which an incremental refresh is not enough.
    """
    for table in (*(mart.name for mart in MARTS), CUSTOMER_TABLE):
        if warehouse.properties(table).get("last_load") is not None:
            warehouse.set_properties(table, last_load=None)


def get_last_load_id(warehouse: Warehouse) -> int:
    return warehouse.properties(FACT_TABLE).get("last_load", 0)


def begin_load(warehouse: Warehouse, df: DataFrame) -> int:
    """Allocate the next load ID and index the orders in `df`. Call this before writing its rows."""
    load_id = get_last_load_id(warehouse) + 1
    _get_or_build_order_index(warehouse)
    warehouse.append_batch(ORDER_INDEX_TABLE, load_id, _order_months(df))
    warehouse.set_properties(FACT_TABLE, last_load=load_id)
    return load_id


def get_orders_changed_since(warehouse: Warehouse, load_id: int) -> DataFrame:
    """Return the distinct orders that may have had lines inserted or updated after `load_id`."""
    new_entries = _get_or_build_order_index(warehouse).filter(
        F.col(BATCH_COLUMN) > load_id
    )
    return materialize(new_entries.select("order_id").distinct())


def read_line_history(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read all versions of the orders' lines, each with its `superseded_by` load ID, if any.

    Only month partitions that may contain these lines are read. Any extra columns in `orders` are
    joined onto the lines.
    """
    return _with_superseded_by(
        filter_by_keys(
            _read_pruned_history(warehouse, orders), orders, "order_id", "inner"
        )
    )


def read_line_history_superset(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read the same lines as `read_line_history`, plus a few Bloom filter false positives.

    Only lines that may have changed are shuffled.
    """
    lines = bloom_prefilter(_read_pruned_history(warehouse, orders), orders, "order_id")
    null_load_id = F.lit(None).cast("int")
    if (changes := warehouse.read_changes(FACT_TABLE)) is None:
        return lines.withColumn("superseded_by", null_load_id)
    maybe_changed, unchanged = split_by_bloom_filter(lines, changes, ["record_hash"])
    return _with_superseded_by(maybe_changed).union(
        unchanged.withColumn("superseded_by", null_load_id)
    )


def collect_order_months(df: DataFrame) -> list[date]:
    """Collect the distinct order months. Their low cardinality makes this safe for the driver."""
    return [row.order_month for row in df.select("order_month").distinct().collect()]


def in_months(months: Collection[date]) -> Column:
    return F.col("order_month").isin([month.isoformat() for month in months])


def _read_pruned_history(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    months = collect_order_months(
        bloom_prefilter(_get_or_build_order_index(warehouse), orders, "order_id")
    )
    return warehouse.read_history(FACT_TABLE).filter(in_months(months))


def _with_superseded_by(lines: DataFrame) -> DataFrame:
    # Including `order_id` lets the window reuse the partitioning of an upstream join on that key.
    window = Window.partitionBy("order_id", "record_hash").orderBy("load_id")
    return lines.withColumn("superseded_by", F.lead("load_id").over(window))


def _order_months(df: DataFrame) -> DataFrame:
    return df.select("order_id", "order_month").distinct()


def _get_or_build_order_index(warehouse: Warehouse) -> DataFrame:
    """Return the order index, building it on first use after each fact table rebuild."""
    if not warehouse.properties(FACT_TABLE).get("indexed"):
        initial_load_id = F.lit(0).cast("bigint").alias(BATCH_COLUMN)
        entries = _order_months(warehouse.read(FACT_TABLE)).select("*", initial_load_id)
        warehouse.replace(
            ORDER_INDEX_TABLE, entries, partition_by=[BATCH_COLUMN], shuffle=False
        )
        warehouse.set_properties(FACT_TABLE, indexed=True)
    return warehouse.read(ORDER_INDEX_TABLE)


def _unfinished_months(warehouse: Warehouse) -> set[date]:
    return set(
        map(date.fromisoformat, warehouse.properties(FACT_TABLE).get("rewriting", []))
    )
