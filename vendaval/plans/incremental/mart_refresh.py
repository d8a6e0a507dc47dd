"""Refresh the marts incrementally from changes to the fact table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.frames import union_all
from vendaval.operators import marts
from vendaval.operators.marts import MARTS, MONTHLY_SALES, Mart
from vendaval.plans import layers
from vendaval.plans.concurrent import run_concurrently
from vendaval.plans.incremental.fact_table import (
    in_months,
    get_last_load_id,
    read_line_history_superset,
    get_orders_changed_since,
    read_fact,
)
from vendaval.schema import FACT_TABLE, PRODUCT_KEY
from vendaval.sources.layout import COMPRESSION_OPTIONS
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse


def refresh_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Refresh and reconcile the marts, and return the group keys written to each.

    Each mart stores its last processed load as a watermark. Only orders affected by later loads
    are aggregated, and only their groups are written. A mart that is missing, or was invalidated by
    a backfill, is rebuilt instead.
    """
    fact = read_fact(warehouse)
    latest_load_id = get_last_load_id(warehouse)
    watermarks = {
        mart.name: warehouse.properties(mart.name).get("last_load") for mart in MARTS
    }
    lagging_watermarks = set(watermarks.values()) - {None, latest_load_id}
    lines_by_watermark = {
        load_id: _read_before_after_lines(warehouse, load_id)
        for load_id in lagging_watermarks
    }

    def refresh(mart: Mart) -> DataFrame:
        watermark = watermarks[mart.name]
        if watermark == latest_load_id:
            written = warehouse.read(mart.name).limit(0)
        elif watermark is None:
            written = layers.store_mart(warehouse, mart, fact, last_load=latest_load_id)
        else:
            written = _apply_mart_delta(
                warehouse, mart, lines_by_watermark[watermark], latest_load_id
            )
        return written.select(*mart.grain)

    group_keys = run_concurrently(
        warehouse.spark, (partial(refresh, mart) for mart in MARTS)
    )
    layers.assert_reconciled(warehouse)
    # Compact last, because the marts need the superseded rows until they are all refreshed.
    warehouse.compact(FACT_TABLE)
    return dict(zip(watermarks, group_keys))


def refresh_month(warehouse: Warehouse, month: date) -> None:
    """Recompute one month's row of the monthly mart, or the whole mart if it is missing."""
    fact = warehouse.read(FACT_TABLE)
    in_month = in_months([month])
    if warehouse.has(MONTHLY_SALES.name):
        other_months = warehouse.read(MONTHLY_SALES.name).filter(~in_month)
        rows = union_all([other_months, MONTHLY_SALES.build(fact.filter(in_month))])
        warehouse.replace(
            MONTHLY_SALES.name, rows, description=MONTHLY_SALES.description
        )
    else:
        layers.store_mart(warehouse, MONTHLY_SALES, fact)


def _read_before_after_lines(warehouse: Warehouse, load_id: int) -> DataFrame:
    """Read the line versions of orders changed since `load_id`, with before and after flags.

    `held` marks versions that were current as of that load, and `holds` those that are current
    now. Bloom filter false positives are the same in both snapshots, so they affect no measure.
    """
    superseded_by = F.col("superseded_by")
    was_current = (F.col("load_id") <= load_id) & (
        superseded_by.isNull() | (superseded_by > load_id)
    )
    lines = read_line_history_superset(
        warehouse, get_orders_changed_since(warehouse, load_id)
    )
    flagged = lines.select(
        *marts.MART_INPUTS,
        was_current.alias("held"),
        superseded_by.isNull().alias("holds")
    )
    # Sort by the grouping columns so that repeated values compress well in each mart's shuffle.
    return materialize(
        flagged.sortWithinPartitions(*PRODUCT_KEY, "region", "channel"),
        COMPRESSION_OPTIONS,
    )


def _apply_mart_delta(
    warehouse: Warehouse, mart: Mart, lines: DataFrame, load_id: int
) -> DataFrame:
    grain = list(mart.grain)
    was_current = F.col("held")
    is_current = F.col("holds")
    delta = materialize(
        marts.compute_sales_delta(lines, was_current, is_current, grain, mart.measures)
    )
    if delta.isEmpty():
        warehouse.set_properties(mart.name, last_load=load_id)
        return delta
    partial_aggs = union_all(
        [warehouse.read(mart.name).join(delta, grain, "left_semi"), delta]
    )
    updated = mart.with_ratios(
        marts.merge_partial_aggregates(partial_aggs, grain, mart.measures)
    )
    warehouse.upsert(mart.name, load_id, updated, grain, last_load=load_id)
    warehouse.compact(mart.name)
    return delta
