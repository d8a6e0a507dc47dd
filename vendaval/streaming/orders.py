"""Streaming jobs that track order status and match payments to orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.lookup import bloom_prefilter
from vendaval.distributed.skew import lookup_join
from vendaval.frames import union_all
from vendaval.functions.dates import is_elapsed_between, shift_timestamp, utc_date
from vendaval.operators import cleaning
from vendaval.operators.order_status import (
    get_current_status,
    parse_updates,
    filter_valid_updates,
)
from vendaval.sources.scratch import reused
from vendaval.sources.warehouse import Warehouse
from vendaval.streaming.job import StreamJob
from vendaval.streaming.state import deduplicate_by_id

STATUS_TABLE = "live_order_status"
MATCHES_TABLE = "live_payment_matches"
PAYMENTS_TABLE = "live_payments"
PENDING_ORDERS_TABLE = "live_payment_batch_orders"


def order_status(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Maintain each order's current payment status and return flag, handling out-of-order updates."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_orders(warehouse, STATUS_TABLE, batch_id, batch_df)

    status_df = get_current_status(
        deduplicate_by_id(filter_valid_updates(parse_updates(updates)), "update_id")
    )
    return StreamJob(warehouse, STATUS_TABLE, status_df, write_batch)


def payment_matching(
    warehouse: Warehouse,
    feed: DataFrame,
    updates: DataFrame,
    earliest: timedelta = timedelta(hours=-1),
    latest: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Match each pending order to its first payment between `earliest` and `latest` after it.

    A late message can move an order's `pending_since` earlier and change which payment matches,
    but a stream-stream join cannot retract a match. Instead, `pending_since` is kept in streaming
    state and payments are partitioned by day. Orders affected by a batch are rematched against
    the partitions that overlap their payment windows.
    """
    status = F.col("payment_status")
    pending_df = cleaning.filter_valid_rows(cleaning.type_rows(feed)).filter(
        status == "pending"
    )
    payments_df = filter_valid_updates(parse_updates(updates)).filter(status == "paid")
    # An order's state row has a null `paid_at`. Each payment also updates it so it is re-emitted.
    events_df = union_all(
        [
            pending_df.select("order_id", "received_at"),
            payments_df.select(
                "order_id",
                F.explode(F.array("changed_at", F.lit(None))).alias("paid_at"),
            ),
        ]
    )
    pending_since = F.min("received_at").alias("pending_since")
    changes_df = events_df.groupBy("order_id", "paid_at").agg(pending_since)
    window_days = F.sequence(
        *(
            utc_date(shift_timestamp("pending_since", offset))
            for offset in (earliest, latest)
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            batch_payments_df = batch_df.select(
                "order_id", "paid_at", utc_date("paid_at").alias("day")
            ).dropna()
            warehouse.declare(
                PAYMENTS_TABLE, batch_payments_df.schema, partition_by=["day"]
            )
            # A replayed batch appends duplicate payments, which do not affect the minimum `paid_at`.
            warehouse.append(PAYMENTS_TABLE, batch_payments_df)
            orders_df = warehouse.replace(
                PENDING_ORDERS_TABLE, batch_df.drop("paid_at").dropna()
            )

        days = [
            str(day)
            for (day,) in orders_df.select(F.explode(window_days)).distinct().collect()
        ]
        candidate_payments_df = warehouse.read(PAYMENTS_TABLE).filter(
            F.col("day").isin(days)
        )
        first_payments_df = (
            lookup_join(
                bloom_prefilter(candidate_payments_df, orders_df, "order_id"),
                orders_df,
                ["order_id"],
            )
            .filter(is_elapsed_between("pending_since", "paid_at", earliest, latest))
            .groupBy("order_id")
            .agg(F.min("paid_at").alias("paid_at"))
        )
        matches_df = orders_df.join(first_payments_df, "order_id", "left").withColumn(
            "overdue", F.isnull("paid_at")
        )
        _upsert_orders(warehouse, MATCHES_TABLE, batch_id, matches_df)

    return StreamJob(warehouse, MATCHES_TABLE, changes_df, write_batch)


def _upsert_orders(
    warehouse: Warehouse, table: str, batch_id: int, orders_df: DataFrame
) -> None:
    warehouse.upsert(table, batch_id, orders_df, ["order_id"])
    warehouse.compact(table)
