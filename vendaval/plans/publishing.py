"""Publish validated sales batches and export the fact table as CSV for downstream systems."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import evaluate_once, group_duplicates, alias_columns
from vendaval.functions.dates import month_label, utc_date
from vendaval.functions.money import money_or_zero
from vendaval.functions.text import fingerprint
from vendaval.operators import cleaning, corrections
from vendaval.operators.quality import CheckFailed
from vendaval.plans.concurrent import run_concurrently
from vendaval.schema import FACT_COLUMNS, SALES_COLUMNS
from vendaval.sources.files import claim_subfolder
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

PUBLISHED_TABLE = "published_sales"
HELD_TABLE = "held_batches"
EXPORT_FOLDER = "fact_sales_csv"
BATCH_KEY = ("batch_date", "source_system")

# RFC 4180 quoting, preserving whitespace and line breaks inside fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_batches(
    warehouse: Warehouse, feed: DataFrame, max_invalid_percent: int = 20
) -> DataFrame:
    """Publish each batch (UTC day and source system) that is within the invalid-record threshold.

    All batches are validated before any write. Failed batches are held with their raw messages.
    `feed` must contain complete days; reprocessing a day is idempotent. Returns one row per batch.
    """
    messages = feed.withColumn("batch_date", utc_date("received_at"))
    typed_records = materialize(cleaning.type_rows(_batch_records(messages)))
    batch_results = _evaluate_batches(typed_records, max_invalid_percent)
    failed_batches = batch_results.filter(~F.col("published"))
    held_messages = lookup_join(
        messages.select("*", _batch_key()), failed_batches, ["batch"], "left_semi"
    )
    tasks = [
        partial(_publish, warehouse, typed_records, batch_results),
        partial(
            _append_missing_rows,
            warehouse,
            HELD_TABLE,
            held_messages.drop("batch"),
            "message_id",
            _batch_date_filter(failed_batches),
        ),
    ]
    return (
        run_concurrently(warehouse.spark, tasks)[0].select("batch.*", "*").drop("batch")
    )


def replay_held(warehouse: Warehouse, max_invalid_percent: int = 20) -> DataFrame:
    """Apply the known repairs to all held batches, revalidate them and publish those that pass.

    Held messages are never updated or deleted, and replay is idempotent: it returns the same
    result and publishes no duplicates. Returns one row per held batch.
    """
    messages = warehouse.read(HELD_TABLE)
    typed_records = cleaning.type_rows(_batch_records(messages), keep_raw=True)
    raw_records = typed_records.select(
        "batch", "record_hash", "raw.*", cleaning.is_valid().alias("was_valid")
    )
    repaired_records = materialize(
        cleaning.type_rows(
            evaluate_once(raw_records, corrections.build_repair_expressions())
        )
    )
    batch_results = _evaluate_batches(
        repaired_records,
        max_invalid_percent,
        invalid_before=F.count_if(~F.col("was_valid")),
    )
    message_counts = messages.groupBy(_batch_key()).agg(
        F.count_distinct("message_id").alias("message_count")
    )
    return (
        _publish(warehouse, repaired_records, batch_results)
        .join(message_counts, "batch")
        .select(
            "batch.*",
            "message_count",
            "record_count",
            "invalid_before",
            F.col("invalid_records").alias("invalid_after"),
            "published",
            "published_rows",
            "published_net_revenue",
        )
    )


def read_unpublished_held_messages(warehouse: Warehouse) -> DataFrame:
    """Return held messages whose batch has not been published by a replay."""
    published_batches = materialize(
        warehouse.read(PUBLISHED_TABLE).select(_batch_key()).distinct()
    )
    messages = warehouse.read(HELD_TABLE).select("*", _batch_key())
    return lookup_join(messages, published_batches, ["batch"], "left_anti").drop(
        "batch"
    )


def export_fact(fact: DataFrame, folder: str) -> DataFrame:
    """Write the fact table as CSV under `<folder>/fact_sales_csv/order_month=<yyyy-MM>/`.

    Overwrites any previous export and leaves the rest of `folder` untouched. The files are read
    back, reconciled with the fact table's row count and revenue, and returned as a DataFrame.
    """
    spark, fact = fact.sparkSession, fact.select(*FACT_COLUMNS)
    path = claim_subfolder(spark, folder, EXPORT_FOLDER)
    month = month_label(F.col("order_date")).alias("order_month")
    # Cast to string to avoid scientific notation: the CSV writer formats a zero amount as '0E-9'.
    string_columns = [
        F.col(name).try_cast("string").alias(name) for name in fact.columns
    ]
    (
        fact.select(*string_columns, month)
        .hint("rebalance", "order_month")
        .write.partitionBy("order_month")
        .options(partitionOverwriteMode="static", **CSV_OPTIONS)
        .csv(path, mode="overwrite")
    )
    reader = spark.read.options(
        mode="FAILFAST", recursiveFileLookup=True, **CSV_OPTIONS
    )
    exported = reader.schema(fact.schema).csv(path)

    totals = (F.count("*").alias("rows"), F.sum("net_revenue").alias("net_revenue"))
    expected, actual = (df.agg(*totals).first() for df in (fact, exported))
    if actual != expected:
        raise CheckFailed(f"The export holds {actual}, but the fact table {expected}")
    return exported


def _batch_key() -> Column:
    """Return BATCH_KEY as a struct, so the join key matches even when `source_system` is null."""
    return F.struct(*BATCH_KEY).alias("batch")


def _batch_records(messages: DataFrame) -> DataFrame:
    records = group_duplicates(messages.select(_batch_key(), *SALES_COLUMNS))
    return records.withColumn("record_hash", fingerprint(records.columns))


def _evaluate_batches(
    inspected: DataFrame, max_invalid_percent: int, **extra_metrics: Column
) -> DataFrame:
    total_count = F.count("*")
    invalid_count = F.count_if(~cleaning.is_valid())
    metrics = {
        "record_count": total_count,
        "invalid_records": invalid_count,
        "published": invalid_count * 100 <= total_count * max_invalid_percent,
    }
    return materialize(
        inspected.groupBy("batch").agg(*alias_columns(metrics | extra_metrics))
    )


def _batch_date_filter(verdicts: DataFrame) -> Column:
    first_day, last_day = verdicts.agg(
        F.min("batch.batch_date"), F.max("batch.batch_date")
    ).first()
    return F.col("batch_date").between(F.lit(first_day), F.lit(last_day))


def _append_missing_rows(
    warehouse: Warehouse, table: str, rows: DataFrame, key: str, days: Column
) -> None:
    warehouse.declare(table, rows.schema, cluster_by=BATCH_KEY)
    warehouse.append_missing(table, rows, key, within=days)


def _publish(
    warehouse: Warehouse, inspected: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Append fact rows from passing batches and return the batch results with published totals."""
    date_filter = _batch_date_filter(verdicts)
    passing_batch_records = lookup_join(
        inspected, verdicts.filter("published"), ["batch"], "left_semi"
    )
    fact_rows = cleaning.to_fact_rows(passing_batch_records).select(
        "batch.*", *FACT_COLUMNS, "record_hash"
    )
    _append_missing_rows(
        warehouse, PUBLISHED_TABLE, fact_rows, "record_hash", date_filter
    )
    published_totals = (
        warehouse.read(PUBLISHED_TABLE)
        .filter(date_filter)
        .groupBy(_batch_key())
        .agg(F.count("*").alias("rows"), F.sum("net_revenue").alias("revenue"))
    )
    return verdicts.join(published_totals, "batch", "left").select(
        *verdicts.columns,
        F.coalesce("rows", F.lit(0)).alias("published_rows"),
        money_or_zero("revenue").alias("published_net_revenue"),
    )
