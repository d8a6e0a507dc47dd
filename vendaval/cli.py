"""Build and maintain a sales warehouse, or run a ready-made query."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from vendaval.operators import reconciliation
from vendaval.operators.quality import CheckFailed, ExpectedCounts
from vendaval.plans import incremental, layers, maintenance, publishing
from vendaval.plans.refresh import full_refresh
from vendaval.plans.report import read_report_outline, save_report
from vendaval.queries.catalog import all_queries
from vendaval.schema import FACT_TABLE, STAGING_TABLE
from vendaval.session import build_session
from vendaval.sources.inputs import read_input, stream_input
from vendaval.sources.warehouse import TableNotReady, Warehouse
from vendaval.streaming import loading, orders, totals
from vendaval.streaming.job import StreamJob

MAX_DISPLAY_ROWS = 50

# Each stream over input tables: the function that defines it, and the tables that it takes.
STREAMS = {
    "clean_sales": (loading.clean_sales, "sales_feed"),
    "monthly_sales": (totals.monthly_sales, "sales_feed"),
    "top_products": (totals.top_products, "sales_feed"),
    "quality_monitor": (totals.quality_monitor, "sales_feed"),
    "late_revenue": (totals.late_revenue, "sales_feed", STAGING_TABLE),
    "order_status": (orders.order_status, "status_updates"),
    "payment_matching": (orders.payment_matching, "sales_feed", "status_updates"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failed check or a missing table ends it with a message and status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except (CheckFailed, TableNotReady, FileExistsError) as error:
        sys.exit(f"vendaval: {error}")


def refresh(options: argparse.Namespace) -> None:
    """Rebuild every table and report from a folder of CSV exports."""
    summary = full_refresh(
        _open_warehouse(options),
        options.exports,
        _get_expected_counts(options),
        strict=options.strict,
        run_id=options.run_id,
    )
    summary.show(vertical=True)


def validate(options: argparse.Namespace) -> None:
    """Check the stored staging, fact and marts against each other."""
    warehouse = _open_warehouse(options)
    measured = layers.compute_metrics(warehouse, recount=True)
    _show_all(
        layers.build_validation_report(
            warehouse, measured, _get_expected_counts(options)
        )
    )


def answer(options: argparse.Namespace) -> None:
    """Answer the six business questions from the stored tables."""
    warehouse = _open_warehouse(options)
    _show_all(layers.answers(warehouse, layers.compute_metrics(warehouse)))


def report(options: argparse.Namespace) -> None:
    """Save the six answers and the four validation results as the closing report."""
    warehouse = _open_warehouse(options)
    save_report(warehouse, _get_expected_counts(options))
    _show_all({"report": read_report_outline(warehouse).orderBy("section", "position")})


def update(options: argparse.Namespace) -> None:
    """Take new sales and status changes through the fact table and the marts."""
    warehouse = _open_incremental_warehouse(options)
    inputs = map(warehouse.spark.read.parquet, (options.messages, options.updates))
    print(f"Finished run {incremental.run_refresh(warehouse, *inputs, options.cutoff)}")


def customers(options: argparse.Namespace) -> None:
    """Bring the dated versions of each customer up to date with the fact table."""
    versions = incremental.refresh_customers(_open_incremental_warehouse(options))
    _show_all({incremental.CUSTOMER_TABLE: versions})


def migrate(options: argparse.Namespace) -> None:
    """Turn another system's fact table, named by --adopt, into this warehouse's."""
    warehouse = _open_warehouse(options)
    account = maintenance.migrate_fact(
        warehouse, warehouse.spark.read.parquet(options.staging)
    )
    _show_all({FACT_TABLE: account.orderBy("order_month")})


def publish(options: argparse.Namespace) -> None:
    """Publish each sender's daily batch of messages, or hold it if too many are invalid."""
    warehouse = _open_warehouse(options)
    feed = warehouse.spark.read.parquet(options.messages)
    _show_all({"batches": publishing.publish_batches(warehouse, feed)})


def replay(options: argparse.Namespace) -> None:
    """Repair the held batches and publish those that then pass."""
    _show_all({"batches": publishing.replay_held(_open_warehouse(options))})


def list_unused(options: argparse.Namespace) -> None:
    """List the folders of superseded table versions, which you may delete once they are unread."""
    print(*_open_warehouse(options).unused_folders(), sep="\n")


def merge(options: argparse.Namespace) -> None:
    """Add a batch of sales messages to the fact table and bring the marts up to date."""
    warehouse = _open_incremental_warehouse(options)
    incremental.merge_batch(warehouse, warehouse.spark.read.parquet(options.messages))
    _refresh_marts(warehouse)


def update_status(options: argparse.Namespace) -> None:
    """Apply a batch of payments, cancellations and returns, and bring the marts up to date."""
    warehouse = _open_incremental_warehouse(options)
    incremental.apply_status_updates(
        warehouse, warehouse.spark.read.parquet(options.updates)
    )
    _refresh_marts(warehouse)


def backfill(options: argparse.Namespace) -> None:
    """Reload one month from staging and other raw tables, and bring the marts up to date."""
    warehouse = _open_incremental_warehouse(options)
    sources = [
        warehouse.read(STAGING_TABLE),
        *map(warehouse.spark.read.parquet, options.sources),
    ]
    incremental.backfill_month(warehouse, options.month, sources)
    _refresh_marts(warehouse)


def export(options: argparse.Namespace) -> None:
    """Write the fact table as monthly CSV folders and verify them."""
    publishing.export_fact(_open_warehouse(options).read(FACT_TABLE), options.folder)


def watch(options: argparse.Namespace) -> None:
    """Append each CSV file that has arrived in a folder to the live staging table, once."""
    _run_stream(
        loading.ingest_csv(_open_warehouse(options), options.exports), options.every
    )


def stream(options: argparse.Namespace) -> None:
    """Bring a live table up to date with the messages that have arrived."""
    warehouse, (define, *tables) = _open_warehouse(options), STREAMS[options.name]

    def source(table: str) -> DataFrame:
        read = read_input if table == STAGING_TABLE else stream_input
        return read(warehouse.spark, options.data, table)

    _run_stream(define(warehouse, *map(source, tables)), options.every)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = all_queries()[options.name](build_session(options.master), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vendaval", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for positional, meaning in positionals.items():
            subparser.add_argument(positional, help=meaning)
        return subparser

    def warehouse_command(run: Callable, **positionals: str) -> argparse.ArgumentParser:
        subparser = command(
            run, warehouse="folder that holds the tables", **positionals
        )
        subparser.add_argument(
            "--namespace", help="catalog database to register the tables in"
        )
        adopting = "another system's table that may be read and replaced"
        subparser.add_argument(
            "--adopt", action="append", default=[], metavar="TABLE", help=adopting
        )
        return subparser

    refreshing = warehouse_command(refresh, exports="folder of CSV files")
    refreshing.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    refreshing.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    for checking in (
        refreshing,
        warehouse_command(validate),
        warehouse_command(report),
    ):
        for count in fields(ExpectedCounts):
            flag = f"--expect-{count.name.replace('_', '-')}"
            checking.add_argument(flag, dest=count.name, type=int, metavar="N")
    warehouse_command(answer)
    warehouse_command(
        merge, messages="Parquet table with the sixteen raw sales columns"
    )
    warehouse_command(update_status, updates="Parquet table of status updates")
    updating = warehouse_command(
        update,
        messages="Parquet table of sales messages",
        updates="Parquet table of updates",
    )
    updating.add_argument(
        "--cutoff", type=date.fromisoformat, help="first UTC day to leave for later"
    )
    warehouse_command(customers)
    warehouse_command(migrate, staging="Parquet table of raw sales to add")
    warehouse_command(
        publish, messages="Parquet table of sales messages, in whole UTC days"
    )
    warehouse_command(replay)
    warehouse_command(list_unused)
    backfilling = warehouse_command(backfill)
    backfilling.add_argument("month", type=month, help="the month as yyyy-MM")
    backfilling.add_argument(
        "sources", nargs="*", help="every merged Parquet table of raw sales"
    )
    warehouse_command(export, folder="folder in which to put the export")

    streaming = warehouse_command(stream, data="folder of input tables")
    streaming.add_argument("name", choices=STREAMS)
    for following in (
        streaming,
        warehouse_command(watch, exports="folder of CSV files"),
    ):
        following.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    querying = command(query)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="see list-queries"
    )
    querying.add_argument("data", help="folder of input tables")
    querying.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    command(list_queries)
    return parser


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session(options.master)
    return Warehouse(spark, options.warehouse, options.namespace, options.adopt)


def _open_incremental_warehouse(options: argparse.Namespace) -> Warehouse:
    """The warehouse, with its fact table rebuilt in the incremental layout after a full refresh."""
    warehouse = _open_warehouse(options)
    if not incremental.is_started(warehouse):
        incremental.start_fact(warehouse, warehouse.read(STAGING_TABLE))
    return warehouse


def _get_expected_counts(options: argparse.Namespace) -> ExpectedCounts:
    return ExpectedCounts(
        *(getattr(options, count.name) for count in fields(ExpectedCounts))
    )


def _refresh_marts(warehouse: Warehouse) -> None:
    incremental.refresh_marts(warehouse)
    reconciliation.summarize_marts(layers.read_marts(warehouse)).show(truncate=False)


def _run_stream(job: StreamJob, every: str | None) -> None:
    if every:
        job.start(every).awaitTermination()
    else:
        _show_all({job.table: job.catch_up()})


def _show_all(results: dict[str, DataFrame]) -> None:
    for name, result in results.items():
        print(name)
        result.show(MAX_DISPLAY_ROWS, truncate=40)
