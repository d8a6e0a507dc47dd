"""Full refresh pipeline: load CSV exports and build reconciled marts and reports."""

from collections.abc import Callable
from functools import partial
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.frames import count_where, alias_columns, combine_summaries, union_all
from vendaval.operators.marts import MARTS, Mart
from vendaval.operators.quality import NO_EXPECTATIONS, ExpectedCounts
from vendaval.plans import ingest, layers
from vendaval.plans.concurrent import run_concurrently, save_results
from vendaval.schema import FACT_TABLE, MONEY_TYPE, STAGING_TABLE
from vendaval.sources.files import SharedPath
from vendaval.sources.warehouse import Warehouse


class RefreshAttempt:
    """A single attempt of a resumable refresh run. Skips tables completed by earlier attempts.

    Completion is recorded in each table's properties after its data is written. A new table
    version starts without these properties, so a partial write is never marked complete.
    """

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.number = self._take_number()

    def staging(self, folder: str, *, strict: bool = False) -> DataFrame:
        """Load the CSV files under `folder` into staging."""
        load = partial(ingest.load_staging, self.warehouse, folder, strict=strict)
        return self._build(STAGING_TABLE, load)

    def fact(self) -> DataFrame:
        """Build the fact table from staging."""
        store = partial(
            layers.store_fact, self.warehouse, self.warehouse.read(STAGING_TABLE)
        )
        return self._build(FACT_TABLE, store, source=STAGING_TABLE)

    def mart(self, mart: Mart) -> DataFrame:
        """Build one mart from the fact table."""
        store = partial(
            layers.store_mart, self.warehouse, mart, self.warehouse.read(FACT_TABLE)
        )
        return self._build(mart.name, store, source=FACT_TABLE)

    def completed_in(self, table: str) -> int:
        """Return the attempt number that completed the table in this run, or 0 if none has."""
        properties = self.warehouse.properties(table)
        return properties["attempt"] if properties.get("run_id") == self.run_id else 0

    def _build(
        self, table: str, build_fn: Callable, source: str | None = None
    ) -> DataFrame:
        """Return `table`, building it if it is incomplete in this run or older than `source`."""
        completed_attempt = self.completed_in(table)
        if not completed_attempt or (
            source and completed_attempt < self.completed_in(source)
        ):
            build_fn()
            self.warehouse.set_properties(
                table, run_id=self.run_id, attempt=self.number
            )
        return self.warehouse.read(table)

    def _take_number(self) -> int:
        prefix = f"{self.warehouse.root}/_runs/{quote(self.run_id, safe='')}"
        attempt_number = 1
        while (
            marker := SharedPath(self.warehouse.spark, f"{prefix}.{attempt_number}")
        ).exists():
            attempt_number += 1
        marker.write_text("")
        return attempt_number


def full_refresh(
    warehouse: Warehouse,
    folder: str,
    expected: ExpectedCounts = NO_EXPECTATIONS,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild every table and report from the CSV files under `folder`; return a one-row summary.

    Fails before building the marts if the fact table does not match the `expected` counts. Pass
    the `run_id` of an interrupted refresh to resume it without rebuilding completed tables.
    """
    attempt = RefreshAttempt(warehouse, run_id or uuid4().hex)
    save = partial(save_results, warehouse)
    staging = attempt.staging(folder, strict=strict)
    attempt.fact()
    save(
        "profile",
        layers.build_staging_profile(staging, layers.get_raw_counts(warehouse)),
    )
    metrics = layers.compute_metrics(warehouse)
    layers.check_fact(warehouse, metrics, expected)
    save("quality", layers.build_quality_report(warehouse, staging, metrics))
    run_concurrently(warehouse.spark, (partial(attempt.mart, mart) for mart in MARTS))
    save("answer", layers.answers(warehouse, metrics))
    checks = save(
        "validation", layers.build_validation_report(warehouse, metrics, expected)
    )
    return _run_summary(warehouse, metrics, checks)


def refresh_tables(warehouse: Warehouse, folder: str, run_id: str) -> DataFrame:
    """Start or resume a run that builds only staging, fact and marts in order, then reconciles.

    Returns each table's row count and revenue, and the attempt that completed it.
    """
    attempt = RefreshAttempt(warehouse, run_id)
    tables = {STAGING_TABLE: attempt.staging(folder), FACT_TABLE: attempt.fact()}
    tables |= {mart.name: attempt.mart(mart) for mart in MARTS}
    layers.assert_reconciled(warehouse)

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        revenue = F.sum("net_revenue") if "net_revenue" in df.columns else F.lit(None)
        columns = {
            "table_name": name,
            "completed_in_attempt": attempt.completed_in(name),
            "row_count": F.count("*"),
            "net_revenue": revenue.cast(MONEY_TYPE),
        }
        return df.agg(*alias_columns(columns))

    return union_all(summarize_table(name, df) for name, df in tables.items())


def _run_summary(
    warehouse: Warehouse, metrics: DataFrame, checks: dict[str, DataFrame]
) -> DataFrame:
    reconciliation_results = union_all([checks["totals"], checks["return_rates"]])
    summary = combine_summaries(
        metrics,
        warehouse.read(ingest.MALFORMED_TABLE).agg(
            F.count("*").alias("malformed_lines")
        ),
        checks["structure"].agg(F.sum("row_count").alias("mart_rows")),
        count_where(
            reconciliation_results,
            {"failed_reconciliations": F.col("validation_status") == "FAIL"},
        ),
    )
    clean_rows = F.col("total_rows")
    return summary.select(
        "raw_rows",
        "malformed_lines",
        "exact_duplicate_rows",
        *alias_columns(
            {
                "rejected_rows": F.col("unique_raw_rows") - clean_rows,
                "clean_rows": clean_rows,
            }
        ),
        "revenue_eligible_rows",
        "total_months",
        "total_net_revenue",
        "total_recognized_net_revenue",
        "mart_rows",
        "failed_reconciliations",
    )
