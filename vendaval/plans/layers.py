"""The steps of a full refresh, from staging profiling to final validation.

Each step can also run independently. Reporting steps return lazy DataFrames by name, in report
order; `concurrent.save_results` writes them.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vendaval.frames import alias_columns
from vendaval.functions.parsing import parse_integer
from vendaval.operators import (
    cleaning,
    marts,
    profiling,
    quality,
    reconciliation,
    reports,
)
from vendaval.operators.marts import MARTS, GrainTotals, Mart
from vendaval.operators.quality import NO_EXPECTATIONS, CheckFailed, ExpectedCounts
from vendaval.plans.concurrent import run_concurrently
from vendaval.schema import FACT_CLUSTERING, FACT_TABLE, STAGING_TABLE
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

FACT_DESCRIPTION = "Clean, typed sales lines with net and recognized revenue"
SUMMARY_TABLE = "fact_sales_summary"


def build_staging_profile(
    staging: DataFrame, raw_counts: Mapping[str, int] | None = None
) -> dict[str, DataFrame]:
    """Profile staging before cleaning: volume, schema, status variants and nonstandard numbers."""
    return {
        "summary": profiling.staging_summary(staging, raw_counts),
        "schema": profiling.describe_schema(staging),
        "status_spellings": profiling.sorted_value_counts(staging, "payment_status"),
        "quantities": profiling.find_uncastable_values(
            staging, "order_id", "quantity", parse_integer
        ),
        "prices": profiling.find_nonstandard_money_values(
            staging, "order_id", "unit_price"
        ),
        "discounts": profiling.find_percent_symbol_values(
            staging, "order_id", "discount_pct"
        ),
    }


def store_fact(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Overwrite the fact table with an unpartitioned, clustered one, whatever its previous layout.

    Distinct raw rows are counted along the way, so the reports avoid a second full shuffle of
    staging. The count is observed in the write stage, the only one where retried tasks count once.
    """
    raw_count = staging.count()
    observation = Observation()
    typed = cleaning.type_rows(cleaning.distinct_records(staging, is_stored=True))
    observed = typed.hint("rebalance", *FACT_CLUSTERING).observe(
        observation, F.count("*").alias("rows")
    )
    fact = warehouse.replace(
        FACT_TABLE,
        cleaning.to_fact_rows(observed),
        cluster_by=FACT_CLUSTERING,
        description=FACT_DESCRIPTION,
        shuffle=False,
    )
    distinct_count = observation.get["rows"] if raw_count else 0
    counts = dict(
        zip(quality.RAW_COUNTS, (raw_count, distinct_count, raw_count - distinct_count))
    )
    warehouse.set_properties(FACT_TABLE, raw_counts=counts)
    return fact


def get_raw_counts(warehouse: Warehouse, *, recount: bool = False) -> dict[str, int]:
    """Return staging's `duplicate_counts`, as saved when the fact table was built.

    They are recomputed from the current staging table if missing or if `recount` is set.
    """
    saved_counts = (
        None if recount else warehouse.properties(FACT_TABLE).get("raw_counts")
    )
    return (
        saved_counts
        or profiling.duplicate_counts(warehouse.read(STAGING_TABLE)).first().asDict()
    )


def compute_metrics(warehouse: Warehouse, *, recount: bool = False) -> DataFrame:
    """Combine `get_raw_counts` and `fact_measures` in one row, so all reports share one scan."""
    counts = get_raw_counts(warehouse, recount=recount)
    metrics = quality.fact_measures(warehouse.read(FACT_TABLE)).toArrow()
    for name, count in counts.items():
        metrics = metrics.append_column(name, [[count]])
    return warehouse.spark.createDataFrame(metrics)


def check_fact(
    warehouse: Warehouse, metrics: DataFrame, expected: ExpectedCounts = NO_EXPECTATIONS
) -> DataFrame:
    """Write the fact table summary, and raise if a count differs from its expected value.

    The fact table stays in place either way, so that the mismatch can be investigated.
    """
    summary = warehouse.replace(
        SUMMARY_TABLE, metrics.select(*marts.summary_measures())
    )
    quality.assert_metrics(summary, expected)
    return summary


def build_quality_report(
    warehouse: Warehouse, staging: DataFrame, metrics: DataFrame
) -> dict[str, DataFrame]:
    """Report on the fact table's data quality, and list staging rows rejected by type conversion."""
    return {
        "volume": metrics.select(*quality.VOLUME_FUNNEL),
        "nulls": metrics.select(*quality.NULL_COUNTERS),
        "ranges": metrics.select(*quality.RANGE_COUNTERS.values()),
        "values": quality.count_value_combinations(warehouse.read(FACT_TABLE)),
        "rejected": quality.find_conversion_rejects(staging),
    }


def materialize_grain_totals(
    fact: DataFrame, selected_marts: Sequence[Mart] = MARTS
) -> GrainTotals:
    """Aggregate the fact table once per mart grain, and materialize the totals for reuse."""

    def materialize_totals(grain: tuple[str, ...]) -> DataFrame:
        measures = {
            name
            for mart in selected_marts
            if mart.grain == grain
            for name in mart.measures
        }
        return materialize(marts.aggregate_sales(fact, grain, sorted(measures)))

    grains = sorted({mart.grain for mart in selected_marts})
    jobs = (partial(materialize_totals, grain) for grain in grains)
    return dict(zip(grains, run_concurrently(fact.sparkSession, jobs)))


def store_mart(
    warehouse: Warehouse,
    mart: Mart,
    fact: DataFrame,
    totals: GrainTotals | None = None,
    **notes: object,
) -> DataFrame:
    """Create or overwrite one mart, saving any `notes` as its table properties."""
    df = mart.build(fact, totals)
    return warehouse.replace(
        mart.name, df, description=mart.description, properties=notes
    )


def store_marts(
    warehouse: Warehouse, selected_marts: Sequence[Mart] = MARTS
) -> dict[str, DataFrame]:
    """Create or overwrite the marts, scanning the same fact table snapshot once per grain."""
    fact = warehouse.read(FACT_TABLE)
    marts_per_grain = Counter(mart.grain for mart in selected_marts)
    shared_totals = materialize_grain_totals(
        fact, [mart for mart in selected_marts if marts_per_grain[mart.grain] > 1]
    )
    jobs = (
        partial(store_mart, warehouse, mart, fact, shared_totals)
        for mart in selected_marts
    )
    return dict(
        zip(
            (mart.name for mart in selected_marts),
            run_concurrently(warehouse.spark, jobs),
        )
    )


def replace_marts_sequentially(
    warehouse: Warehouse, fact: DataFrame, totals: GrainTotals | None = None
) -> None:
    """Overwrite the marts in order, so that a failure leaves that mart and later ones unchanged.

    With `totals` from `materialize_grain_totals`, a retry repeats only the writes.
    """
    for mart in MARTS:
        store_mart(warehouse, mart, fact, totals)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five marts, keyed by table name."""
    return {mart.name: warehouse.read(mart.name) for mart in MARTS}


def answers(warehouse: Warehouse, metrics: DataFrame) -> dict[str, DataFrame]:
    """Build the six business reports from the fact metrics and the stored marts."""
    mart_dfs = read_marts(warehouse)
    return {
        "volume": reports.select_volume_counts(metrics),
        "monthly_revenue": reports.monthly_revenue(mart_dfs[marts.MONTHLY_SALES.name]),
        "category_ranking": reports.category_ranking(
            mart_dfs[marts.CATEGORY_SALES.name]
        ),
        "top_products": reports.top_products(mart_dfs[marts.PRODUCT_SALES.name]),
        "region_channel": reports.region_channel_revenue(
            mart_dfs[marts.REGION_CHANNEL_SALES.name]
        ),
        "return_rates": reports.return_rates(mart_dfs[marts.CATEGORY_RETURNS.name]),
    }


def build_validation_report(
    warehouse: Warehouse, metrics: DataFrame, expected: ExpectedCounts = NO_EXPECTATIONS
) -> dict[str, DataFrame]:
    """Reconcile staging, the fact table and the marts. Failed checks are reported, not raised."""
    fact = warehouse.read(FACT_TABLE)
    mart_dfs = read_marts(warehouse)
    returns = mart_dfs[marts.CATEGORY_RETURNS.name]
    revenue = {name: F.col(f"total_{name}") for name in reconciliation.REVENUE_COLUMNS}
    return {
        "checklist": quality.evaluate_checklist(metrics, expected),
        "totals": reconciliation.reconcile_totals(
            metrics.select(*alias_columns(revenue)), mart_dfs
        ),
        "structure": reconciliation.summarize_marts(mart_dfs),
        "return_rates": reconciliation.reconcile_return_rates(fact, returns),
    }


def assert_reconciled(warehouse: Warehouse) -> None:
    """Raise CheckFailed unless every mart's revenue matches the fact table."""
    totals = reconciliation.reconcile_totals(
        warehouse.read(FACT_TABLE), read_marts(warehouse)
    )
    mismatch = totals.filter(~F.equal_null("fact_value", "aggregate_value")).first()
    if mismatch:
        raise CheckFailed(
            f"{mismatch.validation_name} is {mismatch.aggregate_value}, but the fact holds {mismatch.fact_value}"
        )
