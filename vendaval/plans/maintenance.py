"""Table maintenance: recluster existing tables and migrate a legacy fact table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.frames import union_all
from vendaval.functions.aggregates import sum_or_zero
from vendaval.functions.dates import order_month
from vendaval.functions.money import money_or_zero
from vendaval.operators import cleaning, quarantine
from vendaval.operators.quality import CheckFailed
from vendaval.operators.reconciliation import REVENUE_COLUMNS
from vendaval.plans.layers import FACT_DESCRIPTION
from vendaval.schema import FACT_CLUSTERING, FACT_COLUMNS, FACT_TABLE, SALES_COLUMNS
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

LEGACY_QUARANTINE_TABLE = "quarantine_legacy_rows"


def recluster(
    warehouse: Warehouse,
    name: str,
    cluster_by: Sequence[str],
    description: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Rewrite a table under the same name with an unpartitioned, clustered layout.

    The old version stays current until the new one is verified to have the same row count.
    """
    df = warehouse.read(name).select(*columns)
    check = _make_row_count_check(name, df.count())
    table = warehouse.replace(
        name, df, cluster_by=cluster_by, description=description, check=check
    )
    warehouse.drop_superseded(name)
    return table


def migrate_fact(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Migrate a legacy fact table of typed, unvalidated sales, combining it with staging.

    Duplicates are dropped and invalid rows quarantined. The legacy table stays current until the
    row counts reconcile. Its files are never deleted, so the migration is idempotent.
    Returns the monthly reconciliation counts alongside the published table's row count and revenue.
    """
    source = warehouse.read_foreign(FACT_TABLE).select(*SALES_COLUMNS)
    legacy = materialize(cleaning.dedup_exact(source))
    staged = materialize(cleaning.build_fact(staging))
    legacy_with_raw = legacy.withColumn("raw", F.struct(*SALES_COLUMNS))
    warehouse.replace(
        LEGACY_QUARANTINE_TABLE, quarantine.rejected_records(legacy_with_raw)
    )

    count_exprs = {
        "legacy_rows": F.col("copies"),
        "duplicate_rows": F.col("copies") - 1,
        "rejected_rows": (~cleaning.is_valid()).cast("bigint"),
        "staged_rows": F.isnull("copies").cast("bigint"),
    }
    by_month = union_all([legacy, staged]).groupBy(order_month())
    monthly_counts = materialize(
        by_month.agg(
            *(sum_or_zero(expr).alias(name) for name, expr in count_exprs.items())
        )
    )
    _, duplicate_count, rejected_count, staged_count = monthly_counts.agg(
        *map(sum_or_zero, count_exprs)
    ).first()
    fact = warehouse.replace(
        FACT_TABLE,
        union_all([cleaning.to_fact_rows(legacy), staged]).select(*FACT_COLUMNS),
        cluster_by=FACT_CLUSTERING,
        description=FACT_DESCRIPTION,
        check=_make_row_count_check(
            FACT_TABLE, source.count() - duplicate_count - rejected_count + staged_count
        ),
    )
    if warehouse.namespace:
        fact = warehouse.spark.table(warehouse.qualified_name(FACT_TABLE))
    return (
        union_all([monthly_counts, fact.select(order_month(), *REVENUE_COLUMNS)])
        .groupBy("order_month")
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_exprs),
            F.count("net_revenue").alias("fact_rows"),
            *(money_or_zero(F.sum(name)).alias(name) for name in REVENUE_COLUMNS),
        )
    )


def _make_row_count_check(name: str, expected: int) -> Callable[[DataFrame], None]:
    def check(written: DataFrame) -> None:
        if (actual := written.count()) != expected:
            raise CheckFailed(f"The new {name} has {actual} rows instead of {expected}")

    return check
