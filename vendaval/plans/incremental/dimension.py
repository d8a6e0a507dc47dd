"""Keep the SCD Type 2 customer dimension in sync with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.lookup import filter_by_keys
from vendaval.operators import customers
from vendaval.operators.quality import CheckFailed
from vendaval.plans.incremental.fact_table import (
    CUSTOMER_TABLE,
    get_last_load_id,
    require_complete,
)
from vendaval.schema import FACT_TABLE
from vendaval.sources.layout import sortable_shuffles
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse

DESCRIPTION = "Each customer's name, region and state, with the days on which they held"


def refresh_customers(warehouse: Warehouse) -> DataFrame:
    """Rebuild the versions of customers in new loads, and check that every sale matches one.

    A late-arriving sale can split, shift or merge versions, so all of its customer's versions are
    replaced.
    """
    require_complete(warehouse)
    # Fact upserts contain only status changes, which do not affect the dimension.
    fact = warehouse.read_base(FACT_TABLE)
    latest_load_id = get_last_load_id(warehouse)
    watermark = warehouse.properties(CUSTOMER_TABLE).get("last_load")
    if watermark is None:
        with sortable_shuffles(fact):
            warehouse.replace(
                CUSTOMER_TABLE,
                customers.build_customer_versions(fact),
                description=DESCRIPTION,
                properties={"last_load": latest_load_id},
            )
    elif watermark < latest_load_id:
        new_sales = customers.filter_identified_sales(
            fact.filter(F.col("load_id") > watermark)
        )
        sales = filter_by_keys(
            fact, materialize(new_sales.select("customer_id").distinct()), "customer_id"
        )
        versions = customers.build_customer_versions(sales)
        with sortable_shuffles(fact):
            warehouse.upsert(
                CUSTOMER_TABLE,
                latest_load_id,
                versions,
                ["customer_id"],
                last_load=latest_load_id,
            )
        warehouse.compact(CUSTOMER_TABLE)

    dimension = warehouse.read(CUSTOMER_TABLE)
    if error := customers.find_version_coverage_errors(fact, dimension).first():
        raise CheckFailed(
            f"{error.customer_id} has {error.versions} versions on {error.order_date}"
        )
    return dimension
