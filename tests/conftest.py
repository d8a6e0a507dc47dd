import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import create_dataframe, write_inputs
from vendaval.distributed import ordering, skew
from vendaval.operators import baskets
from vendaval.operators.cleaning import build_fact
from vendaval.session import build_session
from vendaval.sources.scratch import materialize
from vendaval.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # On tiny inputs, code compilation and memory allocation dominate the run time.
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def staged(spark):
    """Return a factory that builds a staging DataFrame from raw sales."""
    return lambda *sales: create_dataframe(spark, "stg_sales_raw", sales)


@pytest.fixture
def fact_of(staged):
    """Return a factory that builds a materialized fact table from raw sales."""
    return lambda *sales: materialize(build_fact(staged(*sales)))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 16)
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
