"""Queries that load and audit delivered CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import deliveries
from vendaval.plans import ingest, refresh
from vendaval.queries.common import create_landing_folder, create_scratch_warehouse
from vendaval.sources.inputs import read_input


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into staging as strings, quarantining malformed lines."""
    return ingest.load_staging(
        create_scratch_warehouse(spark), create_landing_folder(spark, data_dir)
    )


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every warehouse layer from the delivered CSV files and return a run summary."""
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    return refresh.full_refresh(warehouse, create_landing_folder(spark, data_dir))


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery's header, malformed lines and declared row count."""
    export_files = read_input(spark, data_dir, "export_files")
    return deliveries.audit_files(export_files, _read_export_lines(spark, data_dir))


def load_exports_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports by header name, allowing for reordered or extra columns."""
    return ingest.load_by_header(
        create_scratch_warehouse(spark), _read_export_lines(spark, data_dir)
    )


def replace_resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial deliveries and then their resends, keeping one version of each file."""
    warehouse = create_scratch_warehouse(spark)
    lines = _read_export_lines(spark, data_dir)
    export_files = read_input(spark, data_dir, "export_files")
    ingest.load_deliveries(
        warehouse, deliveries.get_first_deliveries(export_files), lines
    )
    return ingest.load_deliveries(warehouse, export_files, lines)


def diff_resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and removed records to distinguish corrected resends from identical ones."""
    export_files = read_input(spark, data_dir, "export_files")
    return deliveries.count_resend_changes(
        export_files, _read_export_lines(spark, data_dir)
    )


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.lines_from_archive(read_input(spark, data_dir, "export_lines"))
