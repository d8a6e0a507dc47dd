"""Readers for input tables, each stored as `<data_dir>/<name>.parquet` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vendaval.schema import SALES_COLUMNS
from vendaval.sources.files import SharedPath, escape_glob_path

UNLIMITED_FILE_AGE = "365000d"

MESSAGE_SCHEMAS = {
    "sales_feed": "message_id bigint, received_at timestamp, source_system string, "
    + ", ".join(f"{name} string" for name in SALES_COLUMNS),
    "status_updates": "update_id bigint, received_at timestamp, changed_at timestamp, "
    "order_id string, payment_status string, returned string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(_input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a message table as a stream of existing and newly arriving files."""
    path = _input_path(data_dir, name)
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        MESSAGE_SCHEMAS[name]
    )
    return reader.parquet(
        escape_glob_path(path) if SharedPath(spark, path).is_file() else path
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every new file regardless of its modification time.

    By default, Spark silently skips files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
