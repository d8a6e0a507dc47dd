"""Read and restore CSV exports in the landing folder."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vendaval.frames import union_all
from vendaval.session import shuffle_partitions
from vendaval.sources.inputs import create_file_stream_reader

LINES_PER_FILE = 100_000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 files under `folder` as `line_text` rows with `source_file` and `file_id`."""
    return _scan_lines(spark.read, folder)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_lines`. Files are never split across micro-batches."""
    return _scan_lines(create_file_stream_reader(spark, files_per_batch), folder)


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. `lines` must come directly from the file scan.

    The text reader has no line numbers, and a window over each file would shuffle every line.
    Instead, a UDF iterates over each task's rows in order and flags the start of each file's first
    split. Only a hash of the file path is sent to Python, not the line text.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_hash = pa.nulls(1, pa.int64())
        for hashes in batches:
            padded_hashes = pa.concat_arrays([prev_hash, hashes])
            yield pc.coalesce(
                pc.not_equal(hashes, padded_hashes[:-1]), hashes.is_valid()
            )
            prev_hash = padded_hashes[-1:]

    first_split_hash = F.when(F.col("in_first_split"), F.xxhash64("source_file"))
    flagged_df = lines.withColumn(
        "is_header", is_first_line.asNondeterministic()(first_split_hash)
    )
    return flagged_df.filter(~F.col("is_header")).drop("is_header", "in_first_split")


def restore_deliveries(
    export_lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write archived deliveries to a new `folder` as CSV files so they can be reloaded.

    Each delivery is written to `delivery=<file_id>_0/`. Deliveries longer than `lines_per_file`
    are split into further parts (`_1`, `_2` and so on), each with its own copy of the header.
    """
    is_header = F.col("line_no") == 1
    part_index = F.when(is_header, 0).otherwise(
        F.floor((F.col("line_no") - 2) / lines_per_file)
    )
    lines = export_lines.withColumn("part", part_index)
    headers = (
        lines.select("file_id", "part")
        .distinct()
        .join(lines.filter(is_header).select("file_id", "line_text"), "file_id", "left")
    )
    (
        union_all([headers.fillna({"line_text": ""}), lines.filter(~is_header)])
        .withColumn("delivery", F.concat_ws("_", "file_id", "part"))
        .repartition(shuffle_partitions(lines.sparkSession), "delivery")
        .sortWithinPartitions("delivery", F.asc_nulls_first("line_no"))
        .select("delivery", "line_text")
        .write.partitionBy("delivery")
        .text(folder, lineSep="\r\n")
    )


def _extract_restored_file_id(source_file: Column) -> Column:
    """Extract the file_id from a path written by `restore_deliveries`; null for any other path."""
    folder_and_name = F.substring_index(source_file, "/", -2)
    return F.regexp_extract(folder_and_name, "^delivery=(-?[0-9]+)_", 1).try_cast(
        "bigint"
    )


def _scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    # Split on LF only. Strip one trailing CR and preserve any others in the line.
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        _extract_restored_file_id(F.col("_metadata.file_path")).alias("file_id"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        stripped_line.alias("line_text"),
    )
