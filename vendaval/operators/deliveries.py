"""Parse the lines of delivered CSV files into raw sales records.

Line tables have `line_text` and any columns that identify the file; those pass through to the
records and to the rejected lines. Functions that read headers also need `file_id` and `is_header`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.skew import lookup_join
from vendaval.frames import evaluate_once, alias_columns
from vendaval.functions.aggregates import sum_or_zero
from vendaval.functions.csv import is_empty_line, split_fields, strip_byte_order_mark
from vendaval.functions.text import fingerprint, normalize_case
from vendaval.schema import SALES_COLUMNS
from vendaval.sources.scratch import materialize

WORKING_COLUMNS = ("is_header", "line_no", "line_text", "fields", "problem")


def lines_from_archive(export_lines: DataFrame) -> DataFrame:
    """Build a line table from the archive of delivered lines, where `line_no` is 1-based."""
    return export_lines.withColumn("is_header", F.col("line_no") == 1)


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Split every line into sixteen `fields`, recording any parse error in `problem`."""
    return _with_problem(_split_lines(lines), _line_problem(F.lit(len(SALES_COLUMNS))))


def detect_file_layouts(lines: DataFrame) -> DataFrame:
    """Extract each file's `header` names and the `positions` of the sales columns.

    `layout` is 'standard', 'rearranged' (reordered or extended), or 'refused' when the header does
    not contain every sales column exactly once.
    """
    header = F.col("header")
    expected = F.lit(list(SALES_COLUMNS))
    names = F.transform(_header_fields(), lambda name: normalize_case(name, "lower"))
    known_columns = F.filter(header, lambda name: name.isin(*SALES_COLUMNS))
    valid = F.array_sort(known_columns) == F.lit(sorted(SALES_COLUMNS))
    positions = F.transform(
        expected, lambda name: F.array_position(header, name).cast("int")
    )
    layout = (
        F.when(header == expected, "standard")
        .when(valid, "rearranged")
        .otherwise("refused")
    )
    return evaluate_once(lines.filter("is_header"), {"header": names}).select(
        "file_id",
        header,
        layout.alias("layout"),
        F.when(valid, positions).alias("positions"),
    )


def parse_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse like `parse_by_position`, using each file's layout to put fields in standard order."""
    lookup = layouts.select("file_id", "positions", F.size("header").alias("width"))
    parsed = _split_lines(
        lookup_join(lines.filter(_is_data_line()), lookup, ["file_id"], "left")
    )
    error = F.when(F.isnull("positions"), "refused_file").otherwise(
        _line_problem(F.col("width"))
    )
    reordered = F.transform(
        "positions", lambda position: F.try_element_at("fields", position)
    )
    return (
        _with_problem(parsed, error)
        .withColumn("fields", reordered)
        .drop("positions", "width")
    )


def select_records(parsed: DataFrame) -> DataFrame:
    """Return the well-formed lines as sixteen string columns, without trimming or casting."""
    return (
        parsed.filter(F.isnull("problem"))
        .select("*", *_sales_columns())
        .drop(*WORKING_COLUMNS)
    )


def select_parse_results(parsed: DataFrame) -> DataFrame:
    """Return records and malformed lines together, each with nulls in the other's columns."""
    has_content = ~F.col("problem").eqNullSafe("empty")
    lines = parsed.filter(has_content).withColumn(
        "fields", F.when(F.isnull("problem"), F.col("fields"))
    )
    return lines.select("*", *_sales_columns()).drop("is_header", "fields")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-empty lines that failed to parse, with their original text and `problem`."""
    return parsed.filter(F.col("problem") != "empty").drop("is_header", "fields")


def audit_files(export_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each delivery an audit `verdict` from its log entry, header and line counts."""
    text = F.col("line_text")
    is_header = F.col("is_header")
    is_data = _is_data_line()
    text_without_bom = F.when(is_header, strip_byte_order_mark(text)).otherwise(text)
    well_formed = _line_problem(F.lit(len(SALES_COLUMNS))).isNull()
    is_standard = F.col("fields") == F.lit(list(SALES_COLUMNS))
    file_stats = (
        _split_lines(lines.withColumn("line_text", text_without_bom))
        .groupBy("file_id")
        .agg(
            F.count_if(is_data & well_formed).alias("loaded_rows"),
            F.count_if(is_data & ~well_formed).alias("malformed_lines"),
            (F.count_if(is_header & is_standard) > 0).alias("header_ok"),
        )
    )
    verdict = (
        F.when(F.isnull("file_name"), "unlogged")
        .when(F.isnull("loaded_rows"), "missing")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("malformed_lines") > 0, "malformed")
        .when(F.col("declared_rows") != F.col("loaded_rows"), "count_mismatch")
        .otherwise("ok")
    )
    return (
        export_files.select("file_id", "file_name", "declared_rows")
        .join(file_stats, "file_id", "full")
        .withColumn("verdict", verdict)
        .fillna({"loaded_rows": 0, "malformed_lines": 0, "header_ok": False})
    )


def get_latest_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the file_id of the latest delivery with at least one record for each file name."""
    latest = F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")
    return ledger.filter(F.col("loaded_rows") > 0).groupBy("file_name").agg(latest)


def get_first_deliveries(export_files: DataFrame) -> DataFrame:
    """Return the earliest log entry for each file name, excluding resends."""
    earliest = F.min_by(F.struct("*"), F.struct("received_at", "file_id")).alias(
        "entry"
    )
    return export_files.groupBy("file_name").agg(earliest).select("entry.*")


def count_resend_changes(export_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added records for each resent file.

    The current version is compared with the first; deliveries without records are ignored.
    """
    record_counts = materialize(
        select_records(parse_by_position(lines.filter(_is_data_line())))
        .groupBy("file_id", fingerprint(SALES_COLUMNS).alias("record_hash"))
        .count()
    )
    first_id = F.col("first_file_id")
    current_id = F.col("current_file_id")
    arrival_order = F.struct("received_at", "file_id")
    versions = (
        export_files.join(record_counts.select("file_id").distinct(), "file_id")
        .groupBy("file_name")
        .agg(
            F.min_by("file_id", arrival_order).alias("first_file_id"),
            F.max_by("file_id", arrival_order).alias("current_file_id"),
        )
        .filter(first_id != current_id)
    )
    lookup = materialize(
        versions.withColumn("file_id", F.explode(F.array(first_id, current_id)))
    )
    before, after = (
        sum_or_zero(F.when(F.col("file_id") == file_id, F.col("count")))
        for file_id in (first_id, current_id)
    )
    unchanged = F.least(before, after)
    changes = {
        "unchanged_rows": unchanged,
        "removed_rows": before - unchanged,
        "added_rows": after - unchanged,
    }
    return (
        lookup_join(record_counts, lookup, ["file_id"])
        .groupBy(*versions.columns, "record_hash")
        .agg(*alias_columns(changes))
        .groupBy(*versions.columns)
        .agg(*(F.sum(name).alias(name) for name in changes))
    )


def _sales_columns() -> list[Column]:
    return [
        F.col("fields")[index].alias(name) for index, name in enumerate(SALES_COLUMNS)
    ]


def _is_data_line() -> Column:
    return ~F.col("is_header") & ~is_empty_line(F.col("line_text"))


def _header_fields() -> Column:
    return split_fields(strip_byte_order_mark(F.col("line_text")))


def _split_lines(lines: DataFrame) -> DataFrame:
    return evaluate_once(lines, {"fields": split_fields(F.col("line_text"))})


def _line_problem(expected_field_count: Column) -> Column:
    return (
        F.when(is_empty_line(F.col("line_text")), "empty")
        .when(F.isnull("fields"), "broken_quoting")
        .when(F.size("fields") != expected_field_count, "wrong_field_count")
    )


def _with_problem(parsed: DataFrame, error: Column) -> DataFrame:
    """Record each line's error in `problem`, and keep `line_text` only for lines with an error."""
    text = F.when(F.isnotnull("problem"), F.col("line_text"))
    return parsed.withColumn("problem", error).withColumn("line_text", text)
