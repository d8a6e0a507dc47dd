"""Strict parsing of individual CSV lines.

Spark's CSV parser repairs malformed quoting heuristically, which would load a corrupt line as a
sale with shifted fields. These expressions reject such lines so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field with doubled inner quotes, an unquoted field, or an empty field. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Empty fields become null. Higher-order array functions are interpreted, so lines without quotes
    or empty fields take a fast path that avoids them.
    """
    terminated = F.concat(line, F.lit(","))
    is_unquoted = ~line.contains('"')
    has_empty = terminated.startswith(",") | terminated.contains(",,")
    fields = F.when(is_unquoted, F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({FIELD_PATTERN}),"), 1),
    )
    return F.when(is_unquoted & ~has_empty, F.split(line, ",")).otherwise(
        F.transform(fields, _unquote)
    )


def is_empty_line(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM) from the line."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
