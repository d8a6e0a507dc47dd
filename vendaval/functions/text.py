"""Text normalization that handles all Unicode whitespace, not only the ASCII space."""

from collections.abc import Sequence
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing whitespace and convert blank strings to null.

    Trimming a custom character set is the most expensive cleaning step, so it is skipped in the
    common case where a value starts and ends with a visible ASCII character.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    trimmed = F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.nullif(trimmed, F.lit(""))


def normalize_case(text: Column, case: Literal["upper", "lower"]) -> Column:
    """Normalize the text and convert it to upper or lower case."""
    return {"upper": F.upper, "lower": F.lower}[case](normalize_text(text))


def format_signature(text: Column) -> Column:
    """Reduce a value to its format pattern: 'R$ 1.234,56' becomes 'a$ 9.9,9'."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), r"\p{L}+", "a")


def fold_spelling(text: Column) -> Column:
    """Strip accents, convert to lower case and collapse whitespace.

    Spark has no Unicode decomposition, so Arrow does that step in a Python worker. Apply this to
    the distinct values of a column rather than to all its rows.
    """

    # Nest the UDF so it is pickled by value and executors do not need this package installed.
    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    unaccented = F.regexp_replace(decompose(text), r"\p{Mn}", "")
    return F.regexp_replace(F.lower(unaccented), f"{WHITE_SPACE_PATTERN}+", " ")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of `columns`. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
