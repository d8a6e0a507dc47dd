"""Lenient parsers for exported text. Unparseable values become null instead of raising an error.

Spark's built-in casts are too permissive for a sales export ('2024' as a date, 'yes' as a boolean),
so each parser enforces its documented format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.text import WHITE_SPACE_PATTERN, normalize_case
from vendaval.schema import PARSED_NUMBER_TYPE

DATE_FORMAT = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
INTEGER_FORMAT = "[+-]?[0-9]++"
MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_FORMAT = f"{MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?"
# Zeros and underflows that a decimal cast rejects ('0e99') or takes minutes to scale
# ('1e-99999999').
ZERO_OR_UNDERFLOW_FORMAT = (
    f"(?=[^1-9]*[eE]|.*[eE]-0*[1-9][0-9]{{4}}){MANTISSA}[eE][+-]?[0-9]++"
)


def parse_date(text: Column) -> Column:
    """Parse a date in year-month-day format, such as '2024-03-05' or '2024-3-5'."""
    return _extract_if_matches(text, DATE_FORMAT).try_cast("date")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return _extract_if_matches(text, INTEGER_FORMAT).try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false', ignoring case."""
    boolean_map = F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))
    return F.try_element_at(boolean_map, normalize_case(text, "lower"))


def parse_money(text: Column) -> Column:
    """Parse an amount such as '89.90', '89,90' or 'R$ 1.234,56'.

    Currency symbols and letters are ignored. If a comma is present, it is the decimal separator and
    dots are thousands separators, so '1,234.56' parses as 1.23456. Use
    `audits.find_misparsed_numbers` to detect such values.
    """
    cleaned = F.regexp_replace(text, "[^0-9,.-]", "")
    normalized = F.when(text.contains(","), F.translate(cleaned, ",.", ".")).otherwise(
        cleaned
    )
    return F.nullif(normalized, F.lit("")).try_cast(PARSED_NUMBER_TYPE)


def parse_percent(text: Column) -> Column:
    """Parse a discount such as '0.10', '0,10', '10%' or '5 %' as a fraction.

    Commas are ignored when a percent sign is present, so '5,5%' parses as 0.55. Use
    `audits.find_misparsed_numbers` to detect such values. The range is not validated here.
    """
    percentage = F.regexp_replace(text, "[^0-9.-]", "").try_cast(PARSED_NUMBER_TYPE)
    fraction = F.replace(text, F.lit(","), F.lit("."))
    return (
        F.when(text.contains("%"), percentage / 100)
        .when(fraction.rlike(_padded_pattern(ZERO_OR_UNDERFLOW_FORMAT)), 0)
        .otherwise(
            F.regexp_extract(fraction, _padded_pattern(NUMBER_FORMAT), 1).try_cast(
                PARSED_NUMBER_TYPE
            )
        )
        .cast(PARSED_NUMBER_TYPE)
    )


def _padded_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE_PATTERN}*+({pattern}){WHITE_SPACE_PATTERN}*+\z"


def _extract_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches `pattern`, otherwise null."""
    return F.nullif(F.regexp_extract(text, _padded_pattern(pattern), 1), F.lit(""))
