"""Test column expressions against fixed examples and Python references on generated input."""

import re
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

import pyarrow as pa
import regex
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import AMOUNT_TYPE, TIMESTAMP_TYPE, at
from vendaval.functions import csv, dates, money, parsing, text

# Each example is a whole column of values, since one Spark job per value would take hours.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def column_of(element_strategy):
    return st.lists(element_strategy, min_size=200, max_size=200)


def apply_column_function(spark, function, inputs, *types):
    """Return the function's result for each input. Use tuples for multi-argument functions."""
    columns = zip(*inputs) if len(types) > 1 else [list(inputs)]
    arrays = [
        pa.array(column, dtype)
        for column, dtype in zip(columns, types or [pa.string()])
    ]
    df = spark.createDataFrame(
        pa.table(arrays, names=[f"c{n}" for n in range(len(arrays))])
    )
    return df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()


def assert_maps(spark, function, examples, *types):
    assert (
        dict(zip(examples, apply_column_function(spark, function, examples, *types)))
        == examples
    )


def to_decimals(examples):
    return {raw: number and Decimal(number) for raw, number in examples.items()}


def round_half_up(number: Fraction, places: int) -> Fraction:
    magnitude = Fraction(floor(abs(number) * 10**places + Fraction(1, 2)), 10**places)
    return -magnitude if number < 0 else magnitude


def reference_parse_number(raw: str) -> Fraction | None:
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw, re.ASCII):
        return None
    mantissa, _, exponent = raw.lower().partition("e")
    scale = Fraction(10) ** max(-99, min(99, int(exponent or 0)))
    number = round_half_up(Fraction(Decimal(mantissa)) * scale, 9)
    return number if abs(number) < 10**29 else None


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0x3100)))
    assert text.WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", characters))


def test_normalize_text_trims_only_surrounding_whitespace(spark):
    examples = {
        " Sul ": "Sul",
        "a  b": "a  b",
        "  ": None,
        "": None,
        None: None,
        "à": "à",
    }
    examples |= {"~x": "~x", "​x": "​x", "x\x1f": "x\x1f"}
    examples |= {
        padded: "x"
        for space in text.WHITE_SPACE
        for padded in (f"{space}x", f"x{space}")
    }
    assert_maps(spark, text.normalize_text, examples)


def test_normalize_case(spark):
    assert_maps(
        spark, lambda c: text.normalize_case(c, "upper"), {" sp": "SP", "": None}
    )
    assert_maps(
        spark, lambda c: text.normalize_case(c, "lower"), {"Paid": "paid", "NÃO": "não"}
    )


def test_fold_spelling_normalizes_case_accents_and_spaces(spark):
    examples = {
        "Loja  FÍSICA": "loja fisica",
        "Física": "fisica",
        "ø½": "ø½",
        None: None,
    }
    assert_maps(spark, text.fold_spelling, examples)


def test_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ('a","c1":"', None),
    ]
    hashes = apply_column_function(
        spark, lambda *_: text.fingerprint(["c0", "c1"]), rows * 2, *[pa.string()] * 2
    )
    assert len(set(hashes)) == len(rows)


def test_parse_date(spark):
    examples = dict.fromkeys([" 2024-03-05", "2024-3-5 "], date(2024, 3, 5))
    examples |= {"0001-01-01": date.min, "2024-02-29": date(2024, 2, 29)}
    examples |= dict.fromkeys(
        ["2023-02-29", "05/03/2024", "2024-03", "2024", "0000-01-01", None]
    )
    examples |= dict.fromkeys(
        ["2024-03-05 10:00:00", "2024-03-05T", "12024-03-05", "２０２４-03-05"]
    )
    assert_maps(spark, parsing.parse_date, examples)


def test_parse_integer(spark):
    examples = {
        " 3 ": 3,
        "+3": 3,
        "0" * 30 + "3": 3,
        "0": 0,
        "-1": -1,
        str(-(2**63)): -(2**63),
    }
    examples |= dict.fromkeys(
        ["dois", "", "2.0", "1e2", "0x1A", "1 2", "٣", str(2**63), None]
    )
    assert_maps(spark, parsing.parse_integer, examples)


def test_parse_boolean(spark):
    examples = {" true": True, "False": False} | dict.fromkeys(
        ["yes", "1", "t", "", None]
    )
    assert_maps(spark, parsing.parse_boolean, examples)


def test_parse_money(spark):
    examples = {
        "89.90": "89.9",
        "R$ 89,90": "89.9",
        "R$ 1.234,56": "1234.56",
        "-10.00": "-10",
    }
    examples |= {".5": "0.5", "5.": "5", "-0.0000000005": "-1e-9", "9" * 29: "9" * 29}
    examples |= dict.fromkeys(
        ["N/A", "1,234,567", "1.2.3", "-", "9" * 29 + ".9999999995", None]
    )
    assert_maps(spark, parsing.parse_money, to_decimals(examples))


def test_parse_money_ignores_letters_and_treats_comma_as_decimal_separator(spark):
    examples = {"1,234.56": "1.23456", "R$ 1.234": "1.234", "1e3": "13", "(5.00)": "5"}
    assert_maps(spark, parsing.parse_money, to_decimals(examples))


def test_parse_percent(spark):
    examples = dict.fromkeys(["0.10", "0,10", "10%"], "0.1")
    examples |= dict.fromkeys(["5 %", "5e-2"], "0.05")
    examples |= {
        "150%": "1.5",
        "-5%": "-0.05",
        "5,5%": "0.55",
        "10": "10",
        "0.0000000495%": "1e-9",
    }
    examples |= dict.fromkeys(["%", "", "5d", "NaN", None])
    assert_maps(spark, parsing.parse_percent, to_decimals(examples))


def test_parse_percent_handles_extreme_exponents(spark):
    examples = dict.fromkeys(
        ["1e-999999999", "1e-9999", "0e99", "0.0E999999999999"], "0"
    )
    examples |= {"1e28": "1e28", "1e-00001": "0.1"}
    examples |= dict.fromkeys(["1e29", "1e2147483647", "1e999999999999"])
    assert_maps(spark, parsing.parse_percent, to_decimals(examples))


@few_large_examples
@given(column_of(st.text("0012459..,,-+e%R$  ", max_size=7)))
def test_numeric_parsers_match_exact_reference(spark, raw_values):
    def parse_amount(raw):
        cleaned = re.sub("[^0-9,.-]", "", raw)
        return reference_parse_number(
            cleaned.replace(".", "").replace(",", ".") if "," in cleaned else cleaned
        )

    def parse_discount(raw):
        if "%" not in raw:
            return reference_parse_number(raw.strip().replace(",", "."))
        percent = reference_parse_number(re.sub("[^0-9.-]", "", raw))
        return percent and round_half_up(percent / 100, 9)

    assert_maps(
        spark, parsing.parse_money, {raw: parse_amount(raw) for raw in raw_values}
    )
    assert_maps(
        spark, parsing.parse_percent, {raw: parse_discount(raw) for raw in raw_values}
    )


def test_revenue_is_rounded_to_nine_decimals_and_then_to_cents(spark):
    examples = {
        (2, "89.90", "0.1"): "161.82",
        (3, "10", "1"): "0",
        (1, "0.25", "0.5"): "0.13",
        (1, "0.0049996", "0"): "0",
        (1, "0.009999999", "0.5"): "0.01",
        (10**10 - 1, "99999999.999999999", "0"): "999999999899999990",
    }
    typed_examples = {
        (q, Decimal(p), Decimal(d)): net
        for (q, p, d), net in to_decimals(examples).items()
    }
    assert_maps(
        spark, money.net_revenue, typed_examples, pa.int64(), AMOUNT_TYPE, AMOUNT_TYPE
    )


@few_large_examples
@given(
    column_of(
        st.tuples(st.integers(1, 10**6), st.integers(0, 10**20), st.integers(0, 10**9))
    )
)
def test_revenue_matches_exact_reference(spark, line_items):
    examples = {}
    for quantity, *unscaled_values in line_items:
        price, discount = (Decimal(n).scaleb(-9) for n in unscaled_values)
        exact_revenue = quantity * Fraction(price) * (1 - Fraction(discount))
        examples[quantity, price, discount] = round_half_up(
            round_half_up(exact_revenue, 9), 2
        )
    assert_maps(
        spark, money.net_revenue, examples, pa.int64(), AMOUNT_TYPE, AMOUNT_TYPE
    )


def test_average_ticket_is_rounded_once(spark):
    examples = {("0.05", 2): "0.03", ("100", 3): "33.33", ("1", 0): None}
    examples["4999999999.99", 10**12] = "0"
    typed_examples = {
        (Decimal(total), n): average
        for (total, n), average in to_decimals(examples).items()
    }
    assert_maps(
        spark, money.average_ticket, typed_examples, pa.decimal128(30, 2), pa.int64()
    )


def test_rate_pct_uses_floating_point_rounding(spark):
    examples = {(1, 3): 33.33, (1, 32): 3.13, (201, 20000): 1.0, (0, 0): None}
    assert_maps(spark, money.rate_pct, examples, pa.int64(), pa.int64())


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = map(
        at,
        ["2025-02-01 00:00", "2025-01-31 23:59:59.999999", "1969-12-31 23:59:59.999"],
    )
    assert_maps(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, TIMESTAMP_TYPE
    )


def test_elapsed_time_ignores_dst_transitions(spark):
    def is_within_three_days(*_):
        return dates.is_elapsed_between("c0", "c1", timedelta(0), timedelta(hours=72))

    start = at("2025-03-08 12:00")
    examples = {
        (start, at("2025-03-11 12:00")): True,
        (start, at("2025-03-11 12:01")): False,
    }
    assert_maps(spark, is_within_three_days, examples, TIMESTAMP_TYPE, TIMESTAMP_TYPE)


def reference_split_csv(line: str) -> list[str | None] | None:
    fields, field, state = [], "", "start"
    for char in line + ",":
        if char == "," and state != "quoted":
            fields = [*fields, field or None]
            field = ""
            state = "start"
        elif char == '"' and state != "bare":
            field += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            field = field + char
            state = "bare" if state == "start" else state
    return fields if state == "start" else None


@few_large_examples
@given(column_of(st.text('"",,aé \\\r', max_size=10)))
def test_csv_splitting_matches_reference_parser(spark, lines):
    assert_maps(
        spark, csv.split_fields, {line: reference_split_csv(line) for line in lines}
    )


def test_very_long_csv_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + 'a""' * 50_000 + '",b', '"a",' * 50_000, '"' + "a," * 50_000]
    assert apply_column_function(spark, csv.split_fields, lines) == [
        reference_split_csv(line) for line in lines
    ]
