"""Optional corrections for raw text that standard parsing mishandles. None applies by default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.frames import evaluate_once, group_duplicates, union_all
from vendaval.functions.dates import order_month
from vendaval.functions.money import money_or_zero
from vendaval.functions.text import normalize_text
from vendaval.operators import cleaning
from vendaval.schema import MONEY_TYPE, SALES_COLUMNS

# (pattern, replacement) pairs for unambiguous errors that invalidate a row; applied after trimming.
REPAIRS = {
    "order_date": (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    "quantity": (r"\A([0-9]+)[.,]00?\z", "$1"),
    "payment_status": (r"(?i)\Acanceled\z", "cancelled"),
}


def build_repair_expressions() -> dict[str, Column]:
    """Return the expressions that apply REPAIRS, keyed by raw column name."""
    return {
        name: F.regexp_replace(normalize_text(F.col(name)), pattern, replacement)
        for name, (pattern, replacement) in REPAIRS.items()
    }


def detect_misparsed_formats(price: Column, discount: Column) -> dict[str, Column]:
    """Flag number formats that the standard parsers accept but probably misparse.

    The formats are a decimal comma in a percentage ('5,5%'), a comma as thousands separator
    ('1,234.56') and a dot as thousands separator without cents ('R$ 1.234').
    """
    return {
        "comma_percent": discount.contains(",") & discount.contains("%"),
        "comma_thousands": price.rlike(r"\A[^,]*+,[^.]*+\."),
        "dot_thousands": normalize_text(price).rlike(r"\AR\$[^,]*\.[0-9]{3}\z"),
    }


def correct_number_formats(price: Column, discount: Column) -> dict[str, Column]:
    """Normalize price and discount separators so that the standard parsers read them correctly."""
    formats = detect_misparsed_formats(price, discount)
    thousands_sep = F.when(formats["comma_thousands"], ",").when(
        formats["dot_thousands"], "."
    )
    return {
        "unit_price": F.replace(price, thousands_sep.otherwise(""), F.lit("")),
        "discount_pct": F.translate(discount, ",", "."),
    }


def build_corrected_fact(raw: DataFrame) -> DataFrame:
    """Build fact rows like `build_fact`, correcting its three known sources of error.

    Repairable rows are kept, misparsed numbers are corrected, and deduplication runs after
    parsing, so records that differ only in format count once.
    """
    corrections = build_repair_expressions() | correct_number_formats(
        F.col("unit_price"), F.col("discount_pct")
    )
    typed = cleaning.type_rows(evaluate_once(raw.select(*SALES_COLUMNS), corrections))
    return cleaning.to_fact_rows(group_duplicates(typed))


def compute_cleaning_impact(raw: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue between the standard and corrected fact tables."""
    facts = {
        "reported": cleaning.build_fact(raw),
        "corrected": build_corrected_fact(raw),
    }
    revenues = union_all(
        fact.select(order_month(), F.col("net_revenue").alias(name))
        for name, fact in facts.items()
    )
    monthly_totals = revenues.groupBy("order_month").agg(
        *(F.count(name).alias(f"{name}_rows") for name in facts),
        *(money_or_zero(F.sum(name)).alias(f"{name}_net_revenue") for name in facts),
    )
    difference = F.col("corrected_net_revenue") - F.col("reported_net_revenue")
    return monthly_totals.withColumn("difference", difference.cast(MONEY_TYPE))
