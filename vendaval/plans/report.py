"""Final report: six business answers and four validation results, each in its own sort order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import running_sums
from vendaval.frames import alias_columns, union_all
from vendaval.operators.quality import NO_EXPECTATIONS, ExpectedCounts
from vendaval.operators.reports import group_labels
from vendaval.plans import layers
from vendaval.plans.concurrent import save_results
from vendaval.schema import MONEY_TYPE, PRODUCT_KEY
from vendaval.sources.layout import ORDER_COLUMN
from vendaval.sources.warehouse import Warehouse

TABLE_PREFIX = "report"

# Maps each section to its (key columns, primary metric column), in report order.
SECTIONS = {
    "question_9": ((), "valid_clean_rows"),
    "question_10": (("order_month",), "net_revenue"),
    "question_11": (("product_category",), "net_revenue"),
    "question_12": (PRODUCT_KEY, "net_revenue"),
    "question_13": (("region", "channel"), "net_revenue"),
    "question_14": (("product_category",), "return_rate_pct"),
    "checklist": (("validation_name",), "actual_value"),
    "totals": (("validation_name",), "aggregate_value"),
    "structure": (("table_name",), "row_count"),
    "return_rates": (("product_category",), "aggregate_return_rate_pct"),
}


def save_report(
    warehouse: Warehouse, expected: ExpectedCounts = NO_EXPECTATIONS
) -> None:
    """Overwrite the `report_<section>` tables. Failed checks are reported without raising."""
    metrics = layers.compute_metrics(warehouse)
    answers = layers.answers(warehouse, metrics)
    checks = layers.build_validation_report(warehouse, metrics, expected)
    sections = dict(zip(SECTIONS, [*answers.values(), *checks.values()], strict=True))
    save_results(warehouse, TABLE_PREFIX, sections)


def read_report_outline(warehouse: Warehouse) -> DataFrame:
    """Return each report row with its `position` in its section, reading only the report tables."""

    def read_section(section: str) -> DataFrame:
        section_df, (grain, value_column) = (
            warehouse.read_base(f"{TABLE_PREFIX}_{section}"),
            SECTIONS[section],
        )
        columns = {"section": section, "value": F.col(value_column).cast(MONEY_TYPE)}
        status_columns = {"validation_status"}.intersection(section_df.columns)
        return section_df.select(
            ORDER_COLUMN, *group_labels(grain), *alias_columns(columns), *status_columns
        )

    report_df = union_all(map(read_section, SECTIONS))
    numbered_df = running_sums(
        report_df, ["section"], [ORDER_COLUMN], {"position": F.lit(1)}
    )
    return numbered_df.select(
        "section", "position", "label", "sublabel", "value", "validation_status"
    )
