"""Tests for the physical plan properties that matter most on large tables."""

import re

import pytest

from vendaval.queries.catalog import all_queries

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, sample_tables, capsys):
    def get_plan(name, mode="simple"):
        all_queries()[name](spark, str(sample_tables / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_money", 0),
        ("profile_format_problems", 0),
        ("approx_staging_profile", 0),
        ("filter_valid_rows", 1),
        ("dq_checklist", 1),
        ("revenue_bridge", 2),
        ("report_monthly_revenue", 3),
        ("report_top_products", 3),
        ("sales_cube", 4),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_expensive_operators(
    explain, name, shuffles
):
    plan = explain(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|Expand", plan)


def test_scan_prunes_columns_and_pushes_down_filter(explain):
    plan = explain("profile_percent_symbol")
    assert "ReadSchema: struct<order_id:string,discount_pct:string>" in plan
    assert "StringContains(discount_pct,%)" in plan


def test_validation_does_not_reparse_strings(explain):
    typed_plan = explain("type_sales_rows")
    validated_plan = explain("filter_valid_rows")
    assert validated_plan.count("regexp_") == typed_plan.count("regexp_")


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert re.search(
        "WindowGroupLimit.*Partial", explain("top_products_per_region_month")
    )
    assert re.search("WindowGroupLimit.*Partial", explain("sample_orders_for_audit"))


@pytest.fixture
def generated_code(spark, explain):
    """Provide each stage's generated code. Disables AQE, which only exposes it at run time."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda name: explain(name, "codegen").split("== Subtree")[1:]
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "name", ["report_monthly_revenue", "dq_checklist", "rule_failure_summary"]
)
def test_generated_methods_stay_below_jit_limit(generated_code, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", "".join(generated_code(name)))
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_report_parses_only_required_columns(explain):
    plan = explain("report_monthly_revenue", "formatted")
    assert re.search(r"trim\(region", plan)
    assert not re.search(r"trim\((customer_name|customer_id|state|salesperson)", plan)
