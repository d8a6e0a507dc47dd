"""Tests that compare each query with its SQL definition on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql, write_inputs
from vendaval.queries.catalog import all_queries
from vendaval.queries.definitions import has_sql_definition, load_sql_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(sample_tables, awkward_tables, tmp_path_factory):
    return {
        "generated": str(sample_tables / "sf0.001"),
        "awkward": awkward_tables,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = run_sql(load_sql_definition(name), folders[tables])
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_input(results, name, tables):
    result = results[name, tables].result()
    assert result.num_rows or tables == "empty"
