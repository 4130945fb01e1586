"""Run each standing query on sample, edge-case and empty extracts and compare it with its SQL."""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from duebook import queries
from duebook.queries.statements import has_statement, load_statement
from tests.support.compare import assert_same_table, collect_rows
from tests.support.extracts import run_sql

FOLDER_FIXTURES = ["awkward_folder", "empty_folder", "sample_folder"]
SORTED_REPORTS = {
    "customer_statistics",
    "customer_statistics_fanout",
    "orders_per_customer",
    "product_statistics",
}
QUERIES = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and function.__annotations__["return"] == "DataFrame"
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(request, results, name, folder):
    actual = results[name, folder].result()
    if has_statement(name):
        expected = run_sql(request.getfixturevalue(folder), load_statement(name))
        assert_same_table(actual, expected)
        if name in SORTED_REPORTS:
            assert collect_rows(actual) == collect_rows(expected)
    if folder != "empty_folder":
        assert actual.num_rows > 0
