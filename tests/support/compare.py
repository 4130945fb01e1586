"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import pyarrow as pa
import pytest

from duebook.queries.statements import load_statement
from tests.support.extracts import run_sql


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_first(rows):
    """Sort rows with nulls first for order-independent comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, sorted with nulls first."""
    return sort_nulls_first(collect_rows(result))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables match in columns, types and rows, with a float tolerance."""
    columns = [(field.name, field.type) for field in actual.schema]
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(_approx_if_float(value) for value in expected_row)


def assert_matches_statement(df, query_name, folder):
    """Assert that ``df`` matches the named SQL query's result over the extracts in ``folder``."""
    assert_same_table(df.toArrow(), run_sql(folder, load_statement(query_name)))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-11, abs=1e-9) if isinstance(value, float) else value
    )
