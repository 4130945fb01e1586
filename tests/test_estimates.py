"""Tests that estimates meet their error bounds and audit sampling is unbiased and deterministic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from duebook.periods import first_of_quarter
from duebook.queries import estimates
from duebook.queries.standing import load_inputs
from duebook.queries.statements import load_statement
from duebook.reports.estimates import approx_overdue_quantiles, audit_sample_orders
from tests.support.compare import collect_rows, collect_sorted_rows
from tests.support.extracts import run_sql
from tests.support.rules import make_ledger_df, order


@pytest.fixture(params=["awkward_folder", "large_sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_ledger_rows(folder, columns, condition="true"):
    sql = f"SELECT {columns} FROM ({load_statement('ledger')}) WHERE {condition}"
    return collect_rows(run_sql(folder, sql))


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_product_buyers_within_tolerance(spark, folder):
    sql = """
        SELECT product_id, count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM order_lines JOIN sales_orders USING (order_id) GROUP BY product_id
    """
    estimated = collect_rows(estimates.approx_product_buyers(spark, folder))
    exact = collect_rows(run_sql(folder, sql))
    assert_close_counts(
        {row[0]: row[1:] for row in estimated}, {row[0]: row[1:] for row in exact}
    )


def test_approx_late_payers_within_tolerance(spark, folder):
    payers = defaultdict(set)
    late_orders = query_ledger_rows(
        folder, "territory_id, quarter_start, customer_id", "days_late > 0"
    )
    for territory, quarter, customer in late_orders:
        payers[territory, quarter].add(customer)

    def get_trailing_year_payers(territory, quarter):
        keys = [(territory, first_of_quarter(quarter, -offset)) for offset in range(4)]
        return set().union(*(payers.get(key, ()) for key in keys))

    exact = {
        key: (len(customers), len(get_trailing_year_payers(*key)))
        for key, customers in payers.items()
    }
    estimated = collect_rows(estimates.approx_late_payers(spark, folder))
    assert_close_counts({row[:2]: row[2:] for row in estimated}, exact)


def test_overdue_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    groups = defaultdict(list)
    late_orders = query_ledger_rows(
        folder, "quarter_start, term_days, days_late, total_due", "days_late > 0"
    )
    for row in late_orders:
        groups[row[:2]].append(row[2:])
    estimated = collect_rows(estimates.approx_overdue_quantiles(spark, folder))

    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, percentile) for key in groups for percentile in (50, 90, 99)
    )
    for quarter, term, percentile, group_size, *quantiles in estimated:
        assert group_size == len(groups[quarter, term])
        for value, sorted_values in zip(
            quantiles, map(sorted, zip(*groups[quarter, term]))
        ):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert min_rank <= math.ceil(group_size * (percentile + 1) / 100)
            assert max_rank >= group_size * (percentile - 1) // 100


def test_approx_frequent_products_within_error_bounds(spark, folder):
    totals = collect_rows(run_sql(folder, load_statement("stream_product_totals")))
    exact = {(product, quarter): count for product, quarter, count, *_ in totals}
    line_counts = Counter()
    for (_, quarter), count in exact.items():
        line_counts[quarter] += count
    estimated = collect_rows(estimates.approx_frequent_products(spark, folder))

    frequent_keys = {
        key for key, count in exact.items() if count >= line_counts[key[1]] * 0.001
    }
    assert frequent_keys <= {(product, quarter) for quarter, product, *_ in estimated}
    for quarter, product, total, estimate in estimated:
        assert total == line_counts[quarter]
        assert exact[product, quarter] >= total * 0.0008
        assert abs(estimate - exact[product, quarter]) <= total * 0.0001


def test_audit_sample_selects_unbiased_one_percent_per_stratum(spark, folder):
    ledger_rows = query_ledger_rows(
        folder, "order_id, quarter_start, term_days, order_date, due_date"
    )
    strata = defaultdict(list)
    for row in sorted(ledger_rows):
        strata[row[1:3]].append(row[0])
    sample = collect_sorted_rows(estimates.audit_sample_orders(spark, folder))

    assert len({row[:5] for row in sample} & set(ledger_rows)) == len(sample)
    assert Counter((row[1:3], row[5]) for row in sample) == {
        (key, len(ids)): math.ceil(len(ids) / 100) for key, ids in strata.items()
    }
    lower_half_count = sum(
        strata[row[1:3]].index(row[0]) < row[5] / 2 for row in sample
    )
    assert abs(lower_half_count / len(sample) - 0.5) < 2.5 / math.sqrt(len(sample))
    repartitioned_df = load_inputs(spark, folder).ledger.repartition(3)
    assert collect_sorted_rows(audit_sample_orders(repartitioned_df)) == sample


def test_overdue_quantiles_preserve_amounts_beyond_double_precision(spark):
    late_orders = [
        order(
            n,
            1,
            "2012-01-02",
            "2012-02-01",
            14,
            "2012-01-16",
            f"123456789012345.{6700 + n}",
        )
        for n in range(1, 101)
    ]
    quantiles_df = approx_overdue_quantiles(make_ledger_df(spark, late_orders)).select(
        "pct", "total_due"
    )
    assert collect_sorted_rows(quantiles_df) == [
        (pct, late_orders[pct - 1].total_due) for pct in (50, 90, 99)
    ]
