"""Tests for the five standard reports against a ledger with hand-calculated results."""

from decimal import Decimal

import pytest

from duebook.operators.orders import distinct_lines
from duebook.periods import Period
from duebook.reports.customers import customer_receivables, customer_statistics
from duebook.reports.lateness import overdue_payments
from duebook.reports.products import product_statistics
from duebook.reports.terms import (
    customers_on_term,
    extended_term_customers,
    stored_extended_term_customers,
)
from tests.support.compare import collect_rows, collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import make_ledger_df, order
from tests.support.worked_example import LEDGER

YEAR_2011 = Period.parse("2011-01-01..2011-12-31")
Q3_2011 = Period.parse("2011-07-01..2011-09-30")


@pytest.fixture
def ledger(spark):
    return make_ledger_df(spark, LEDGER)


@pytest.fixture
def lines(spark):
    rows = [
        (1, 1, 10, 2, 10, 20),
        (2, 1, 20, 1, 80, 80),
        (3, 2, 10, 5, 10, 50),
        (4, 5, 10, 1, 10, 10),
        (5, 17, 20, 4, 25, 100),
        (6, 4, 10, 9, 10, 90),
    ]
    return distinct_lines(make_df(spark, rows * 2, "order_lines"))


@pytest.fixture
def products(spark):
    rows = [(10, "bolt"), (10, "bolt"), (20, "gear"), (30, "unsold")]
    return make_df(spark, rows, "product_id bigint, product_name string")


def test_only_recomputed_term_report_ignores_stale_terms(spark):
    stale_df = make_ledger_df(spark, [row._replace(term_days=14) for row in LEDGER])
    customers_df = make_df(spark, [(1,), (1,), (2,), (3,)], "customer_id bigint")
    assert collect_sorted_rows(
        extended_term_customers(stale_df, customers_df, Q3_2011)
    ) == [(1,), (3,)]
    assert collect_sorted_rows(stored_extended_term_customers(stale_df, Q3_2011)) == []


def test_filters_customers_by_stored_term(ledger):
    assert collect_sorted_rows(stored_extended_term_customers(ledger, Q3_2011)) == [
        (1,),
        (3,),
        (6,),
    ]
    since_q4_df = customers_on_term(ledger, Period.parse("2011-10-01.."), term=21)
    assert collect_sorted_rows(since_q4_df) == [(21, 1), (21, 4)]


def test_overdue_payments_exclude_unpaid_orders(ledger):
    assert collect_sorted_rows(overdue_payments(ledger, YEAR_2011)) == [
        (1, 3, 3),
        (2, 6, 3),
    ]


def test_customer_statistics_returns_expected_rows_in_order(ledger, lines, products):
    null_summary = null_detail = (None, None, None)
    assert collect_rows(customer_statistics(ledger, lines, products, YEAR_2011)) == [
        (1, 339, 3, Decimal("3.7846"), *null_detail),
        (1, *null_summary, 10, "bolt", 7),
        (1, *null_summary, 20, "gear", 1),
        (2, 900, 3, Decimal("-0.6666"), *null_detail),
        (2, *null_summary, 10, "bolt", 1),
        (3, 300, 3, Decimal("4.6666"), *null_detail),
        (4, 200, 2, Decimal("3.5"), *null_detail),
        (5, 200, 2, Decimal("1.5"), *null_detail),
        (6, 200, 2, 5, *null_detail),
    ]


def test_fanout_inflates_value_and_count_but_not_index(ledger):
    fanout_rows = collect_sorted_rows(
        customer_receivables(ledger, YEAR_2011, fanout=True)
    )
    assert fanout_rows[:2] == [
        (1, 1017, 9, Decimal("3.7846")),
        (2, 2700, 9, Decimal("-0.6666")),
    ]


def test_index_is_null_with_no_payments_or_zero_total(spark):
    orders = [
        order(1, 1, "2011-06-02", None, 14, "2011-06-16"),
        order(2, 2, "2011-06-02", "2011-06-03", 14, "2011-06-16"),
        order(3, 2, "2011-06-02", "2011-06-09", 14, "2011-06-16", total=-100),
        order(4, 3, "2011-06-02", "2011-06-09"),
    ]
    summary_df = customer_receivables(make_ledger_df(spark, orders), YEAR_2011)
    assert collect_sorted_rows(summary_df) == [(1, 100, 1, None), (2, 0, 2, None)]


def test_product_statistics_returns_expected_rows_in_order(ledger, lines, products):
    null_summary = null_detail = (None, None, None)
    assert collect_rows(product_statistics(ledger, lines, products, YEAR_2011)) == [
        (10, "bolt", 2, Decimal("26.6666"), *null_detail),
        (10, *null_summary, 1, 7, 2),
        (10, *null_summary, 2, 1, 1),
        (20, "gear", 2, 90, *null_detail),
        (20, *null_summary, 7, 4, 1),
        (20, *null_summary, 1, 1, 1),
    ]
