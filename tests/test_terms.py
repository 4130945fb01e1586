"""Tests for payment term assignment over the full order history and in partial updates."""

import random
from datetime import date, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.operators.terms import assign_terms, build_ledger, qualifying_orders
from duebook.operators.updates import (
    backfill_quarters,
    backfill_terms,
    refresh_due_dates,
    refresh_terms,
    seed_terms,
)
from duebook.periods import Period, first_of_quarter, last_of_quarter
from duebook.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.rules import day, derive, make_ledger_df, order, without_terms
from tests.support.stale import generate_stale_ledger
from tests.support.worked_example import HOLIDAYS, LEDGER

TODAY = date(2020, 1, 1)


def test_ledger_matches_worked_example_with_duplicate_input(spark, calendar):
    source_df = make_ledger_df(spark, without_terms(LEDGER) * 3).repartition(5)
    assert collect_sorted_rows(build_ledger(source_df, calendar)) == LEDGER


def test_ledger_matches_reference_for_all_five_quarter_histories(spark, calendar):
    # Each scenario is (days before quarter end, days to pay) for an order that qualifies under both
    # terms, neither, only the standard term or only the extended term. None means no order.
    scenarios = [(60, 1), (60, 50), (18, 1), (60, 19), None]
    orders = []
    for customer_id, history in enumerate(product(scenarios, repeat=5)):
        for offset, scenario in enumerate([*history, scenarios[0]]):
            if scenario:
                order_date = last_of_quarter(date(2012, 1, 1), offset) - timedelta(
                    days=scenario[0]
                )
                orders.append(
                    order(
                        len(orders),
                        customer_id,
                        order_date,
                        order_date + timedelta(scenario[1]),
                    )
                )
    ledger_df = build_ledger(make_ledger_df(spark, orders), calendar)
    assert collect_sorted_rows(ledger_df) == derive(orders, HOLIDAYS)


def test_qualifying_orders_returns_expected_orders_and_reasons(spark):
    qualifying_df = qualifying_orders(make_ledger_df(spark, LEDGER)).select(
        "order_id", "reason"
    )
    paid_early = dict.fromkeys([1, 2, 11, 13, 15], "paid_early")
    assert dict(collect_sorted_rows(qualifying_df)) == paid_early | {
        8: "unpaid",
        18: "unpaid",
    }


def test_assign_terms_reproduces_completed_ledger_terms_in_one_pass(spark):
    assigned_df = assign_terms(
        make_ledger_df(spark, without_terms(LEDGER)), make_ledger_df(spark, LEDGER)
    )
    expected = [(row.order_id, row.term_days) for row in LEDGER]
    assert collect_sorted_rows(assigned_df.select("order_id", "term_days")) == expected


def test_seed_terms_cutoff_date_is_inclusive(spark):
    seeded_df = seed_terms(
        make_ledger_df(spark, without_terms(LEDGER)), day("2011-06-02")
    )
    assert collect_sorted_rows(
        seeded_df.where("term_days = 14").select("order_id")
    ) == [(1,), (5,), (8,)]


@pytest.mark.parametrize(
    ("end", "today", "redone_through"),
    [
        ("2011-07-01", "2020-01-01", "2011-06-30"),
        ("2011-07-02", "2020-01-01", "2011-09-30"),
        ("2012-03-31", "2012-03-31", "2012-03-31"),
        ("2012-03-31", "2012-03-30", None),
        ("2011-04-01", "2020-01-01", None),
    ],
)
def test_backfill_recomputes_quarters_starting_before_end_date(
    spark, calendar, end, today, redone_through
):
    raw_orders = without_terms(LEDGER)
    begin = day("2011-04-01")
    cutoff_date = day(redone_through) or date.min
    backfilled_df = backfill_terms(
        make_ledger_df(spark, raw_orders), calendar, begin, day(end), day(today)
    )
    expected = [
        ledger_row if ledger_row.order_date <= cutoff_date else raw_row
        for ledger_row, raw_row in zip(LEDGER, raw_orders)
    ]
    assert collect_sorted_rows(backfilled_df) == expected


@pytest.mark.parametrize("begin", ["2011-04-15", "2011-05-01"])
def test_backfill_rejects_mid_quarter_start_date(begin):
    with pytest.raises(ValueError, match="first day of a quarter"):
        backfill_quarters(day(begin), day("2012-03-31"), TODAY)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(), first=st.integers(0, 4), quarters=st.integers(1, 3))
def test_backfill_matches_sequential_quarterly_refreshes(
    spark, calendar, seed, first, quarters
):
    orders = generate_stale_ledger(random.Random(seed))
    begin = first_of_quarter(date(2011, 1, 1), first)
    period = Period(begin, last_of_quarter(begin, quarters - 1))
    expected = derive(orders, HOLIDAYS, redo=lambda row: row.order_date in period)

    ledger_df = make_ledger_df(spark, orders)
    assert (
        collect_sorted_rows(
            backfill_terms(ledger_df, calendar, begin, period.end, TODAY)
        )
        == expected
    )
    for quarter in (Period.quarter_of(begin, offset) for offset in range(quarters)):
        ledger_df = materialize(
            refresh_due_dates(refresh_terms(ledger_df, quarter), calendar, quarter)
        )
    assert collect_sorted_rows(ledger_df) == expected
