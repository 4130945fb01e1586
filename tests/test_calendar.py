"""Tests for business day and due date calculations."""

from datetime import date, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.operators.calendar import (
    BusinessCalendar,
    with_business_due_dates,
    with_weekend_due_dates,
)
from duebook.operators.loading import build_holiday_table
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.rules import (
    day,
    is_business_day,
    make_ledger_df,
    next_business_day,
    order,
)

# Span the Unix epoch, where day numbers change sign.
DAYS = [date(1969, 11, 20) + timedelta(days=offset) for offset in range(100)]


def test_due_dates_roll_forward_past_weekends_and_holidays(spark, calendar):
    cases = [
        ("2011-06-02", 14, "2011-06-16"),  # a regular weekday
        ("2011-06-04", 14, "2011-06-20"),  # a Saturday
        ("2011-06-05", 14, "2011-06-20"),  # a Sunday
        ("2011-06-01", 14, "2011-06-16"),  # one holiday
        ("2011-05-31", 14, "2011-06-16"),  # two consecutive holidays
        ("2011-06-10", 14, "2011-06-27"),  # a Friday holiday followed by the weekend
        ("2013-04-12", 21, "2013-05-06"),  # as above, with the extended term
        ("2011-06-14", 0, "2011-06-16"),  # a zero-day term
        ("2011-12-17", 14, "2012-01-02"),  # a year boundary
        ("2012-02-15", 14, "2012-02-29"),  # a leap day
        ("2011-06-02", None, None),  # a term that is not known yet
    ]
    orders = [
        order(n, 1, order_date, term=term)
        for n, (order_date, term, _) in enumerate(cases)
    ]
    result_df = with_business_due_dates(make_ledger_df(spark, orders), calendar)
    expected = [row._replace(due_date=day(case[2])) for row, case in zip(orders, cases)]
    assert collect_sorted_rows(result_df) == expected


def test_weekend_due_dates_ignore_holidays(spark):
    orders = [order(1, 1, "2011-05-31", term=14), order(2, 1, "2011-06-04", term=14)]
    result_df = with_weekend_due_dates(make_ledger_df(spark, orders)).select(
        "weekend_due_date"
    )
    assert collect_sorted_rows(result_df) == [
        (day("2011-06-14"),),
        (day("2011-06-20"),),
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    holidays=st.lists(
        st.none() | st.sampled_from(DAYS[20:60]), min_size=10, max_size=50
    )
)
@example(holidays=[])
@example(holidays=DAYS[5:95])
def test_calendar_matches_reference_implementation(spark, holidays):
    calendar = BusinessCalendar(build_holiday_table(spark, holidays))
    dates_df = make_df(spark, [(dt,) for dt in DAYS], "day date")
    dates_df = calendar.with_business_day(dates_df, "next", F.col("day"))
    rows = collect_sorted_rows(
        calendar.with_business_day_number(dates_df, "number", F.col("day"))
    )

    assert [row[:2] for row in rows] == [
        (dt, next_business_day(dt, holidays)) for dt in DAYS
    ]
    increments = [current[2] - previous[2] for previous, current in zip(rows, rows[1:])]
    assert increments == [is_business_day(dt, holidays) for dt in DAYS[1:]]
