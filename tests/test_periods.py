"""Tests for date ranges and quarter boundaries."""

from datetime import date

import pytest

from duebook.periods import Period, first_of_quarter, last_of_quarter


def test_quarters_shift_across_years():
    assert first_of_quarter(date(2012, 2, 29), -1) == date(2011, 10, 1)
    assert last_of_quarter(date(2012, 12, 31)) == date(2012, 12, 31)
    assert last_of_quarter(date(2012, 10, 1), 2) == date(2013, 6, 30)


@pytest.mark.parametrize(
    "text", ["2014-03-01..2014-06-15", "2014-03-01..", "..2014-06-15", ".."]
)
def test_period_string_round_trips(text):
    assert str(Period.parse(text)) == text


def test_parse_rejects_single_date():
    with pytest.raises(ValueError, match="BEGIN..END"):
        Period.parse("2014-03-01")


def test_expanding_to_quarters_preserves_open_ends():
    period = Period.parse("2014-03-01..2014-06-15")
    assert period.whole_quarters(shift=-1) == Period.parse("2013-10-01..2014-03-31")
    assert period.with_history() == Period.parse("2013-10-01..2014-06-30")
    assert Period.parse("..2014-06-15").with_history() == Period.parse("..2014-06-30")


@pytest.mark.parametrize("text", ["2014-03-01..", "2014-03-02..2014-03-01"])
def test_bounds_rejects_open_ended_or_reversed_period(text):
    with pytest.raises(ValueError, match="begin and an end"):
        Period.parse(text).bounds()
