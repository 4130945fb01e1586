"""Date expressions for quarters, months and weekdays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values returned by Spark's ``weekday`` (Monday is 0).
_FRIDAY, _SATURDAY, _SUNDAY = 4, 5, 6
_REFERENCE_MONDAY = date(1970, 1, 5)
MIN_VALID_DATE = date(1753, 1, 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def months_spanned(start: Column, end: Column) -> Column:
    """Return the first day of each month from the month of ``start`` through that of ``end``."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the calendar quarter of ``day``, also used as the quarter key."""
    return F.trunc(day, "quarter")


def add_quarters(start: Column | str, quarters: Column | int) -> Column:
    """Add ``quarters`` calendar quarters to the quarter start date ``start``."""
    return F.add_months(start, quarters * 3)


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the calendar quarter containing ``day``."""
    return F.date_sub(add_quarters(quarter_start(day), 1), 1)


def quarter_index(day: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar quarter."""
    return F.year(day) * 4 + F.quarter(day)


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def skip_weekend(day: Column | str) -> Column:
    """Roll ``day`` forward to the next Monday if it falls on a weekend."""
    weekday = F.weekday(day)
    return F.date_add(
        day, F.when(weekday == _SATURDAY, 2).when(weekday == _SUNDAY, 1).otherwise(0)
    )


def weekday_ordinal(day: Column | str) -> Column:
    """Return a sequential weekday index. Weekend dates share the preceding Friday's index."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7).cast("int")
    return weeks * 5 + F.least(F.weekday(day), F.lit(_FRIDAY))


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyymmdd string, returning null if it is invalid or before 1753."""
    day = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")
    return F.when(text.rlike(r"\A[0-9]{8}\z") & (day >= MIN_VALID_DATE), day)
