"""Pure-Python, row-by-row reference implementation of the ledger's business rules."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from duebook.sources.schemas import LEDGER_SCHEMA
from tests.support.extracts import make_df


class Order(NamedTuple):
    order_id: int
    customer_id: int
    territory_id: int | None
    total_due: Decimal
    order_date: date
    term_days: int | None
    due_date: date | None
    paid_date: date | None


def day(value):
    """Parse an ISO date string. Dates and ``None`` are returned unchanged."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def order(
    order_id,
    customer_id,
    order_date,
    paid_date=None,
    term=None,
    due_date=None,
    total=100,
    territory=None,
):
    """Build a ledger row."""
    return Order(
        order_id,
        customer_id,
        territory,
        Decimal(total),
        day(order_date),
        term,
        day(due_date),
        day(paid_date),
    )


def make_ledger_df(spark, orders):
    return make_df(spark, orders, LEDGER_SCHEMA)


def without_terms(orders):
    return [row._replace(term_days=None, due_date=None) for row in orders]


def is_business_day(candidate, holidays):
    return candidate.isoweekday() <= 5 and candidate not in holidays


def next_business_day(candidate, holidays):
    while not is_business_day(candidate, holidays):
        candidate += timedelta(days=1)
    return candidate


def quarter(date_value):
    return date_value.year * 4 + (date_value.month - 1) // 3


def derive(orders, holidays, redo=lambda row: True):
    """Recompute terms and due dates, oldest order first, for the orders matching ``redo``.

    Return all orders sorted by ID.
    """
    eligible_customer_quarters, result = set(), []
    for row in sorted(orders, key=lambda row: row.order_date):
        order_quarter = quarter(row.order_date)
        if redo(row):
            term = (
                21
                if (row.customer_id, order_quarter) in eligible_customer_quarters
                else 14
            )
            due_date = next_business_day(
                row.order_date + timedelta(days=term), holidays
            )
            row = row._replace(term_days=term, due_date=due_date)
        due_in_same_quarter = row.due_date and quarter(row.due_date) == order_quarter
        if due_in_same_quarter and (
            row.paid_date is None or row.paid_date < row.due_date
        ):
            eligible_customer_quarters.add((row.customer_id, order_quarter + 1))
        result.append(row)
    return sorted(result)
