"""Payment expressions for ledger rows. Each expression references ledger columns by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.dates import quarter_end, quarter_start

# The two payment terms, in calendar days.
STANDARD_TERM = 14
EXTENDED_TERM = 21

CORRECTION_ORDER = ("corrected_at", "correction_id")


def order_quarter() -> Column:
    """Return the quarter in which the order was placed, aliased as ``quarter_start``."""
    return quarter_start("order_date").alias("quarter_start")


def term_for(is_entitled: Column) -> Column:
    """Return the extended term if ``is_entitled`` is true, otherwise the standard term."""
    return F.when(is_entitled, EXTENDED_TERM).otherwise(STANDARD_TERM)


def is_extended() -> Column:
    """Return whether the order has the extended term."""
    return F.col("term_days") == EXTENDED_TERM


def is_unpaid() -> Column:
    """Return whether the order has no recorded payment."""
    return F.col("paid_date").isNull()


def is_late() -> Column:
    """Return whether the order was paid after the due date, or null if it is unpaid."""
    return F.col("paid_date") > F.col("due_date")


def days_late() -> Column:
    """Return calendar days from due date to payment (negative if early, null if unpaid)."""
    return F.datediff("paid_date", "due_date")


def days_to_pay() -> Column:
    """Return calendar days from order to payment (negative if prepaid, null if unpaid)."""
    return F.datediff("paid_date", "order_date")


def receivable_weight() -> Column:
    """Return the order total multiplied by days paid early (negative if late, null if unpaid)."""
    return -days_late() * F.col("total_due")


def is_open_on(as_of: Column | date) -> Column:
    """Return whether the order was placed but still unpaid at the end of the ``as_of`` date."""
    return (F.col("order_date") <= as_of) & (is_unpaid() | (F.col("paid_date") > as_of))


def qualifies_for_extension(
    due_date: Column | None = None, paid_date: Column | None = None
) -> Column:
    """Return whether the order qualifies its customer for the extended term next quarter.

    The order must be due within the quarter it was placed in, and be either unpaid or paid before
    the due date. Payment on the due date does not qualify. Override either date for what-if
    analysis.
    """
    due = F.col("due_date") if due_date is None else due_date
    paid = F.col("paid_date") if paid_date is None else paid_date
    return (paid.isNull() | (paid < due)) & (due <= quarter_end("order_date"))


def latest_correction() -> list[Column]:
    """Return aggregates that select the latest correction, even if its paid date is null."""
    latest = F.max(F.struct(*CORRECTION_ORDER, "paid_date"))
    return [
        latest[name].alias(name)
        for name in ("correction_id", "paid_date", "corrected_at")
    ]
