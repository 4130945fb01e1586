"""Jobs that populate the stored ledger or recompute its quarter partitions."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from duebook.operators.calendar import BusinessCalendar
from duebook.operators.corrections import correct_payments
from duebook.operators.orders import deduplicate_orders, orders_in_period
from duebook.operators.terms import build_ledger
from duebook.operators.updates import (
    backfill_quarters,
    recompute_terms_and_due_dates,
    refresh_due_dates,
    refresh_terms,
    seed_terms,
)
from duebook.periods import Period, first_of_quarter, last_of_quarter
from duebook.sources.schemas import LEDGER_COLUMNS
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def publish_ledger(
    warehouse: Warehouse, delivered_orders: DataFrame, calendar: BusinessCalendar
) -> None:
    """Rebuild and overwrite the stored ledger from the full order history."""
    warehouse.ledger.replace(build_ledger(delivered_orders, calendar))


def bootstrap_ledger(
    warehouse: Warehouse,
    delivered_orders: DataFrame,
    corrections: DataFrame,
    calendar: BusinessCalendar,
    period: Period,
    trial_quarters: int = 3,
) -> None:
    """Run the initial ledger load, following the sequence of a staged go-live.

    The first quarter of ``period`` is seeded with the standard term, and ``trial_quarters`` are
    derived from it. Payment corrections are then applied, and everything from the last trial
    quarter to the end of the period is recomputed. Orders before the period get a term but no due
    date, and orders after it get neither.
    """
    begin, end = period.whole_quarters().bounds()
    seed_period = Period.quarter_of(begin)
    trial_period = Period(
        first_of_quarter(begin, 1), last_of_quarter(begin, trial_quarters)
    )
    live_period = Period(first_of_quarter(trial_period.end), end)

    ledger = seed_terms(deduplicate_orders(delivered_orders), seed_period.end)
    ledger = refresh_due_dates(ledger, calendar, seed_period)
    trial_orders = orders_in_period(ledger, trial_period.with_history())
    other_orders = ledger.where(~trial_period.with_history().contains("order_date"))
    ledger = recompute_terms_and_due_dates(
        trial_orders, calendar, trial_period.contains("order_date")
    ).unionByName(other_orders)
    ledger = materialize(correct_payments(ledger, corrections).select(*LEDGER_COLUMNS))
    warehouse.ledger.replace(
        recompute_terms_and_due_dates(
            ledger, calendar, live_period.contains("order_date")
        )
    )


def backfill_ledger(
    warehouse: Warehouse,
    calendar: BusinessCalendar,
    begin: date,
    end: date,
    today: date,
    quarters_per_step: int = 4,
) -> None:
    """Recompute stored terms and due dates from ``begin`` to ``end``, oldest quarter first.

    ``begin`` must be the first day of a quarter. Each quarter that starts before ``end`` is fully
    recomputed. The job is a no-op if ``end`` is after ``today``. Each step commits its terms and
    due dates atomically, and rerunning an interrupted call resumes from the first incomplete step.
    """
    if quarters_per_step < 1:
        raise ValueError(f"a step needs at least one quarter, got {quarters_per_step}")
    period = backfill_quarters(begin, end, today)
    if period is None:
        _LOG.warning("nothing to backfill from %s to %s as of %s", begin, end, today)
        return
    progress_prefix = f"backfill of {period} goes on at "
    progress = warehouse.ledger.latest().progress or ""
    start = (
        date.fromisoformat(progress.removeprefix(progress_prefix))
        if progress.startswith(progress_prefix)
        else begin
    )
    while start < period.end:
        step = Period(
            start, min(period.end, last_of_quarter(start, quarters_per_step - 1))
        )
        start = step.end + timedelta(days=1)
        _LOG.info("backfilling %s", step)
        snapshot = warehouse.pin_ledger()
        stored = snapshot.read_ledger(step.with_history())
        recomputed = recompute_terms_and_due_dates(
            stored, calendar, step.contains("order_date")
        )
        _overwrite_quarters(
            snapshot,
            recomputed,
            step,
            f"{progress_prefix}{start}" if start < period.end else None,
        )


def close_quarter(
    warehouse: Warehouse,
    delivered_orders: DataFrame,
    calendar: BusinessCalendar,
    day: date,
) -> None:
    """Write or overwrite the ledger partition for the quarter containing ``day``.

    Only the previous quarter's partition is read, so the cost does not grow with the history.
    """
    warehouse = warehouse.pin_ledger()
    quarter = Period.quarter_of(day)
    quarter_orders = deduplicate_orders(orders_in_period(delivered_orders, quarter))
    combined = warehouse.read_ledger(Period.quarter_of(day, -1)).unionByName(
        quarter_orders
    )
    _overwrite_quarters(
        warehouse,
        recompute_terms_and_due_dates(
            combined, calendar, quarter.contains("order_date")
        ),
        quarter,
    )


def refresh_stored_terms(warehouse: Warehouse, period: Period) -> None:
    """Apply the term rule once to the stored orders in ``period``, leaving due dates unchanged."""
    warehouse = warehouse.pin_ledger()
    stored = warehouse.read_ledger(period.with_history())
    _overwrite_quarters(warehouse, refresh_terms(stored, period), period)


def refresh_stored_due_dates(
    warehouse: Warehouse, calendar: BusinessCalendar, period: Period
) -> None:
    """Recompute due dates for the stored orders in ``period``, leaving terms unchanged."""
    warehouse = warehouse.pin_ledger()
    stored = warehouse.read_ledger(period.whole_quarters())
    _overwrite_quarters(warehouse, refresh_due_dates(stored, calendar, period), period)


def _overwrite_quarters(
    warehouse: Warehouse, ledger: DataFrame, period: Period, progress: str | None = None
) -> None:
    """Overwrite the quarter partitions that overlap ``period`` with their rows from ``ledger``."""
    partition_rows = orders_in_period(ledger, period.whole_quarters())
    warehouse.ledger.replace_partitions(
        partition_rows, warehouse.stored_quarters(period), progress
    )
