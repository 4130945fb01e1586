"""Jobs that update the stored holiday list and propagate the changes to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.calendar import BusinessCalendar, nominal_date
from duebook.operators.holidays import (
    merge_holiday_changes,
    invalid_changes,
    valid_changes,
)
from duebook.periods import Period
from duebook.plans.revisions import revisions_for
from duebook.sources.merges import insert_new, upsert
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.warehouse import Warehouse

ACCEPTED_CHANGES_TABLE = "accepted_holiday_changes"
REJECTED_CHANGES_TABLE = "rejected_holiday_changes"


def apply_holiday_changes(
    warehouse: Warehouse, holiday_changes: DataFrame, holidays: DataFrame | None = None
) -> None:
    """Add and remove stored holidays, then recompute the affected due dates and subsequent terms.

    Only customers with a changed due date are recomputed, and only quarters with changed rows are
    rewritten. Stale rows are detected from the ledger itself, so if a run is interrupted after
    updating the holiday list, the next run completes it.
    """
    calendar = update_holiday_list(warehouse, holiday_changes, holidays)
    warehouse = warehouse.pin_ledger()
    with scratch_scope(warehouse.spark):
        stale_orders = materialize(find_stale_due_dates(warehouse, calendar))
        upsert(
            warehouse.ledger,
            revisions_for(warehouse, stale_orders, stale_orders, calendar),
        )


def update_holiday_list(
    warehouse: Warehouse,
    holiday_changes: DataFrame,
    initial_holidays: DataFrame | None = None,
) -> BusinessCalendar:
    """Apply changes to the ``holidays`` table and return a calendar built from the result.

    Invalid changes go to ``rejected_holiday_changes`` with their reason. Valid ones are persisted
    so that an out-of-order change cannot override a newer one for the same date. If the table
    does not exist, it is seeded from ``initial_holidays``.
    """
    holidays = warehouse.table("holidays").pinned()
    current_holidays = (
        holidays.read()
        if holidays.exists() or initial_holidays is None
        else initial_holidays
    )
    insert_new(
        warehouse.table(REJECTED_CHANGES_TABLE), invalid_changes(holiday_changes)
    )
    insert_new(warehouse.table(ACCEPTED_CHANGES_TABLE), valid_changes(holiday_changes))
    holidays.replace(
        merge_holiday_changes(current_holidays, warehouse.read(ACCEPTED_CHANGES_TABLE))
    )
    return BusinessCalendar(warehouse.read("holidays"))


def find_stale_due_dates(warehouse: Warehouse, calendar: BusinessCalendar) -> DataFrame:
    """Return orders near changed holidays whose stored and recomputed due dates differ."""
    changes = warehouse.read(ACCEPTED_CHANGES_TABLE)
    min_date, max_date = changes.agg(
        F.min("holiday_date"), F.max("holiday_date")
    ).first()
    if min_date is None:
        return warehouse.ledger.read([])
    candidates = warehouse.read_ledger(Period(end=max_date)).where(
        F.col("due_date") >= min_date
    )
    with_due_dates = calendar.with_business_day(candidates, "_due", nominal_date())
    return with_due_dates.where(F.col("_due") != F.col("due_date")).drop("_due")
