"""Term and due date updates. Each returns the full ledger, preserving other rows and columns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import add_quarters, quarter_start
from duebook.functions.payments import STANDARD_TERM, order_quarter
from duebook.operators.calendar import BusinessCalendar, nominal_date
from duebook.operators.joins import join_skewed
from duebook.operators.orders import orders_in_period
from duebook.operators.terms import assign_terms, derive_entitlements, with_term
from duebook.periods import Period, first_of_quarter, last_of_quarter
from duebook.sources.schemas import LEDGER_COLUMNS
from duebook.sources.scratch import materialize
from duebook.sources.sifting import anti_join


def seed_terms(
    ledger: DataFrame, cutoff_date: date, term: int = STANDARD_TERM
) -> DataFrame:
    """Assign ``term`` to all orders placed on or before ``cutoff_date``."""
    return _set_where(
        ledger, F.col("order_date") <= cutoff_date, "term_days", F.lit(term)
    )


def refresh_terms(ledger: DataFrame, period: Period) -> DataFrame:
    """Apply the term rule once to the orders in ``period``, using the existing due dates."""
    history = orders_in_period(ledger, period.whole_quarters(shift=-1))
    with_terms = assign_terms(ledger.withColumn("_stored", F.col("term_days")), history)
    outside_period = ~period.contains("order_date")
    return _set_where(with_terms, outside_period, "term_days", F.col("_stored")).select(
        *ledger.columns
    )


def refresh_due_dates(
    ledger: DataFrame, calendar: BusinessCalendar, period: Period
) -> DataFrame:
    """Recompute due dates for the orders in ``period`` from their existing terms."""
    return _recompute_due_dates(ledger, calendar, period.contains("order_date"))


def backfill_quarters(begin: date, end: date, today: date) -> Period | None:
    """Return the period to backfill, or ``None`` if there is nothing to do.

    Each quarter from ``begin`` that starts strictly before ``end`` is included in full. A range
    that ends after ``today`` is skipped entirely.
    """
    if begin != first_of_quarter(begin):
        raise ValueError(
            f"a backfill must begin on the first day of a quarter, got {begin}"
        )
    if end > today or end <= begin:
        return None
    return Period(begin, last_of_quarter(end - timedelta(days=1)))


def backfill_terms(
    ledger: DataFrame, calendar: BusinessCalendar, begin: date, end: date, today: date
) -> DataFrame:
    """Recompute terms and due dates over ``backfill_quarters``, cascading quarter to quarter."""
    period = backfill_quarters(begin, end, today)
    return (
        recompute_terms_and_due_dates(ledger, calendar, period.contains("order_date"))
        if period
        else ledger
    )


def recompute_terms_and_due_dates(
    ledger: DataFrame, calendar: BusinessCalendar, redo: Column
) -> DataFrame:
    """Recompute terms and due dates where ``redo`` is true, using all other rows as history.

    ``redo`` must have the same value for all of a customer's orders within a quarter.
    """
    entitlements = derive_entitlements(ledger, calendar, settled=~redo)
    with_terms = with_term(ledger.select("*", order_quarter()), entitlements, "_term")
    updated = _set_where(with_terms, redo, "term_days", F.col("_term"))
    return _recompute_due_dates(updated, calendar, redo).select(*ledger.columns)


def revised_rows(
    ledger: DataFrame,
    changes: DataFrame,
    affected_keys: DataFrame,
    calendar: BusinessCalendar,
) -> DataFrame:
    """Return the ledger rows inserted or updated by merging in the orders in ``changes``.

    ``affected_keys`` holds the ``customer_id`` and ``order_date`` of each changed order, both
    before and after the change. Only those customers are recomputed, each from their earliest
    affected quarter onward.
    """
    start_quarters = affected_keys.groupBy("customer_id").agg(
        quarter_start(F.min("order_date")).alias("_from")
    )
    unchanged = join_skewed(
        anti_join(ledger, changes, ["order_id"]), start_quarters, "customer_id"
    )
    unchanged_in_range = unchanged.where(
        F.col("order_date") >= add_quarters("_from", -1)
    )
    incoming = join_skewed(
        changes.drop("term_days", "due_date"), start_quarters, "customer_id"
    )
    history = materialize(
        unchanged_in_range.unionByName(incoming, allowMissingColumns=True)
    )

    needs_recompute = F.col("order_date") >= F.col("_from")
    term_and_due_date = F.struct("term_days", "due_date")
    recomputed = recompute_terms_and_due_dates(
        history.withColumn("_stored", term_and_due_date), calendar, needs_recompute
    )
    return recomputed.where(
        needs_recompute & (term_and_due_date != F.col("_stored"))
    ).select(*LEDGER_COLUMNS)


def _recompute_due_dates(
    ledger: DataFrame, calendar: BusinessCalendar, condition: Column
) -> DataFrame:
    with_due_dates = calendar.with_business_day(ledger, "_due", nominal_date())
    return _set_where(with_due_dates, condition, "due_date", F.col("_due")).drop("_due")


def _set_where(
    df: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))
