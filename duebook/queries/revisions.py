"""Predefined queries that apply or preview corrections, order entries and holiday changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import corrections
from duebook.operators.joins import with_match_flag
from duebook.plans import holidays, recurring, revisions
from duebook.plans.ledger import refresh_stored_terms
from duebook.queries.standing import (
    BACKFILL_PERIOD,
    RUN_DATES,
    load_inputs,
    build_warehouse_with_ledger,
)
from duebook.reports import terms
from duebook.sources.warehouse import Warehouse


def correct_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ledger with paid dates corrected and terms and due dates unchanged."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    revisions.store_corrections(warehouse, inputs.corrections)
    stored_ledger = warehouse.read_ledger().select(
        "order_id", "term_days", "due_date", "paid_date"
    )
    return with_match_flag(
        stored_ledger, inputs.corrections, "order_id", "was_corrected"
    )


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report stale terms and due dates per quarter after storing corrections without a backfill."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    revisions.store_corrections(warehouse, inputs.corrections)
    return terms.ledger_drift(warehouse.read_ledger(), inputs.calendar)


def refresh_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored terms before and after correcting payments and applying the term rule once."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    old_terms = warehouse.read_ledger().select(
        "order_id", F.col("term_days").alias("old_term_days")
    )
    revisions.store_corrections(warehouse, inputs.corrections)
    refresh_stored_terms(warehouse, BACKFILL_PERIOD)
    new_terms = warehouse.read_ledger().select(
        "order_id", "term_days", "due_date", "paid_date"
    )
    return old_terms.join(new_terms, "order_id")


def correct_and_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ledger after merging all corrections and backfilling dependent rows."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    revisions.correct_and_backfill(warehouse, inputs.corrections, inputs.calendar)
    return warehouse.read_ledger()


def merge_order_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ledger after merging all valid order entries and recomputing terms."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    revisions.merge_order_entries(warehouse, inputs.entries, inputs.calendar)
    return warehouse.read_ledger()


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose paid date, term or due date the corrections would change."""
    inputs = load_inputs(spark, folder)
    return corrections.correction_impact(
        inputs.ledger, inputs.corrections, inputs.calendar
    )


def paid_date_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each corrected order's paid date and when it was in effect."""
    inputs = load_inputs(spark, folder)
    return corrections.paid_date_history(inputs.orders, inputs.corrections)


def apply_holiday_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored ledger after adding and removing holidays and recomputing affected rows."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    warehouse.publish("holidays", inputs.holidays)
    holidays.apply_holiday_changes(warehouse, inputs.holiday_changes)
    return warehouse.read_ledger()


def incremental_ledger_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log of four successive incremental runs, starting from an empty ledger."""
    inputs = load_inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    feeds = (inputs.entered_orders, inputs.corrections, inputs.holiday_changes)
    for run_date in RUN_DATES:
        recurring.incremental_ledger_run(warehouse, *feeds, run_date, inputs.holidays)
    return warehouse.read(recurring.LEDGER_CHANGES_TABLE)
