"""Incremental job that updates the stored ledger and maintains its change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.corrections import correct_payments, deduplicate_corrections
from duebook.operators.loading import load_orders
from duebook.operators.orders import deduplicate_orders
from duebook.plans.holidays import find_stale_due_dates, update_holiday_list
from duebook.plans.revisions import revisions_for
from duebook.sources.merges import read_pruned, replace_rows, upsert
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.sifting import prefilter_by_key
from duebook.sources.warehouse import Warehouse

LEDGER_CHANGES_TABLE = "ledger_changes"

_LOGGED_COLUMNS = ("term_days", "due_date", "paid_date")


def incremental_ledger_run(
    warehouse: Warehouse,
    entered_orders: DataFrame,
    corrections: DataFrame,
    holiday_changes: DataFrame,
    run_date: date,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Ingest the orders, corrections and holiday changes made on or before ``run_date``.

    The run resumes from the stored holiday list and ledger, and produces the same ledger as a full
    rebuild. New rows are detected by id, so batches may overlap or arrive late, and a correction
    may arrive before its order. Inserts and updates to an order's term, due date or paid date are
    logged in ``ledger_changes``; the log entries for this run are returned. ``holidays`` is used
    only on the first run, when no holiday list is stored yet.

    The change log is written first, then the ledger, and corrections are marked as processed last.
    This makes retries idempotent: a rerun after a failure finds the same changes and logs each once.
    """

    def filter_as_of_run_date(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.where(F.col(timestamp_col).cast("date") <= run_date)

    calendar = update_holiday_list(
        warehouse, filter_as_of_run_date(holiday_changes, "changed_at"), holidays
    )
    warehouse.ledger.create_if_missing()
    warehouse = warehouse.pin_ledger()
    ledger = warehouse.ledger
    corrections_table = warehouse.table("kept_corrections").create_if_missing().pinned()
    incoming_orders = load_orders(filter_as_of_run_date(entered_orders, "entered_at"))
    incoming_corrections = filter_as_of_run_date(corrections, "corrected_at")

    with scratch_scope(warehouse.spark):
        new_corrections = materialize(
            deduplicate_corrections(incoming_corrections).join(
                read_pruned(corrections_table, incoming_corrections),
                "correction_id",
                "left_anti",
            )
        )
        corrected_ids = new_corrections.select("order_id").distinct()
        orders_to_correct = prefilter_by_key(
            ledger.read(), new_corrections, "order_id"
        ).join(corrected_ids, "order_id")
        stale_orders = orders_to_correct.unionByName(
            find_stale_due_dates(warehouse, calendar)
        ).distinct()
        affected_orders = materialize(
            _find_new_orders(warehouse, incoming_orders).unionByName(stale_orders)
        )
        corrected_orders = correct_payments(
            affected_orders,
            read_pruned(corrections_table, affected_orders).unionByName(
                new_corrections
            ),
        )
        changes = materialize(corrected_orders.drop("was_corrected"))
        revisions = _diff_against_stored(
            warehouse, revisions_for(warehouse, changes, changes, calendar)
        )

        _log_changes(warehouse, revisions, run_date)
        replace_rows(
            ledger, old=revisions.where("was_stored"), new=revisions.drop("was_stored")
        )
        corrections_table.append(new_corrections)
    return warehouse.table(LEDGER_CHANGES_TABLE).read([run_date])


def _find_new_orders(warehouse: Warehouse, incoming_orders: DataFrame) -> DataFrame:
    """Return the deduplicated orders not yet in the ledger, shuffling only the ids of the rest."""
    if not warehouse.ledger.partitions():
        return deduplicate_orders(incoming_orders)
    stored_ids = read_pruned(warehouse.ledger, incoming_orders).select("order_id")
    new_ids = materialize(
        incoming_orders.select("order_id").join(stored_ids, "order_id", "left_anti")
    )
    candidates = deduplicate_orders(
        prefilter_by_key(incoming_orders, new_ids, "order_id")
    )
    return candidates.join(
        prefilter_by_key(stored_ids, new_ids, "order_id"), "order_id", "left_anti"
    )


def _diff_against_stored(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are new or changed, with a ``was_stored`` flag."""
    candidates = prefilter_by_key(read_pruned(warehouse.ledger, df), df, "order_id")
    stored_values = candidates.select(
        "order_id", F.struct(*_LOGGED_COLUMNS).alias("old")
    )
    return materialize(
        df.join(stored_values, "order_id", "left")
        .where(~F.struct(*_LOGGED_COLUMNS).eqNullSafe(F.col("old")))
        .select(*df.columns, F.col("old").isNotNull().alias("was_stored"))
    )


def _log_changes(warehouse: Warehouse, revisions: DataFrame, run_date: date) -> None:
    """Upsert change log entries. An insert logged by an earlier attempt of this run stays an insert."""
    change_log = warehouse.table(LEDGER_CHANGES_TABLE).create_if_missing().pinned()
    existing_entries = change_log.read([run_date]).select("order_id", "change_type")
    change_type = F.coalesce(
        "change_type", F.when(F.col("was_stored"), "update").otherwise("insert")
    )
    entries = revisions.join(existing_entries, "order_id", "left").select(
        F.lit(run_date).alias("run_date"),
        "order_id",
        change_type.alias("change_type"),
        *_LOGGED_COLUMNS,
    )
    upsert(change_log, entries)
