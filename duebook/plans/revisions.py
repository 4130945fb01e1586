"""Jobs that merge order-level changes into the stored ledger and recompute dependent rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.calendar import BusinessCalendar
from duebook.operators.corrections import corrected_rows
from duebook.operators.entries import invalid_entries, latest_entries, valid_entries
from duebook.operators.loading import assign_surrogate_keys
from duebook.operators.updates import revised_rows
from duebook.periods import Period
from duebook.sources.merges import insert_new, read_pruned, replace_rows, upsert
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse


def store_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Apply corrections to stored paid dates, leaving terms and due dates unchanged."""
    warehouse = warehouse.pin_ledger()
    corrected_orders = corrected_rows(warehouse.ledger.read(), corrections)
    upsert(
        warehouse.ledger,
        materialize(corrected_orders.where("is_changed").drop("is_changed")),
    )


def correct_and_backfill(
    warehouse: Warehouse, corrections: DataFrame, calendar: BusinessCalendar
) -> None:
    """Apply corrections to stored paid dates and backfill all downstream terms and due dates."""
    warehouse = warehouse.pin_ledger()
    corrected_orders = materialize(corrected_rows(warehouse.ledger.read(), corrections))
    changes = corrected_orders.where("is_changed").drop("is_changed")
    upsert(
        warehouse.ledger, revisions_for(warehouse, changes, corrected_orders, calendar)
    )


def upsert_orders(
    warehouse: Warehouse, changes: DataFrame, calendar: BusinessCalendar
) -> None:
    """Upsert the already deduplicated orders in ``changes`` and recompute the affected terms.

    An update may move an order to another customer or quarter; terms are recomputed for both the
    old and the new one.
    """
    warehouse = warehouse.pin_ledger()
    replaced_orders = materialize(
        warehouse.ledger.read().join(changes, "order_id", "left_semi")
    )
    affected_orders = replaced_orders.unionByName(changes, allowMissingColumns=True)
    revisions = revisions_for(warehouse, changes, affected_orders, calendar)
    dependent_orders = revisions.join(changes, "order_id", "left_anti")
    replace_rows(
        warehouse.ledger,
        old=replaced_orders.unionByName(dependent_orders),
        new=revisions,
    )


def add_orders(
    warehouse: Warehouse, orders: DataFrame, calendar: BusinessCalendar
) -> None:
    """Insert the orders that are not yet in the ledger and recompute downstream terms.

    ``orders`` must be deduplicated. A redelivered order is assumed to be an exact duplicate, so it
    is looked up only in its own quarter's partition. Missing terms and due dates in those
    partitions are backfilled. A partition is rewritten only if one of its existing rows changes.
    """
    warehouse = warehouse.pin_ledger()
    pruned_ledger = read_pruned(warehouse.ledger, orders)
    new_orders = materialize(orders.join(pruned_ledger, "order_id", "left_anti"))
    changes = new_orders.unionByName(
        pruned_ledger.where(_is_missing_term_or_due_date())
    )
    revisions = revisions_for(warehouse, changes, changes, calendar)
    replace_rows(
        warehouse.ledger,
        old=revisions.join(new_orders, "order_id", "left_anti"),
        new=revisions,
    )


def complete_ledger(warehouse: Warehouse, calendar: BusinessCalendar) -> None:
    """Backfill missing terms and due dates in the stored ledger and recompute downstream ones."""
    warehouse = warehouse.pin_ledger()
    incomplete_orders = warehouse.ledger.read().where(_is_missing_term_or_due_date())
    if not incomplete_orders.isEmpty():
        upsert(
            warehouse.ledger,
            revisions_for(warehouse, incomplete_orders, incomplete_orders, calendar),
        )


def merge_order_entries(
    warehouse: Warehouse, entries: DataFrame, calendar: BusinessCalendar
) -> None:
    """Validate order entries, merge them into the stored ledger and recompute the affected terms.

    Invalid entries go to ``rejected_entries``. Valid ones are recorded in ``accepted_entries``
    with their order id before the ledger changes, so a rerun never assigns an entry a second id.
    If an order has multiple entries, the one with the highest ``entry_id`` takes precedence.
    """
    insert_new(warehouse.table("rejected_entries"), invalid_entries(entries))
    validated_entries = valid_entries(entries)
    accepted_table = warehouse.table("accepted_entries").create_if_missing()
    accepted_snapshot = accepted_table.pinned()
    new_entries = validated_entries.join(
        accepted_snapshot.read(), "entry_id", "left_anti"
    )
    existing_id_sources = [warehouse.ledger.read(), accepted_snapshot.read(), entries]
    keyed_entries = assign_surrogate_keys(
        new_entries, "order_id", "entry_id", existing_id_sources
    )
    accepted_snapshot.append(keyed_entries.drop("is_generated"))

    affected_ids = (
        accepted_table.read()
        .join(validated_entries, "entry_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    changes = latest_entries(accepted_table.read()).join(
        affected_ids, "order_id", "left_semi"
    )
    upsert_orders(warehouse, materialize(changes), calendar)


def revisions_for(
    warehouse: Warehouse,
    changes: DataFrame,
    affected_orders: DataFrame,
    calendar: BusinessCalendar,
) -> DataFrame:
    """Return the ledger rows to write for ``changes``, pruning irrelevant quarter partitions."""
    quarters = warehouse.ledger.partitions_of(affected_orders)
    if not quarters:
        return warehouse.ledger.read([])
    stored_ledger = warehouse.read_ledger(Period(min(quarters)).with_history())
    return materialize(revised_rows(stored_ledger, changes, affected_orders, calendar))


def _is_missing_term_or_due_date() -> Column:
    return F.col("term_days").isNull() | F.col("due_date").isNull()
