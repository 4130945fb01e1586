"""Streaming jobs that assign payment terms and due dates to incoming orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import add_quarters, quarter_start
from duebook.operators.calendar import BusinessCalendar, with_business_due_dates
from duebook.operators.entries import invalid_entries, valid_entries
from duebook.operators.joins import join_skewed
from duebook.operators.loading import load_orders
from duebook.operators.orders import deduplicate_orders
from duebook.operators.terms import assign_terms
from duebook.plans.ledger import publish_ledger
from duebook.plans.revisions import add_orders, complete_ledger
from duebook.sources.extracts import Extracts
from duebook.sources.merges import insert_new
from duebook.sources.warehouse import Warehouse
from duebook.streaming.batches import start_job


def stream_ledger_upkeep(
    warehouse: Warehouse,
    extracts: Extracts,
    calendar: BusinessCalendar,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ledger to match a full rebuild from all orders received.

    A backdated order updates its customer's later terms and due dates in the same commit. Orders
    that were loaded without terms are backfilled at startup.
    """
    warehouse.ledger.create_if_missing()
    complete_ledger(warehouse, calendar)

    def process_batch(batch_df: DataFrame) -> None:
        pinned_warehouse = warehouse.pin_ledger()
        if pinned_warehouse.ledger.partitions():
            add_orders(pinned_warehouse, deduplicate_orders(batch_df), calendar)
        else:
            publish_ledger(pinned_warehouse, batch_df, calendar)

    stream_df = load_orders(extracts.stream("sales_orders"))
    return start_job(warehouse, "ledger", stream_df, process_batch, every)


def stream_order_terms(
    warehouse: Warehouse,
    extracts: Extracts,
    calendar: BusinessCalendar,
    every: str | None = None,
) -> StreamingQuery:
    """Append a term and due date to ``order_quotes`` exactly once per valid order entry.

    Payment history comes only from the stored ledger, so entries do not affect each other. Invalid
    entries are written to ``unquoted_entries`` with the rejection reason.
    """
    quotes_table = warehouse.table("order_quotes").create_if_missing()
    unquoted_table = warehouse.table("unquoted_entries").create_if_missing()

    def process_batch(batch_df: DataFrame) -> None:
        insert_new(unquoted_table, invalid_entries(batch_df))
        insert_new(
            quotes_table, _quote_terms(valid_entries(batch_df), warehouse, calendar)
        )

    return start_job(
        warehouse,
        "order_quotes",
        extracts.stream("order_entries"),
        process_batch,
        every,
    )


def _quote_terms(
    entries_df: DataFrame, warehouse: Warehouse, calendar: BusinessCalendar
) -> DataFrame:
    """Compute terms and due dates, reading only the ledger quarter preceding each entry."""
    prev_quarters_df = entries_df.select(
        add_quarters(quarter_start("order_date"), -1).alias("order_date")
    )
    ledger_df = warehouse.ledger.read(warehouse.ledger.partitions_of(prev_quarters_df))
    history_df = join_skewed(
        ledger_df, entries_df.select("customer_id").distinct(), "customer_id"
    )
    return with_business_due_dates(
        assign_terms(entries_df, history_df), calendar
    ).select("entry_id", "customer_id", "order_date", "term_days", "due_date")
