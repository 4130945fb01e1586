"""Streaming jobs that consume payment corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.payments import days_late, is_late
from duebook.operators.corrections import correct_payments, deduplicate_corrections
from duebook.sources.extracts import Extracts
from duebook.sources.merges import append_aggregates, read_pruned
from duebook.sources.tables import StoredTable
from duebook.sources.warehouse import Warehouse
from duebook.streaming.batches import aggregate_exactly_once, start_job


def stream_payment_corrections(
    warehouse: Warehouse, extracts: Extracts, every: str | None = None
) -> StreamingQuery:
    """Maintain ``corrected_payments``: the latest correction and correction count per order.

    An out-of-order correction is counted but does not overwrite a newer one.
    """
    seen_table = warehouse.table("state/seen_corrections")
    corrected_table = warehouse.table("corrected_payments").create_if_missing()

    def process_batch(batch_df: DataFrame) -> None:
        corrections_df = batch_df.withColumn(
            "correction_count", F.lit(1).cast("bigint")
        )
        aggregate_exactly_once(
            deduplicate_corrections(corrections_df), seen_table, corrected_table
        )

    stream_df = extracts.stream("payment_corrections")
    return start_job(warehouse, "corrected_payments", stream_df, process_batch, every)


def stream_overdue_payments(
    warehouse: Warehouse, extracts: Extracts, every: str | None = None
) -> StreamingQuery:
    """Maintain ``late_payments`` as corrections insert, update and delete its rows.

    The table is synced with the stored ledger at startup and before each micro-batch. This picks up
    orders that other jobs inserted or updated, along with corrections that arrived before those
    orders. This job never changes a due date.
    """
    view = _LatePaymentsView(warehouse)
    view.take_in_ledger()

    def process_batch(batch_df: DataFrame) -> None:
        view.take_in_ledger()
        view.take_in_corrections(batch_df)

    stream_df = extracts.stream("payment_corrections")
    return start_job(warehouse, "late_payments", stream_df, process_batch, every)


class _LatePaymentsView:
    """Materialized view of late payments, with state keyed by order id to avoid full ledger scans.

    The view is written last, and the same commit records the ledger version it reflects.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._ledger = warehouse.ledger
        self._corrections = warehouse.table(
            "state/latest_corrections"
        ).create_if_missing()
        self._orders = warehouse.table("state/due_dates")
        self._listed = warehouse.table("late_payments")

    def take_in_ledger(self) -> None:
        """Sync with the ledger, reading only files written since the last processed version."""
        ledger = self._ledger.pinned()
        last_processed = int(self._listed.latest().progress or 0)
        version = ledger.latest().version
        if last_processed and last_processed == version:
            return
        compare_cols = ["order_id", "customer_id", "due_date", "paid_date"]
        new_df = ledger.read(written_after=last_processed).select(*compare_cols)
        revision = F.lit(version).cast("bigint")
        if ledger.latest().keeps_nothing_of(last_processed):
            self._orders.replace(new_df.withColumn("revision", revision))
            self._listed.replace(self._entries(new_df, new_df).dropna(), str(version))
        else:
            changed_df = new_df.subtract(
                read_pruned(self._orders, new_df).select(*compare_cols)
            )
            self._orders.append(changed_df.withColumn("revision", revision))
            pending_df = read_pruned(self._orders, new_df).where(
                F.col("revision") > last_processed
            )
            self._listed.append(self._entries(pending_df, new_df), str(version))

    def take_in_corrections(self, batch_df: DataFrame) -> None:
        """Store the corrections in ``batch_df`` and append a view row per known order in it."""
        append_aggregates(self._corrections, batch_df)
        affected_df = _lookup_by_order_id(self._orders, batch_df)
        self._listed.append(
            self._entries(affected_df, batch_df), self._listed.latest().progress
        )

    def _entries(self, orders_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return correct_payments(
            orders_df, _lookup_by_order_id(self._corrections, keys_df)
        ).select(
            "customer_id",
            "order_id",
            F.when(is_late(), days_late()).alias("overdue_days"),
            F.lit(self._listed.latest().version + 1).cast("bigint").alias("revision"),
        )


def _lookup_by_order_id(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose order id is in ``keys_df``.

    For a small key set, Spark pushes the semi join below the merge-on-read aggregation.
    """
    order_ids_df = keys_df.select("order_id").distinct()
    return read_pruned(table, keys_df).join(order_ids_df, "order_id", "left_semi")
