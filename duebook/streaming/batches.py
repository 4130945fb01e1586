"""Shared streaming helpers for query startup and exactly-once aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.sources.merges import append_aggregates, insert_new
from duebook.sources.scratch import scratch_scope
from duebook.sources.tables import StoredTable
from duebook.sources.warehouse import Warehouse


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint of job ``name``.

    With a ``trigger_interval`` such as ``"10 minutes"``, the query keeps running. Without one, it
    processes the available data and stops.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def aggregate_exactly_once(
    df: DataFrame, seen_table: StoredTable, agg_table: StoredTable
) -> None:
    """Aggregate into ``agg_table`` the rows of ``df`` whose key is not yet in ``seen_table``.

    ``df`` must already be deduplicated. ``seen_table`` has the columns of ``agg_table``, its own
    key, and ``arrival``: the version that first stored the row. ``agg_table`` commits the last
    processed version atomically with the aggregates, so a failure between the two writes loses no
    data and a replay does not double-count.
    """
    seen_snapshot = seen_table.pinned()
    arrival_version = seen_snapshot.latest().version + 1
    insert_new(
        seen_snapshot, df.withColumn("arrival", F.lit(arrival_version).cast("bigint"))
    )
    seen_table = seen_table.pinned()
    agg_table = agg_table.pinned()
    last_processed = int(agg_table.latest().progress or 0)
    pending_df = seen_table.read(written_after=last_processed).where(
        F.col("arrival") > last_processed
    )
    append_aggregates(agg_table, pending_df, progress=str(seen_table.latest().version))
