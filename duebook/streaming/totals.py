"""Streaming sales aggregations that count each order and line exactly once, including late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.payments import order_quarter
from duebook.operators.joins import join_skewed
from duebook.operators.loading import load_orders
from duebook.operators.orders import distinct_lines
from duebook.sources.extracts import Extracts
from duebook.sources.merges import insert_new, read_pruned
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Warehouse
from duebook.streaming.batches import aggregate_exactly_once, start_job


def stream_daily_order_value(
    warehouse: Warehouse, extracts: Extracts, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_order_value``: order count and value per day and territory.

    An order entered late is attributed to its order date and also counted in ``late_entries``.
    """
    seen_table = warehouse.table("state/seen_orders")
    totals_table = warehouse.table("daily_order_value").create_if_missing()
    order_day = F.col("order_date").cast("date")
    order_metrics_df = extracts.stream("sales_orders").select(
        "order_id",
        order_day.alias("order_day"),
        "territory_id",
        F.lit(1).cast("bigint").alias("order_count"),
        F.col("total_due").alias("orders_value"),
        (F.col("entered_at").cast("date") > order_day)
        .cast("bigint")
        .alias("late_entries"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        aggregate_exactly_once(
            batch_df.dropDuplicates(["order_id"]), seen_table, totals_table
        )

    return start_job(
        warehouse, "daily_order_value", order_metrics_df, process_batch, every
    )


def stream_product_totals(
    warehouse: Warehouse, extracts: Extracts, every: str | None = None
) -> StreamingQuery:
    """Maintain ``quarterly_product_totals`` from the order and order line streams.

    A line is aggregated as soon as both it and its order have arrived. Unmatched lines are
    buffered with no timeout.
    """
    quarters_table = warehouse.table("state/order_quarters")
    buffer_table = warehouse.table("state/waiting_lines").create_if_missing()
    seen_table = warehouse.table("state/seen_lines")
    totals_table = warehouse.table("quarterly_product_totals").create_if_missing()
    orders_df = load_orders(extracts.stream("sales_orders")).select(
        "order_id", order_quarter()
    )
    lines_df = extracts.stream("order_lines").select(
        "line_id",
        "order_id",
        "product_id",
        F.col("order_qty").cast("bigint").alias("total_qty"),
        F.col("line_total").alias("total_value"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_line = F.col("line_id").isNotNull()
        insert_new(
            quarters_table,
            batch_df.where(~is_line).select(*orders_df.columns).distinct(),
        )
        partitions = buffer_table.partitions_of(batch_df)
        new_lines_df = batch_df.where(is_line).select(*lines_df.columns)
        pending_df = distinct_lines(new_lines_df.union(buffer_table.read(partitions)))
        joined_df = materialize(
            join_skewed(
                pending_df, read_pruned(quarters_table, batch_df), "order_id", "left"
            )
        )

        has_order = F.col("quarter_start").isNotNull()
        matched_df = joined_df.where(has_order).withColumn(
            "line_count", F.lit(1).cast("bigint")
        )
        aggregate_exactly_once(matched_df.drop("order_id"), seen_table, totals_table)
        # Remove matched lines from the buffer last, so an earlier failure cannot lose them.
        buffer_table.replace_partitions(
            joined_df.where(~has_order).drop("quarter_start"), partitions
        )

    combined_df = lines_df.unionByName(orders_df, allowMissingColumns=True)
    return start_job(
        warehouse, "quarterly_product_totals", combined_df, process_batch, every
    )
