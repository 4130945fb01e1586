"""Denormalized sales fact table with one row per order line, for analysis without joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import MONEY, prorate
from duebook.operators.customers import with_home_territory
from duebook.operators.joins import join_skewed
from duebook.operators.orders import distinct_lines, product_names
from duebook.sources.scratch import materialize

# Large orders are split by line id range into at most _BLOCKS blocks to limit skew.
# Every other order is a single block.
_BLOCK_ID_BITS, _BLOCKS = 10, 4096
_BLOCK_KEYS = ["order_id", "block"]
# Small and large orders use the same line sort order, so both paths produce the same allocations.
_LINE_SORT_KEYS = ["id_block", "line_id"]


def sales_facts(
    ledger: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    skew_threshold: int = 10_000,
) -> DataFrame:
    """Return one row per ledger order line, enriched with order, product and territory columns.

    ``billed_value`` prorates the order total, including tax and freight, across its lines by
    absolute ``line_total``, or equally if all are zero or null. Truncation is applied to the
    running total, so each line's error is below the smallest money unit and the sum is exact.

    ``lines`` may contain duplicates. Products are joined first and orders last to avoid shuffling
    wide rows. Orders with more than ``skew_threshold`` rows are treated as large, which affects
    only how the work is partitioned.
    """
    measures = {"weight": F.abs(F.zeroifnull("line_total")), "count": F.lit(1)}
    lines = lines.select("line_id", "order_id", "product_id", "order_qty", "line_total")
    small_order_lines, large_order_lines = _assign_blocks(lines, skew_threshold)
    block_sums = materialize(_compute_block_sums(large_order_lines, measures))
    orders = with_home_territory(ledger, customers).join(block_sums, "order_id", "left")
    orders = orders.withColumn("block", F.zeroifnull("block"))

    all_lines = small_order_lines.unionByName(large_order_lines)
    enriched = join_skewed(all_lines, product_names(products), "product_id", "left")
    running_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*_LINE_SORT_KEYS)
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = enriched.repartition(*_BLOCK_KEYS).withColumn("id_block", _id_block())
    lines_with_sums = _deduplicate_within_block(partitioned).select(
        "*",
        *(
            F.sum(col).over(running_window).alias(f"{name}_so_far")
            for name, col in measures.items()
        ),
        *(
            F.sum(col).over(block_window).alias(f"{name}_of_block")
            for name, col in measures.items()
        ),
    )

    def allocate_by(name: str) -> Column:
        weight = measures[name]
        sums = F.col(name)
        total = F.col("total_due")
        cumulative = F.zeroifnull(sums.before) + F.col(f"{name}_so_far")
        order_sum = F.coalesce(sums.whole, f"{name}_of_block")
        return prorate(total, cumulative, order_sum) - prorate(
            total, cumulative - weight, order_sum
        )

    billed_value = F.coalesce(allocate_by("weight"), allocate_by("count")).cast(MONEY)
    allocated = lines_with_sums.join(orders, _BLOCK_KEYS).withColumn(
        "billed_value", billed_value
    )
    return allocated.select(
        "line_id",
        "order_id",
        "customer_id",
        "home_territory_id",
        "product_id",
        "product_name",
        "order_date",
        "term_days",
        "due_date",
        "paid_date",
        "order_qty",
        "line_total",
        "billed_value",
    )


def _assign_blocks(
    lines: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return small-order lines and deduplicated large-order lines, each with a ``block`` column.

    Duplicates count toward order size, so heavily duplicated lines are collapsed before a shuffle.
    """
    line_counts = lines.groupBy("order_id").count()
    large_ids = materialize(
        line_counts.where(F.col("count") > skew_threshold).select("order_id")
    )
    default_block = F.lit(0).cast("bigint")
    small_order_lines = join_skewed(
        lines, large_ids, "order_id", "left_anti"
    ).withColumn("block", default_block)
    large_order_lines = distinct_lines(join_skewed(lines, large_ids, "order_id"))
    return small_order_lines, materialize(
        large_order_lines.withColumn("block", _id_block())
    )


def _id_block() -> Column:
    return F.pmod(F.shiftright("line_id", _BLOCK_ID_BITS), F.lit(_BLOCKS))


def _compute_block_sums(lines: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sum each measure over a block's preceding blocks (``before``) and its order (``whole``)."""
    blocks = lines.groupBy(*_BLOCK_KEYS).agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    order_window = Window.partitionBy("order_id")
    for name in measures:
        prefix_sum = F.sum(name).over(order_window.orderBy("block")) - F.col(name)
        sums = F.struct(
            prefix_sum.alias("before"), F.sum(name).over(order_window).alias("whole")
        )
        blocks = blocks.withColumn(name, sums)
    return blocks


def _deduplicate_within_block(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. Duplicates sort together within a block, so no extra shuffle is needed."""
    keys = (*_LINE_SORT_KEYS, "product_id")
    previous_key = F.lag(F.struct(*keys)).over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy(*keys)
    )
    flagged = lines.withColumn("_is_copy", F.struct(*keys).eqNullSafe(previous_key))
    return flagged.where(~F.col("_is_copy")).drop("_is_copy")
