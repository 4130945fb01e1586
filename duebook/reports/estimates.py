"""Approximate aggregations using bounded-memory sketches, and stratified audit sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import quarter_index
from duebook.functions.money import divide_integral
from duebook.functions.payments import days_late, is_late, order_quarter
from duebook.operators.orders import join_order_lines, order_items
from duebook.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use far less memory.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with M slots has a count error of at most 3.5 / M of all items.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCH_MERGE_GROUPS = 256
_SAMPLE_BUCKET_BITS = 10


def approx_product_buyers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers and orders per product.

    Order counts are exact because lines are deduplicated by order and product before the join.
    """
    return (
        join_order_lines(orders, order_items(lines))
        .groupBy("product_id")
        .agg(
            F.hll_sketch_estimate(_distinct_sketch("customer_id")).alias(
                "approx_customers"
            ),
            F.count("*").alias("approx_orders"),
        )
    )


def approx_late_payers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct late payers per territory for each quarter and its trailing year."""
    territory_window = Window.partitionBy("territory_id").orderBy(
        quarter_index("quarter_start")
    )
    trailing_year_sketch = F.hll_union_agg("payers").over(
        territory_window.rangeBetween(-3, 0)
    )
    return (
        ledger.where(is_late())
        .groupBy("territory_id", order_quarter())
        .agg(_distinct_sketch("customer_id").alias("payers"))
        .select(
            "territory_id",
            "quarter_start",
            F.hll_sketch_estimate("payers").alias("quarter_customers"),
            F.hll_sketch_estimate(trailing_year_sketch).alias("year_customers"),
        )
    )


def approx_overdue_quantiles(
    ledger: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of days late and, independently, of late amounts, per quarter and term.

    Each result is a value that occurs in the group. The sketch stores doubles, so a second
    aggregation selects, by rank, one of the exact decimal amounts that round to the estimate.
    """
    group_keys = ["quarter_start", "term_days"]
    fractions = [percent / 100 for percent in percents]
    late_orders = materialize(
        ledger.where(is_late()).select(
            order_quarter(), "term_days", days_late().alias("days"), "total_due"
        )
    )
    amount_double = F.col("total_due").cast("double")
    estimate = F.col("estimate")
    quantiles = F.arrays_zip(
        F.lit(list(percents)).alias("pct"), "overdue_days", "estimate"
    )
    estimates = (
        late_orders.groupBy(*group_keys)
        .agg(
            F.count("*").alias("late_orders"),
            F.percentile_approx("days", fractions, _QUANTILE_ACCURACY).alias(
                "overdue_days"
            ),
            F.percentile_approx(amount_double, fractions, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(*group_keys, "late_orders", F.inline(quantiles))
    )
    output_keys = [*group_keys, "pct", "late_orders", "overdue_days"]
    rank = F.sum("count").over(Window.partitionBy(*output_keys).orderBy("amount"))
    candidate = F.when(
        F.col("rank") * 100 >= F.col("late_orders") * F.col("pct"), F.col("amount")
    )
    # The broadcast is bounded at one row per quarter, term and percentile. Amounts below the
    # estimate are counted together under a null key.
    return (
        late_orders.join(F.broadcast(estimates), group_keys)
        .where(amount_double <= estimate)
        .groupBy(
            *output_keys,
            F.when(amount_double == estimate, F.col("total_due")).alias("amount"),
        )
        .count()
        .withColumn("rank", rank)
        .groupBy(*output_keys)
        .agg(F.coalesce(F.min(candidate), F.max("amount")).alias("total_due"))
    )


def approx_frequent_products(
    orders: DataFrame, lines: DataFrame, share: float = 0.001, tolerance: float = 0.0001
) -> DataFrame:
    """Return products on at least ``share`` of a quarter's lines, with estimated line counts.

    The count error is at most ``tolerance`` of the quarter's lines. There are no false negatives,
    but products up to twice the tolerance below ``share`` may appear as false positives.
    """
    threshold = share - tolerance
    top_k = math.ceil(1 / (threshold - tolerance))
    sketch_size = max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / tolerance))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), F.lit(sketch_size)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(sketch_size)
    )
    top_products = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    # Merge in two stages so that no single task receives every partial sketch.
    return (
        join_order_lines(orders, lines)
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy(order_quarter(), "merger")
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .groupBy("quarter_start")
        .agg(F.sum("lines").alias("quarter_lines"), merged_sketch.alias("sketch"))
        .select("*", F.inline(top_products).alias("product_id", "approx_lines"))
        .where(F.col("approx_lines") >= F.col("quarter_lines") * threshold)
        .select("quarter_start", "product_id", "quarter_lines", "approx_lines")
    )


def audit_sample_orders(
    ledger: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of orders, stratified by quarter and term.

    A stratum of ``n`` orders contributes the ``ceil(n / one_in)`` with the lowest hashes. Orders
    are first counted per hash bucket, so only contributing buckets are sorted, each independently.
    """
    stratum_keys = ["quarter_start", "term_days"]
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    orders = ledger.select(
        "order_id", order_quarter(), "term_days", "order_date", "due_date"
    )
    bucketed = materialize(orders).withColumn(
        "bucket", F.shiftright(order_hash, 64 - _SAMPLE_BUCKET_BITS)
    )

    stratum_window = Window.partitionBy(*stratum_keys)
    sample_size = divide_integral(F.col("stratum_orders") + one_in - 1, F.lit(one_in))
    sample_buckets = (
        bucketed.groupBy(*stratum_keys, "bucket")
        .count()
        .withColumn("stratum_orders", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .where(F.col("ahead") < sample_size)
    )
    bucket_window = Window.partitionBy(*stratum_keys, "bucket").orderBy(
        order_hash, "order_id"
    )
    # The broadcast is bounded by the number of quarters, terms and hash buckets.
    return (
        bucketed.join(F.broadcast(sample_buckets), [*stratum_keys, "bucket"])
        .withColumn("place", F.col("ahead") + F.row_number().over(bucket_window))
        .where(F.col("place") <= sample_size)
        .select(*orders.columns, "stratum_orders")
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _HLL_BITS)
