"""Sort orders for reports, whether newly computed or read from storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_report_order() -> list[Column]:
    """Sort by customer, with the summary row first and then products by descending quantity."""
    return _rollup_sort_order("customer_id", "product_id")


def product_report_order() -> list[Column]:
    """Sort by product, with the summary row first and then customers by descending quantity."""
    return _rollup_sort_order("product_id", "customer_id")


def busiest_first() -> list[Column]:
    """Sort customers by descending order count."""
    return [F.desc("order_count"), F.asc("customer_id")]


def _rollup_sort_order(group_key: str, detail_key: str) -> list[Column]:
    return [
        F.asc(group_key),
        F.col(detail_key).isNotNull(),
        F.desc_nulls_last("order_qty"),
        F.asc(detail_key),
    ]
