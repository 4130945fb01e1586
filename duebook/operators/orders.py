"""Filters, joins and deduplication of orders and order lines, used by the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.ordering import busiest_first
from duebook.operators.joins import join_skewed
from duebook.periods import Period


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order.

    Rows with the same ``order_id`` are exact duplicates. Adding customer and date to the key does
    not change the result, but enables predicate pushdown on them while preserving column pruning.
    """
    return orders.dropDuplicates(["order_id", "customer_id", "order_date"])


def orders_in_period(orders: DataFrame, period: Period) -> DataFrame:
    """Return the orders placed in ``period``."""
    return orders.where(period.contains("order_date"))


def mark_matured(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the orders placed in ``period``, with ``is_matured`` true if due by its end."""
    is_matured = Period(end=period.end).contains("due_date")
    return orders_in_period(ledger, period).withColumn("is_matured", is_matured)


def matured_orders(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the orders placed in ``period`` and due by its end."""
    return mark_matured(ledger, period).where("is_matured").drop("is_matured")


def customer_orders(ledger: DataFrame, customer_id: int | None) -> DataFrame:
    """Return all orders for a customer, or no rows if ``customer_id`` is ``None``."""
    return ledger.where(F.col("customer_id") == F.lit(customer_id))


def orders_per_customer(orders: DataFrame, before: date) -> DataFrame:
    """Count each customer's orders placed strictly earlier than ``before``, highest count first."""
    return (
        orders.where(F.col("order_date") < before)
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"))
        .orderBy(*busiest_first())
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. As in ``deduplicate_orders``, the extra keys only help the optimizer."""
    return lines.dropDuplicates(["line_id", "order_id", "product_id"])


def order_items(lines: DataFrame) -> DataFrame:
    """Return the distinct (``order_id``, ``product_id``) pairs."""
    return lines.select("order_id", "product_id").distinct()


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join order lines to their orders on ``order_id``."""
    return join_skewed(lines, orders, "order_id")


def lines_in_period(orders: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """Join the orders placed in ``period`` to their lines."""
    return join_order_lines(
        orders_in_period(orders, period),
        prune_lines_by_order_range(orders, lines, period),
    )


def prune_lines_by_order_range(
    orders: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Filter lines to the min/max order ID range of ``period``; lines outside it cannot match.

    Lines have no date column, but when IDs increase over time the scan can skip most of the table.
    """
    period_orders = orders_in_period(orders, period)
    min_id, max_id = period_orders.agg(F.min("order_id"), F.max("order_id")).first()
    return lines.where(F.col("order_id").between(F.lit(min_id), F.lit(max_id)))


def product_names(products: DataFrame) -> DataFrame:
    """Return the distinct (``product_id``, ``product_name``) pairs."""
    return products.select("product_id", "product_name").distinct()
