"""Predefined queries that run a streaming job on all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.standing import load_inputs, build_warehouse_with_ledger
from duebook.sources.extracts import Extracts
from duebook.sources.warehouse import Warehouse
from duebook.streaming import corrections, orders, totals


def stream_payment_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest correction and correction count for each corrected order."""
    warehouse = Warehouse.temporary(spark)
    corrections.stream_payment_corrections(
        warehouse, Extracts(spark, folder)
    ).awaitTermination()
    return warehouse.read("corrected_payments")


def stream_overdue_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late payments after processing the entire corrections stream."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    corrections.stream_overdue_payments(warehouse, inputs.extracts).awaitTermination()
    return warehouse.read("late_payments")


def stream_order_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term and due date quoted for each valid order entry."""
    inputs = load_inputs(spark, folder)
    warehouse = build_warehouse_with_ledger(inputs)
    orders.stream_order_terms(
        warehouse, inputs.extracts, inputs.calendar
    ).awaitTermination()
    return warehouse.read("order_quotes")


def stream_ledger_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger built incrementally from the order stream."""
    inputs = load_inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    orders.stream_ledger_upkeep(
        warehouse, inputs.extracts, inputs.calendar
    ).awaitTermination()
    return warehouse.read_ledger()


def stream_daily_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order count, value and late-arriving entries per order date and territory."""
    warehouse = Warehouse.temporary(spark)
    totals.stream_daily_order_value(
        warehouse, Extracts(spark, folder)
    ).awaitTermination()
    return warehouse.read("daily_order_value")


def stream_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line count, quantity and value per product and quarter from two joined streams."""
    warehouse = Warehouse.temporary(spark)
    totals.stream_product_totals(warehouse, Extracts(spark, folder)).awaitTermination()
    return warehouse.read("quarterly_product_totals")
