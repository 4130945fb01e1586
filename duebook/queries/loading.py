"""Predefined queries for loading the sales tables and preparing order entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import loading
from duebook.operators.entries import resolve_order_dates
from duebook.operators.orders import deduplicate_orders
from duebook.plans import load, publishing, rebuild
from duebook.queries.standing import (
    CUSTOMER_PERIOD,
    OVERDUE_PERIOD,
    PRODUCT_PERIOD,
    TERM_PERIOD,
    load_inputs,
)
from duebook.sources.warehouse import Warehouse


def rebuild_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five standard reports from the extracts and return their row counts."""
    return rebuild.rebuild_and_report(
        Warehouse.temporary(spark),
        load_inputs(spark, folder).tables,
        TERM_PERIOD,
        OVERDUE_PERIOD,
        CUSTOMER_PERIOD,
        PRODUCT_PERIOD,
    )


def load_sales_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six tables and return the input, duplicate, rejected and loaded row counts."""
    return load.load_sales_schema(
        Warehouse.temporary(spark), load_inputs(spark, folder).tables
    )


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products accepted by the load."""
    return load.accepted_rows("products", load_inputs(spark, folder).products)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer versions accepted by the load."""
    return load.accepted_rows("customers", load_inputs(spark, folder).customers)


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders accepted by the load, before terms and due dates are assigned."""
    return load.accepted_rows(
        "sales_orders", load_inputs(spark, folder).extracts.read("sales_orders")
    )


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines accepted by the load."""
    return load.accepted_rows(
        "order_lines", load_inputs(spark, folder).extracts.read("order_lines")
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the deduplicated order lines, the largest table, and run a full table scan."""
    warehouse = Warehouse.temporary(spark)
    publishing.publish_tables(
        warehouse, {"order_lines": load_inputs(spark, folder).spread_lines}
    )
    return publishing.scan_table(warehouse, "order_lines")


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all incoming customer versions and return the current record for each customer."""
    versions = load_inputs(spark, folder).customer_versions
    return load.upsert_customers(Warehouse.temporary(spark), versions)


def derive_paid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's paid date, imputing a date near the source due date where missing."""
    imputed_orders = loading.derive_paid_dates(
        deduplicate_orders(load_inputs(spark, folder).entered_orders)
    )
    return imputed_orders.select(
        "order_id", "source_due_date", "paid_date", "was_filled"
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's order id, generating one above the current maximum where missing."""
    inputs = load_inputs(spark, folder)
    entries = inputs.entries.select("entry_id", "order_id").distinct()
    return loading.assign_surrogate_keys(
        entries, "order_id", "entry_id", [inputs.delivered_orders]
    )


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each entry's order date and its status: given, defaulted, missing or invalid."""
    resolved_entries = resolve_order_dates(load_inputs(spark, folder).entries)
    return resolved_entries.select("entry_id", "order_date", "date_status").distinct()
