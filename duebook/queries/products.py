"""Predefined queries for the product report and other order line analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.plans import books
from duebook.queries.standing import EXTRACT_DAY, PRODUCT_PERIOD, load_inputs
from duebook.reports import products
from duebook.sources.warehouse import Warehouse


def product_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product report: averages per line, then quantity and line count per customer."""
    inputs = load_inputs(spark, folder)
    return products.product_statistics(
        inputs.orders, inputs.spread_lines, inputs.products, PRODUCT_PERIOD
    )


def product_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary rows of the product report."""
    inputs = load_inputs(spark, folder)
    return products.product_averages(
        inputs.orders, inputs.spread_lines, inputs.products, PRODUCT_PERIOD
    )


def product_customer_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail rows of the product report."""
    inputs = load_inputs(spark, folder)
    return products.product_customer_quantities(
        inputs.orders, inputs.spread_lines, inputs.products, PRODUCT_PERIOD
    )


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line count, quantity and value per product over the product report's period."""
    inputs = load_inputs(spark, folder)
    return products.product_totals(inputs.orders, inputs.spread_lines, PRODUCT_PERIOD)


def top_customers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top customer by value and by order count for each product sold."""
    inputs = load_inputs(spark, folder)
    return products.top_customers_per_product(
        inputs.orders, inputs.spread_lines, inputs.products, PRODUCT_PERIOD
    )


def product_late_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each product's sales is paid late or unpaid."""
    inputs = load_inputs(spark, folder)
    return products.product_late_exposure(inputs.ledger, inputs.lines, EXTRACT_DAY)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's total against the sum of its lines."""
    inputs = load_inputs(spark, folder)
    return products.order_total_reconciliation(inputs.orders, inputs.spread_lines)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(load_inputs(spark, folder).lines)


def product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that are connected by co-purchases."""
    return products.product_groups(load_inputs(spark, folder).lines)


def publish_sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the denormalized sales fact table, with order totals allocated to lines."""
    inputs = load_inputs(spark, folder)
    return books.publish_sales_facts(
        Warehouse.temporary(spark),
        inputs.ledger,
        inputs.delivered_lines,
        inputs.products,
        inputs.customers,
    )
