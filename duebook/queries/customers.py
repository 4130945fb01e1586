"""Predefined queries for the customer report and its components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.standing import CUSTOMER_PERIOD, load_inputs
from duebook.reports import customers


def customer_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer report: value, order count and receivable index, then products bought."""
    inputs = load_inputs(spark, folder)
    return customers.customer_statistics(
        inputs.ledger, inputs.spread_lines, inputs.products, CUSTOMER_PERIOD
    )


def customer_statistics_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legacy customer report, where join fan-out inflates the value and order count."""
    inputs = load_inputs(spark, folder)
    return customers.customer_statistics(
        inputs.ledger,
        inputs.spread_lines,
        inputs.products,
        CUSTOMER_PERIOD,
        fanout=True,
    )


def customer_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary rows of the customer report."""
    return customers.customer_receivables(
        load_inputs(spark, folder).ledger, CUSTOMER_PERIOD
    )


def customer_product_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail rows of the customer report."""
    inputs = load_inputs(spark, folder)
    return customers.customer_product_quantities(
        inputs.ledger, inputs.spread_lines, inputs.products, CUSTOMER_PERIOD
    )


def order_receivable_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's contribution to its customer's receivable index."""
    return customers.order_receivable_weights(
        load_inputs(spark, folder).ledger, CUSTOMER_PERIOD
    )


def top_products_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's three most purchased products, including ties."""
    inputs = load_inputs(spark, folder)
    return customers.top_products_per_customer(
        inputs.ledger, inputs.spread_lines, inputs.products, CUSTOMER_PERIOD
    )


def rolling_receivable_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing-year receivable index per customer and quarter."""
    return customers.rolling_receivable_index(load_inputs(spark, folder).ledger)
