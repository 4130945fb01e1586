"""Predefined queries for approximate aggregations and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.standing import load_inputs
from duebook.reports import estimates


def approx_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct customer and order counts per product."""
    inputs = load_inputs(spark, folder)
    return estimates.approx_product_buyers(inputs.orders, inputs.lines)


def approx_late_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of late-paying customers per territory, quarter and trailing year."""
    return estimates.approx_late_payers(load_inputs(spark, folder).ledger)


def approx_overdue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of days late and late amounts, per quarter and term."""
    return estimates.approx_overdue_quantiles(load_inputs(spark, folder).ledger)


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products that appear on at least 0.1% of each quarter's order lines."""
    inputs = load_inputs(spark, folder)
    return estimates.approx_frequent_products(inputs.orders, inputs.lines)


def audit_sample_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic 1% sample of orders for manual audit, stratified by quarter and term."""
    return estimates.audit_sample_orders(load_inputs(spark, folder).ledger)
