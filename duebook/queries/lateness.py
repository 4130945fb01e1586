"""Predefined queries for late payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.queries.standing import CUSTOMER_PERIOD, OVERDUE_PERIOD, load_inputs
from duebook.reports import lateness


def overdue_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders in the overdue report's period that were paid late, with days late."""
    return lateness.overdue_payments(load_inputs(spark, folder).ledger, OVERDUE_PERIOD)


def business_days_late(spark: SparkSession, folder: str) -> DataFrame:
    """Return each late payment with its delay in calendar days and business days."""
    inputs = load_inputs(spark, folder)
    return lateness.business_days_late(inputs.ledger, inputs.calendar)


def customer_overdue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late payment frequency and severity for each customer in the customer report."""
    return lateness.customer_overdue_summary(
        load_inputs(spark, folder).ledger, CUSTOMER_PERIOD
    )


def late_payment_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive late payments."""
    return lateness.late_payment_streaks(load_inputs(spark, folder).ledger)


def customer_lateness_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trend in payment delay per customer, in days per year."""
    return lateness.customer_lateness_trend(load_inputs(spark, folder).ledger)


def territory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up quarterly sales, extended terms and late payments by territory, country and total."""
    inputs = load_inputs(spark, folder)
    return lateness.territory_rollup(inputs.ledger, inputs.territories)
