"""Predefined queries for accounts receivable."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from duebook.periods import Period
from duebook.plans import books
from duebook.queries.standing import (
    EXTRACT_DAY,
    FIRST_DAY,
    INTEREST_RATE,
    LAST_FEED_DAY,
    REPORTING_DAY,
    load_inputs,
)
from duebook.reports import aging, dunning, receivables
from duebook.sources.warehouse import Warehouse


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each customer's open balance by days past due as of the reporting date."""
    return aging.receivables_aging(load_inputs(spark, folder).ledger, REPORTING_DAY)


def aging_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute aging bucket roll rates for each month end whose next month is in the extract."""
    period = Period(FIRST_DAY, EXTRACT_DAY.replace(day=1) - timedelta(days=1))
    return aging.aging_roll_rates(load_inputs(spark, folder).ledger, period)


def expected_credit_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the provision per aging bucket on the reporting date, at last year's loss rates."""
    return aging.expected_credit_loss(load_inputs(spark, folder).ledger, REPORTING_DAY)


def daily_open_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily open and overdue balances per territory through the extract date."""
    period = Period(FIRST_DAY, EXTRACT_DAY)
    return receivables.daily_open_receivables(load_inputs(spark, folder).ledger, period)


def days_sales_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days sales outstanding (DSO) per territory and month."""
    return receivables.days_sales_outstanding(load_inputs(spark, folder).orders)


def collection_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cash collection curve per monthly order cohort and term."""
    return receivables.collection_curve(load_inputs(spark, folder).ledger, EXTRACT_DAY)


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's invoices and payments with a running balance."""
    return receivables.customer_statements(load_inputs(spark, folder).orders)


def peak_credit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's peak open balance and the date it was reached."""
    return receivables.peak_credit_exposure(load_inputs(spark, folder).orders)


def receivables_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by open balance as of the reporting date, with cumulative shares."""
    return receivables.receivables_concentration(
        load_inputs(spark, folder).orders, REPORTING_DAY
    )


def dunning_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the invoices overdue as of the reporting date, with their dunning levels."""
    return dunning.dunning_worklist(load_inputs(spark, folder).ledger, REPORTING_DAY)


def late_interest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return each customer's monthly late payment interest through the extract date."""
    ledger = load_inputs(spark, folder).ledger
    return books.late_interest_run(
        Warehouse.temporary(spark), ledger, EXTRACT_DAY, INTEREST_RATE
    )


def month_end_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening-to-closing balance roll-forward per territory and closed month."""
    inputs = load_inputs(spark, folder)
    period = Period(FIRST_DAY, LAST_FEED_DAY)
    warehouse = Warehouse.temporary(spark)
    return books.close_months(
        warehouse, inputs.entered_orders, inputs.corrections, period
    )
