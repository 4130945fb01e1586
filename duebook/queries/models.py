"""Predefined queries that train models on the ledger. Later data is held out to test predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from duebook.models import (
    anomalies,
    cash,
    payments,
    recommendations,
    segments,
    term_mix,
)
from duebook.periods import last_of_quarter
from duebook.queries.standing import REPORTING_DAY, TERM_PERIOD, load_inputs


def late_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of late payment for each order in the reporting quarter."""
    return payments.late_payment_model(load_inputs(spark, folder).ledger, TERM_PERIOD)


def days_to_pay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the days to payment for each order in the reporting quarter."""
    return payments.days_to_pay_model(load_inputs(spark, folder).orders, TERM_PERIOD)


def cash_receipts_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cash receipts per territory for the 13 weeks starting on the reporting date."""
    cutoff_date = REPORTING_DAY - timedelta(days=1)
    return cash.cash_receipts_forecast(load_inputs(spark, folder).orders, cutoff_date)


def term_mix_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the number of customers on each term, or inactive, over the next eight quarters."""
    return term_mix.term_mix_projection(load_inputs(spark, folder).ledger)


def payer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into four segments by payment behavior on orders due by the reporting date."""
    return segments.payer_segments(load_inputs(spark, folder).ledger, REPORTING_DAY)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products per customer, training on data from before the reporting quarter."""
    inputs = load_inputs(spark, folder)
    cutoff_date = last_of_quarter(REPORTING_DAY, -1)
    return recommendations.product_recommendations(
        inputs.orders, inputs.lines, cutoff_date
    )


def payment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect payments and corrections that are outliers for their customer."""
    inputs = load_inputs(spark, folder)
    return anomalies.payment_anomalies(inputs.ledger, inputs.corrections)
