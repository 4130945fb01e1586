"""Standing queries on payment terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.periods import Period
from duebook.queries.standing import (
    REPORTING_DAY,
    TERM_PERIOD,
    load_inputs,
    build_warehouse_with_ledger,
)
from duebook.reports import policy, terms
from duebook.sources.warehouse import Warehouse


def extended_term_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return known customers who qualify for the extended term in the reporting quarter."""
    inputs = load_inputs(spark, folder)
    return terms.extended_term_customers(inputs.ledger, inputs.customers, TERM_PERIOD)


def stored_extended_term_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose stored orders for the reporting quarter have the extended term."""
    stored_ledger = build_warehouse_with_ledger(load_inputs(spark, folder)).read_ledger(
        TERM_PERIOD
    )
    return terms.stored_extended_term_customers(stored_ledger, TERM_PERIOD)


def customers_on_term(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers on each payment term since the start of the reporting quarter."""
    return terms.customers_on_term(
        load_inputs(spark, folder).ledger, Period(TERM_PERIOD.begin)
    )


def next_quarter_entitlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers entitled to the extended term in the quarter after the reporting quarter."""
    return terms.next_quarter_entitlement(
        load_inputs(spark, folder).ledger, REPORTING_DAY
    )


def customer_term_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the intervals during which each customer's term was unchanged."""
    term_history = terms.customer_term_history(load_inputs(spark, folder).ledger)
    return Warehouse.temporary(spark).publish("customer_term_history", term_history)


def term_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report customers who gain, keep or lose a term, or start or stop ordering, per quarter."""
    return terms.term_transitions(load_inputs(spark, folder).ledger)


def unpaid_extension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return extended terms granted solely because of unpaid orders, with their order totals."""
    return policy.unpaid_extension_audit(load_inputs(spark, folder).ledger)


def paid_only_rule_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per quarter, orders whose term would change if unpaid orders did not qualify."""
    inputs = load_inputs(spark, folder)
    return policy.paid_only_rule_effect(inputs.ledger, inputs.calendar)


def extended_term_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credit granted and late payments avoided by the extended term, per quarter."""
    inputs = load_inputs(spark, folder)
    return policy.extended_term_effect(inputs.ledger, inputs.calendar)


def holiday_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the due dates postponed by each holiday."""
    inputs = load_inputs(spark, folder)
    return policy.holiday_impact(inputs.ledger, inputs.calendar)


def point_in_time_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare terms derived from the full history with those a live system would have granted."""
    inputs = load_inputs(spark, folder)
    return policy.point_in_time_terms(inputs.entered_orders, inputs.calendar)
