"""Predefined queries that build and read the ledger and expose its intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import calendar, orders, terms, updates
from duebook.periods import Period, last_of_quarter
from duebook.plans import ledger
from duebook.queries.standing import (
    BOOTSTRAP_PERIOD,
    CUSTOMER_PERIOD,
    EARLY_ORDERS_BEFORE,
    EXTRACT_DAY,
    OVERDUE_PERIOD,
    load_inputs,
    build_warehouse_with_ledger,
)
from duebook.sources.warehouse import Warehouse


def build_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the ledger for the full order history."""
    return build_warehouse_with_ledger(load_inputs(spark, folder)).read_ledger()


def bootstrap_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after its initial load: seed, three trial quarters, corrections, backfill."""
    inputs = load_inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    ledger.bootstrap_ledger(
        warehouse,
        inputs.delivered_orders,
        inputs.corrections,
        inputs.calendar,
        BOOTSTRAP_PERIOD,
    )
    return warehouse.read_ledger()


def close_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Add the extract's last quarter to a ledger of prior quarters and return the added rows."""
    inputs = load_inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    closed_period = Period(end=last_of_quarter(EXTRACT_DAY, -1))
    prior_orders = orders.orders_in_period(inputs.delivered_orders, closed_period)
    ledger.publish_ledger(warehouse, prior_orders, inputs.calendar)
    ledger.close_quarter(
        warehouse, inputs.delivered_orders, inputs.calendar, EXTRACT_DAY
    )
    return warehouse.read_ledger(Period.quarter_of(EXTRACT_DAY))


def seed_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders, seeding the standard term through the ledger's first quarter."""
    return updates.seed_terms(
        load_inputs(spark, folder).orders, last_of_quarter(BOOTSTRAP_PERIOD.begin)
    )


def business_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the business calendar used for due dates."""
    inputs = load_inputs(spark, folder)
    calendar_days = calendar.business_calendar(inputs.delivered_orders, inputs.calendar)
    return Warehouse.temporary(spark).publish("business_calendar", calendar_days)


def weekend_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's due date under both terms, rolled forward past weekends only."""
    due_dates = calendar.with_weekend_due_dates(
        calendar.explode_terms(load_inputs(spark, folder).orders)
    )
    return due_dates.select("order_id", "term_days", "nominal_date", "weekend_due_date")


def business_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's due date under both terms, rolled forward past weekends and holidays."""
    inputs = load_inputs(spark, folder)
    due_dates = calendar.with_weekend_due_dates(calendar.explode_terms(inputs.orders))
    return calendar.with_business_due_dates(due_dates, inputs.calendar).select(
        "order_id", "term_days", "nominal_date", "weekend_due_date", "due_date"
    )


def qualifying_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that count toward the extended term in the following quarter."""
    return terms.qualifying_orders(load_inputs(spark, folder).ledger)


def previous_quarter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end dates of the quarter that determines each order's term."""
    order_dates = load_inputs(spark, folder).orders.select("order_id", "order_date")
    return terms.with_previous_quarter_bounds(order_dates)


def prior_quarter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's term with the previous quarter's qualifying order count."""
    inputs = load_inputs(spark, folder)
    return terms.assign_terms(inputs.orders, inputs.ledger).select(
        "order_id",
        "customer_id",
        "previous_quarter_start",
        "previous_quarter_end",
        "qualifying_orders",
        "term_days",
    )


def assign_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order's term in a single pass, using the stored ledger's due dates."""
    stored_ledger = build_warehouse_with_ledger(
        load_inputs(spark, folder)
    ).read_ledger()
    return terms.assign_terms(stored_ledger, stored_ledger).select(
        "order_id", "customer_id", "term_days"
    )


def orders_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Read one period from the stored ledger and flag the orders that fell due within it."""
    stored_ledger = build_warehouse_with_ledger(load_inputs(spark, folder)).read_ledger(
        OVERDUE_PERIOD
    )
    return orders.mark_matured(stored_ledger, OVERDUE_PERIOD)


def matured_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger rows for orders placed in the customer report's period and due by its end."""
    return orders.matured_orders(load_inputs(spark, folder).ledger, CUSTOMER_PERIOD)


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's orders before ``EARLY_ORDERS_BEFORE``, highest count first."""
    return orders.orders_per_customer(
        load_inputs(spark, folder).orders, EARLY_ORDERS_BEFORE
    )


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ledger history of the top customer in ``orders_per_customer``."""
    top_customer = orders_per_customer(spark, folder).first()
    customer_id = top_customer.customer_id if top_customer else None
    return orders.customer_orders(load_inputs(spark, folder).ledger, customer_id)
