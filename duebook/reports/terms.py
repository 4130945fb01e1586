"""Reports on customer payment terms and their quarter-to-quarter transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import (
    add_quarters,
    quarter_end,
    quarter_index,
    quarter_start,
)
from duebook.functions.money import money_sum
from duebook.functions.payments import (
    qualifies_for_extension,
    is_extended,
    order_quarter,
)
from duebook.operators.calendar import BusinessCalendar
from duebook.operators.orders import orders_in_period
from duebook.operators.terms import assign_terms
from duebook.operators.updates import recompute_terms_and_due_dates
from duebook.periods import Period

INACTIVE = 0


def extended_term_customers(
    ledger: DataFrame, customers: DataFrame, period: Period
) -> DataFrame:
    """Return the ``customers`` who ordered in ``period`` while eligible for the extended term.

    Eligibility is recomputed from due and paid dates, ignoring stored terms. ``ledger`` must
    include the quarter before the period.
    """
    customer_quarters = (
        orders_in_period(ledger, period)
        .select("customer_id", order_quarter())
        .distinct()
    )
    history = orders_in_period(ledger, period.whole_quarters(shift=-1))
    assigned_terms = assign_terms(
        customer_quarters.withColumnRenamed("quarter_start", "order_date"), history
    )
    eligible_customers = (
        assigned_terms.where(is_extended()).select("customer_id").distinct()
    )
    return eligible_customers.join(
        customers.select("customer_id").distinct(), "customer_id"
    )


def stored_extended_term_customers(ledger: DataFrame, period: Period) -> DataFrame:
    """Return customers with an order in ``period`` that is stored with the extended term."""
    return (
        orders_in_period(ledger, period)
        .where(is_extended())
        .select("customer_id")
        .distinct()
    )


def customers_on_term(
    ledger: DataFrame, period: Period, term: int | None = None
) -> DataFrame:
    """Return the distinct (term, customer) pairs in ``period``, optionally for one ``term``."""
    term_filter = (
        F.col("term_days").isNotNull() if term is None else F.col("term_days") == term
    )
    matching_orders = orders_in_period(ledger, period).where(term_filter)
    return matching_orders.select("term_days", "customer_id").distinct()


def next_quarter_entitlement(ledger: DataFrame, day: date) -> DataFrame:
    """Return customers who qualify for the extended term in the next quarter.

    Eligibility is based on their orders in the quarter containing ``day``.
    """
    return (
        orders_in_period(ledger, Period.quarter_of(day))
        .where(qualifies_for_extension())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("qualifying_orders"),
            F.max("term_days").alias("current_term_days"),
        )
    )


def ledger_drift(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Count the stored terms and due dates that differ from their recomputed values, by quarter.

    Drift is caused by corrections and new holidays. To remove it, backfill from the first
    affected quarter.
    """
    with_stored_values = ledger.withColumns(
        {"stored_term": F.col("term_days"), "stored_due": F.col("due_date")}
    )
    return (
        recompute_terms_and_due_dates(with_stored_values, calendar, redo=F.lit(True))
        .groupBy(order_quarter())
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(~F.equal_null("stored_term", "term_days")).alias("stale_terms"),
            F.count_if(~F.equal_null("stored_due", "due_date")).alias(
                "stale_due_dates"
            ),
        )
    )


def aggregate_customer_quarters(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the term, order count, order value and ``extra_aggs`` by customer and quarter.

    The result has at most one row per customer and calendar quarter, so window partitions over
    it stay small regardless of how many orders a customer has.
    """
    return ledger.groupBy("customer_id", order_quarter()).agg(
        F.max("term_days").alias("term_days"),
        F.count("*").alias("order_count"),
        money_sum("total_due").alias("orders_value"),
        *extra_aggs,
    )


def customer_term_history(ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive quarters in which a customer ordered on the same term.

    Runs are identified with the gaps-and-islands technique.
    """
    window = Window.partitionBy("customer_id", "term_days").orderBy("quarter_start")
    island_id = quarter_index("quarter_start") - F.row_number().over(window)
    return (
        aggregate_customer_quarters(ledger)
        .withColumn("spell", island_id)
        .groupBy("customer_id", "term_days", "spell")
        .agg(
            F.min("quarter_start").alias("valid_from"),
            quarter_end(F.max("quarter_start")).alias("valid_to"),
            F.sum("order_count").alias("order_count"),
            money_sum("orders_value").alias("orders_value"),
        )
        .select(
            "customer_id",
            "valid_from",
            "valid_to",
            "term_days",
            "order_count",
            "orders_value",
        )
    )


def count_term_transitions(ledger: DataFrame) -> DataFrame:
    """Count customers per quarter by previous (``from_term``) and current (``to_term``) term.

    A customer is counted in every quarter from that of their first order, where ``from_term`` is
    null, through the ledger's last quarter, flagged by ``is_last``. Their term is ``INACTIVE`` in
    quarters without orders.
    """
    window = Window.partitionBy("customer_id").orderBy("quarter_start")
    intervals = aggregate_customer_quarters(ledger).select(
        F.col("quarter_start").alias("since"),
        F.lead("quarter_start").over(window).alias("until"),
        "term_days",
        F.lead("term_days").over(window).alias("next_term"),
        (F.row_number().over(window) == 1).alias("is_first"),
    )
    quarter = F.col("quarter_start")
    since = F.col("since")
    until = F.col("until")
    term = F.col("term_days")
    next_term = F.col("next_term")
    from_term = F.when(quarter == add_quarters(since, 1), term).when(
        quarter > since, INACTIVE
    )
    to_term = (
        F.when(quarter == since, term)
        .when(quarter == until, next_term)
        .otherwise(INACTIVE)
    )
    quarters = F.sequence(since, F.coalesce(until, "last"), F.expr("INTERVAL 3 MONTHS"))
    # Pre-aggregate customers with identical intervals before exploding them into quarters.
    return (
        intervals.groupBy(*intervals.columns)
        .count()
        .withColumn("last", ledger.agg(quarter_start(F.max("order_date"))).scalar())
        .withColumn("quarter_start", F.explode(quarters))
        .where(F.col("is_first") | (quarter > since))
        .groupBy(
            quarter,
            (quarter == F.col("last")).alias("is_last"),
            from_term.alias("from_term"),
            to_term.alias("to_term"),
        )
        .agg(F.sum("count").alias("customer_count"))
    )


def term_transitions(ledger: DataFrame) -> DataFrame:
    """Count the customers who gain, keep or lose a term each quarter. Term 0 means no orders."""
    return (
        count_term_transitions(ledger)
        .fillna({"from_term": INACTIVE})
        .where((F.col("from_term") != INACTIVE) | (F.col("to_term") != INACTIVE))
        .groupBy("quarter_start", "from_term", "to_term")
        .agg(F.sum("customer_count").alias("customer_count"))
    )
