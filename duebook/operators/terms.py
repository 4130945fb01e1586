"""Payment term assignment and ledger construction.

A customer gets the extended term in a quarter if any of their orders in the previous quarter
qualified. Qualification depends on the order's due date, which depends on the term of its own
quarter, so each quarter depends on all earlier ones. ``derive_entitlements`` solves this recurrence
for any number of quarters with one aggregation and one pass over each customer's quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import add_quarters, quarter_start
from duebook.functions.payments import (
    EXTENDED_TERM,
    STANDARD_TERM,
    qualifies_for_extension,
    is_unpaid,
    order_quarter,
    term_for,
)
from duebook.operators.calendar import (
    BusinessCalendar,
    with_business_due_dates,
    nominal_date,
)
from duebook.operators.joins import join_skewed
from duebook.operators.orders import deduplicate_orders
from duebook.sources.schemas import LEDGER_COLUMNS

CUSTOMER_QUARTER_KEY = ["customer_id", "quarter_start"]

_TERM_BY_OUTCOME_COLUMN = {"on_standard": STANDARD_TERM, "on_extended": EXTENDED_TERM}


def build_ledger(orders: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Deduplicate the full order history and assign each order its term and due date."""
    # Duplicates cannot affect entitlements, so skip the deduplication shuffle on that side.
    entitlements = derive_entitlements(orders, calendar)
    unique_orders = deduplicate_orders(orders).select("*", order_quarter())
    with_terms = with_term(unique_orders, entitlements, "term_days")
    return with_business_due_dates(with_terms, calendar).select(*LEDGER_COLUMNS)


def derive_entitlements(
    orders: DataFrame, calendar: BusinessCalendar, settled: Column | None = None
) -> DataFrame:
    """Return the (``customer_id``, ``quarter_start``) pairs entitled to the extended term.

    Includes entitled quarters in which the customer placed no orders. Orders where ``settled`` is
    true are evaluated against their existing ``due_date``, which lets a stored quarter seed the
    quarters derived after it.
    """
    quarters = (
        _with_term_outcomes(orders, calendar, settled)
        .where(F.col("on_standard") | F.col("on_extended"))
        .groupBy("customer_id", order_quarter())
        .agg(
            *(F.bool_or(outcome).alias(outcome) for outcome in _TERM_BY_OUTCOME_COLUMN)
        )
    )
    return _resolve_qualifying_quarters(quarters).select(
        "customer_id", add_quarters("quarter_start", 1).alias("quarter_start")
    )


def with_term(df: DataFrame, entitlements: DataFrame, output_col: str) -> DataFrame:
    """Set ``output_col`` to the payment term for each row's customer and ``quarter_start``.

    Both sides are shuffled only for this join, so AQE can split a skewed customer's partition.
    """
    return (
        df.join(
            entitlements.withColumn("_entitled", F.lit(True)),
            CUSTOMER_QUARTER_KEY,
            "left",
        )
        .withColumn(output_col, term_for(F.col("_entitled")))
        .drop("_entitled")
    )


def qualifying_orders(ledger: DataFrame) -> DataFrame:
    """Return the orders that qualify for the extended term next quarter, with the reason."""
    return ledger.where(qualifies_for_extension()).select(
        "order_id",
        "customer_id",
        order_quarter(),
        "due_date",
        F.when(is_unpaid(), "unpaid").otherwise("paid_early").alias("reason"),
    )


def with_previous_quarter_bounds(orders: DataFrame) -> DataFrame:
    """Add the start and end dates of the calendar quarter preceding each order's quarter."""
    current_quarter = quarter_start("order_date")
    return orders.withColumns(
        {
            "previous_quarter_start": add_quarters(current_quarter, -1),
            "previous_quarter_end": F.date_sub(current_quarter, 1),
        }
    )


def with_prior_quarter_counts(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the previous quarter's bounds and the customer's ``qualifying_orders`` count for it."""
    counts = (
        qualifying_orders(ledger)
        .groupBy(*CUSTOMER_QUARTER_KEY)
        .agg(F.count("*").alias("qualifying_orders"))
        .withColumn("quarter_start", add_quarters("quarter_start", 1))
    )
    with_counts = join_skewed(
        orders.select("*", order_quarter()), counts, CUSTOMER_QUARTER_KEY, "left"
    )
    return with_previous_quarter_bounds(
        with_counts.drop("quarter_start").fillna({"qualifying_orders": 0})
    )


def assign_terms(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set ``term_days`` in a single step, using the existing due dates in ``ledger``.

    The columns added by ``with_prior_quarter_counts`` are retained to explain each term.
    """
    with_counts = with_prior_quarter_counts(orders, ledger)
    return with_counts.withColumn("term_days", term_for(F.col("qualifying_orders") > 0))


def _with_term_outcomes(
    orders: DataFrame, calendar: BusinessCalendar, settled: Column | None
) -> DataFrame:
    """Flag whether each order would qualify under the standard term and under the extended term."""
    for outcome, term in _TERM_BY_OUTCOME_COLUMN.items():
        orders = calendar.with_business_day(orders, "_due", nominal_date(term))
        due_date = F.col("_due")
        if settled is not None:
            due_date = F.when(settled, F.col("due_date")).otherwise(due_date)
        orders = orders.withColumn(outcome, qualifies_for_extension(due_date))
    return orders


def _resolve_qualifying_quarters(quarters: DataFrame) -> DataFrame:
    """Filter candidate quarters to those that qualify for the extension under their actual term.

    A quarter starts a new dependency chain if its outcome is the same under both terms, or if it
    must have the standard term because the previous quarter is not a candidate. Within a chain, a
    quarter that qualifies only under the extended term carries the previous outcome forward, and
    one that qualifies only under the standard term toggles it. A quarter therefore qualifies if
    and only if its chain's running count of quarters that qualify under the standard term is odd.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_consecutive = (
        F.lag("quarter_start")
        .over(customer_window)
        .eqNullSafe(add_quarters("quarter_start", -1))
    )
    toggle = F.col("on_standard").cast("int")
    chains = quarters.withColumns(
        {
            "starts_chain": ~is_consecutive
            | (F.col("on_standard") == F.col("on_extended")),
            "reversals": F.sum(toggle).over(running_window),
        }
    )
    chain_offset = F.max(
        F.when(F.col("starts_chain"), F.col("reversals") - toggle)
    ).over(running_window)
    return chains.withColumn(
        "earns", (F.col("reversals") - chain_offset) % 2 == 1
    ).where("earns")
