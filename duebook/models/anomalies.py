"""Anomaly detection for payments and corrections that need manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import (
    days_to_pay,
    qualifies_for_extension,
    is_unpaid,
    order_quarter,
)
from duebook.operators.corrections import changes_paid_date, sequence_corrections
from duebook.operators.joins import join_skewed
from duebook.operators.terms import CUSTOMER_QUARTER_KEY, qualifying_orders
from duebook.sources.scratch import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bound on the spread of a customer's log delays, so that a very consistent payer is not
# flagged for being a few days off.
_MIN_SPREAD = 0.25


def payment_anomalies(
    ledger: DataFrame,
    corrections: DataFrame,
    threshold: float = 3.5,
    fewest_payments: int = 8,
) -> DataFrame:
    """Return anomalous payments and corrections, each with the first matching ``reason``.

    - ``backdating_wins_term``, ``withdrawal_wins_term``: a correction to an earlier date, or to
      unpaid, qualifies the order for the extended term when none of the customer's other ledger
      orders qualify in that quarter.
    - ``paid_before_order``: the paid date is before the order date.
    - ``dated_in_future``: the corrected paid date is after the date of the correction.
    - ``unusually_early``, ``unusually_late``: the delay's robust z-score (``deviation``) is at least
      ``threshold`` in magnitude, measured against the ``typical_days`` of a customer with at least
      ``fewest_payments`` payments.

    ``correction_id`` and ``replaced_date`` are null for payments taken directly from the ledger.
    """
    materialized_ledger = materialize(ledger)
    events = materialized_ledger.where(~is_unpaid()).unionByName(
        _effective_corrections(materialized_ledger, corrections),
        allowMissingColumns=True,
    )
    z_score = (_log_days(days_to_pay()) - _log_days(F.col("typical_days"))) / F.col(
        "spread"
    )
    return (
        join_skewed(
            events,
            _compute_payment_baselines(materialized_ledger, fewest_payments),
            "customer_id",
            "left",
        )
        .withColumn("deviation", z_score)
        .select(
            "order_id",
            "correction_id",
            "customer_id",
            _anomaly_reason(threshold).alias("reason"),
            "total_due",
            "order_date",
            "due_date",
            "paid_date",
            "replaced_date",
            "typical_days",
            "deviation",
        )
        .where(F.col("reason").isNotNull())
    )


def _effective_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections that change a paid date, with a ``wins_term`` flag."""
    changes = sequence_corrections(ledger, corrections).rows.where(changes_paid_date())
    qualifying_counts = qualifying_orders(ledger).groupBy(*CUSTOMER_QUARTER_KEY).count()
    originally_qualified = qualifies_for_extension(
        paid_date=F.col("original_date")
    ).cast("int")
    no_other_qualifies = F.coalesce("count", F.lit(0)) == originally_qualified
    newly_qualifies = qualifies_for_extension() & ~qualifies_for_extension(
        paid_date=F.col("replaced_date")
    )
    changes_with_counts = join_skewed(
        changes.select("*", order_quarter()),
        qualifying_counts,
        CUSTOMER_QUARTER_KEY,
        "left",
    )
    return changes_with_counts.select(
        *ledger.columns,
        "correction_id",
        "corrected_at",
        "replaced_date",
        (newly_qualifies & no_other_qualifies).alias("wins_term"),
    )


def _compute_payment_baselines(ledger: DataFrame, fewest_payments: int) -> DataFrame:
    """Compute median days to pay and log-scale spread for each customer with enough payments."""
    # An exact percentile stores one counter per distinct number of days, not one per order.
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    spread = (_log_days(q3) - _log_days(q1)) / _IQR_PER_STDDEV
    return (
        ledger.groupBy("customer_id")
        .agg(
            F.percentile(days_to_pay(), [0.25, 0.5, 0.75]).alias("quartiles"),
            F.count("paid_date").alias("payments"),
        )
        .where(F.col("payments") >= fewest_payments)
        .select(
            "customer_id",
            median.alias("typical_days"),
            F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def _anomaly_reason(threshold: float) -> Column:
    return (
        F.when(F.col("wins_term") & is_unpaid(), "withdrawal_wins_term")
        .when(F.col("wins_term"), "backdating_wins_term")
        .when(days_to_pay() < 0, "paid_before_order")
        .when(
            F.col("paid_date") > F.col("corrected_at").cast("date"), "dated_in_future"
        )
        .when(F.col("deviation") <= -threshold, "unusually_early")
        .when(F.col("deviation") >= threshold, "unusually_late")
    )


def _log_days(days: Column) -> Column:
    """Apply a signed log transform to stabilize the variance of payment delays."""
    return F.signum(days) * F.log1p(F.abs(days))
