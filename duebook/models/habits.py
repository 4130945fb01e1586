"""Point-in-time customer payment history features for order-level predictions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import quarter_index
from duebook.functions.payments import STANDARD_TERM, days_to_pay, is_unpaid
from duebook.operators.joins import join_skewed

# Weight, in payments, of the prior that a customer pays on the standard term. It is small because
# delays vary far more between customers than between one customer's payments.
_PRIOR_PAYMENTS = 0.25
# Weight, in payments, of the long-run mean when smoothing the trailing year's mean.
_LONG_RUN_PAYMENTS = 4.0
_RECENT_QUARTERS = 4
# Scaling is roughly linear within this many days of zero and compresses longer delays.
_LINEAR_DAYS = 14.0


def scale_days(days: Column) -> Column:
    """Apply an asinh transform to a signed delay so that outliers do not dominate the mean."""
    return F.asinh(days / _LINEAR_DAYS)


def unscale_days(scaled: Column) -> Column:
    """Invert ``scale_days``."""
    return F.sinh(scaled) * _LINEAR_DAYS


def is_payment_observed(cutoff_date: date) -> Column:
    """Check whether the order was both placed and paid before ``cutoff_date``, prepaid or not."""
    return ~is_unpaid() & (F.greatest("order_date", "paid_date") < cutoff_date)


def with_payment_history(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Add features to each order based on the customer's ``orders`` from earlier quarters.

    Orders and payments on or after ``cutoff_date`` are excluded from the history. Added columns:

    - ``habit``, ``recent_habit``: smoothed mean days to pay in ``scale_days`` units, overall and
      over the trailing year.
    - ``certainty``: about 0.5 with no payments, approaching 1 as the payment count grows.
    - ``open_share``: the smoothed share of orders with no observed payment.
    """
    # All orders on or after the cutoff share one epoch, which follows every historical quarter.
    future_epoch = quarter_index(F.lit(cutoff_date - timedelta(days=1))) + 1
    historical_epoch = F.when(
        F.col("order_date") < cutoff_date, quarter_index("order_date")
    )
    orders_with_epoch = orders.withColumn(
        "epoch", historical_epoch.otherwise(future_epoch)
    )
    delay = F.when(is_payment_observed(cutoff_date), scale_days(days_to_pay()))
    epoch_totals = orders_with_epoch.groupBy("customer_id", "epoch").agg(
        F.count("*").alias("orders"),
        F.count(delay).alias("payments"),
        F.sum(delay).alias("delays"),
    )
    long_run_mean = _smoothed_mean_delay(
        scale_days(F.lit(STANDARD_TERM)), _PRIOR_PAYMENTS
    )
    order_count = _sum_prior_quarters("orders")
    payment_count = _sum_prior_quarters("payments")
    history_features = epoch_totals.select(
        "customer_id",
        "epoch",
        long_run_mean.alias("habit"),
        _smoothed_mean_delay(
            long_run_mean, _LONG_RUN_PAYMENTS, -_RECENT_QUARTERS
        ).alias("recent_habit"),
        (1 / F.sqrt(1 + 1 / (payment_count + _PRIOR_PAYMENTS))).alias("certainty"),
        ((order_count - payment_count) / (order_count + 1)).alias("open_share"),
    )
    return join_skewed(
        orders_with_epoch, history_features, ["customer_id", "epoch"]
    ).drop("epoch")


def _sum_prior_quarters(
    col_name: str, frame_start: int = Window.unboundedPreceding
) -> Column:
    window = (
        Window.partitionBy("customer_id").orderBy("epoch").rangeBetween(frame_start, -1)
    )
    return F.coalesce(F.sum(col_name).over(window), F.lit(0))


def _smoothed_mean_delay(
    prior: Column, prior_weight: float, frame_start: int = Window.unboundedPreceding
) -> Column:
    """Average earlier delays, shrinking toward ``prior`` with a pseudo-count of ``prior_weight``."""
    return (_sum_prior_quarters("delays", frame_start) + prior * prior_weight) / (
        _sum_prior_quarters("payments", frame_start) + prior_weight
    )
