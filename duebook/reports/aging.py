"""Receivables aging, roll rates and expected credit loss.

An order is open on a day if it was placed, but not yet paid, by the end of that day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import month_start
from duebook.functions.money import MONEY, divide_money, money_sum, money_sum_if
from duebook.functions.payments import is_open_on
from duebook.periods import Period

# Aging buckets and their inclusive upper bounds, in days past due.
_BOUNDED_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}
_OLDEST_BUCKET = "over_90"


def aging_bucket(day: Column) -> Column:
    """Return the order's aging bucket as of ``day``, or null if it has no due date yet."""
    days_past_due = F.datediff(day, "due_date")
    cases = (
        F.when(days_past_due <= limit, name) for name, limit in _BOUNDED_BUCKETS.items()
    )
    return F.coalesce(*cases, F.when(days_past_due.isNotNull(), _OLDEST_BUCKET))


def receivables_aging(ledger: DataFrame, day: date) -> DataFrame:
    """Return each customer's open balance as of ``day``, split by aging bucket."""
    current, *overdue = (*_BOUNDED_BUCKETS, _OLDEST_BUCKET)
    bucket_columns = {current: current} | {
        bucket: f"days_{bucket}" for bucket in overdue
    }
    return (
        ledger.where(is_open_on(day))
        .withColumn("bucket", aging_bucket(F.lit(day)))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_orders"),
            money_sum("total_due").alias("open_value"),
            *(
                money_sum_if(F.col("bucket") == bucket, F.col("total_due")).alias(
                    column
                )
                for bucket, column in bucket_columns.items()
            ),
        )
    )


def aging_roll_rates(ledger: DataFrame, period: Period) -> DataFrame:
    """Return open orders' bucket transitions from each month end in ``period`` to the next."""
    begin, end = period.bounds()
    # Orders that share these three dates age identically, so pre-aggregate them into cohorts.
    cohorts = (
        ledger.where(
            (F.col("order_date") <= end) & is_open_on(F.last_day("order_date"))
        )
        .groupBy(
            month_start(F.greatest("order_date", F.lit(begin))).alias("order_date"),
            month_start("paid_date").alias("paid_date"),
            "due_date",
        )
        .agg(F.count("*").alias("orders"), F.sum("total_due").alias("value"))
    )
    last_month = F.greatest("order_date", F.least("paid_date", F.lit(end)))
    months = F.sequence("order_date", last_month, F.expr("INTERVAL 1 MONTH"))
    month_end = F.last_day("month")
    next_month_end = F.last_day(F.add_months("month", 1))
    to_bucket = F.when(
        is_open_on(next_month_end), aging_bucket(next_month_end)
    ).otherwise("paid")
    return (
        cohorts.withColumn("month", F.explode(months))
        .where(is_open_on(month_end) & (month_end <= end))
        .groupBy(
            month_end.alias("month_end"),
            aging_bucket(month_end).alias("from_bucket"),
            to_bucket.alias("to_bucket"),
        )
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("value").alias("orders_value"),
        )
    )


def expected_credit_loss(
    ledger: DataFrame, day: date, write_off_days: int = 365
) -> DataFrame:
    """Estimate the loss provision per aging bucket for invoices open on ``day``.

    A bucket's ``loss_rate`` is the fraction of its balance ``write_off_days`` earlier that is still
    open, or null if the bucket was empty then. Credit notes and payments after ``day`` are ignored.
    """
    lookback_date = day - timedelta(days=write_off_days)
    snapshot = F.col("snapshot")
    value = F.col("total_due")
    loss = money_sum_if((snapshot == lookback_date) & is_open_on(day), value)
    provision = F.col("open_value") * F.col("loss_rate").cast("decimal(5,4)")
    return (
        ledger.where((value > 0) & (is_open_on(lookback_date) | is_open_on(day)))
        .withColumn("snapshot", F.explode(F.lit([lookback_date, day])))
        .where(is_open_on(snapshot))
        .groupBy(aging_bucket(snapshot).alias("bucket"))
        .agg(
            F.count_if(snapshot == day).alias("open_orders"),
            money_sum_if(snapshot == day, value).alias("open_value"),
            divide_money(loss, money_sum_if(snapshot == lookback_date, value)).alias(
                "loss_rate"
            ),
        )
        .withColumn("expected_loss", F.floor(provision, MONEY.scale).cast(MONEY))
    )
