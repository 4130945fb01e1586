"""Dunning reminders and interest on overdue invoices. Credit notes do not offset either."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import months_spanned
from duebook.functions.money import MONEY, WIDE_MONEY, divide_money, money_sum
from duebook.functions.payments import is_open_on
from duebook.operators.joins import join_skewed
from duebook.reports.lateness import DAYS_PER_YEAR
from duebook.sources.scratch import materialize


def dunning_worklist(
    ledger: DataFrame, day: date, days_per_level: int = 30, levels: int = 4
) -> DataFrame:
    """Return invoices that are open and overdue as of ``day``, with their reminder level.

    The level increases every ``days_per_level`` days, capped at ``levels``. Each row also includes
    the customer's highest level and total overdue balance.
    """
    overdue_days = F.datediff(F.lit(day), "due_date")
    level = F.least(F.ceil(overdue_days / days_per_level), F.lit(levels)).cast("int")
    overdue_invoices = materialize(
        ledger.where(
            is_open_on(day) & (F.col("due_date") < day) & (F.col("total_due") > 0)
        ).select(
            "customer_id",
            "order_id",
            "total_due",
            "due_date",
            overdue_days.alias("overdue_days"),
            level.alias("reminder_level"),
        )
    )
    customer_summary = overdue_invoices.groupBy("customer_id").agg(
        F.max("reminder_level").alias("customer_level"),
        money_sum("total_due").alias("customer_overdue_value"),
    )
    return join_skewed(overdue_invoices, customer_summary, "customer_id")


def late_interest(
    ledger: DataFrame, last_day: date, yearly_rate: Fraction
) -> DataFrame:
    """Compute monthly and cumulative simple interest per customer through ``last_day``.

    Interest accrues from the day after the due date through the payment date, using a 365-day
    year. Each calendar month's interest is truncated toward zero once, after summing its invoices.
    """
    start = F.col("since")
    end = F.col("until")
    month = F.col("month_start")
    accrual_days = (
        F.datediff(F.least(end, F.last_day(month)), F.greatest(start, month)) + 1
    )
    interest = divide_money(
        F.col("value_days") * yearly_rate.numerator,
        F.lit(yearly_rate.denominator * DAYS_PER_YEAR),
    )
    # Each customer has one row per month, so window partitions are bounded by the number of months.
    cumulative_window = Window.partitionBy("customer_id").orderBy(month)
    return (
        ledger.withColumn("since", F.date_add("due_date", 1))
        .withColumn("until", F.least("paid_date", F.lit(last_day)))
        .where((F.col("total_due") > 0) & (start <= end))
        .withColumn("month_start", F.explode(months_spanned(start, end)))
        .groupBy("customer_id", month)
        .agg(
            F.count("*").alias("overdue_orders"),
            F.sum(F.col("total_due") * accrual_days)
            .cast(WIDE_MONEY)
            .alias("value_days"),
        )
        .withColumn("interest", interest)
        .withColumn(
            "interest_to_date", F.sum("interest").over(cumulative_window).cast(MONEY)
        )
    )
