"""Late payment reports: order details, customer summaries, streaks, trends and territory totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import money_sum, money_sum_if
from duebook.functions.payments import (
    days_late,
    is_extended,
    is_late,
    is_unpaid,
    order_quarter,
)
from duebook.operators.calendar import BusinessCalendar
from duebook.operators.lineup import SlicedWindow, lead_value, running_count
from duebook.operators.orders import matured_orders, orders_in_period
from duebook.periods import Period

DAYS_PER_YEAR = 365


def overdue_payments(ledger: DataFrame, period: Period = Period()) -> DataFrame:
    """Return orders in ``period`` that were paid after their due date, excluding unpaid orders."""
    return (
        orders_in_period(ledger, period)
        .where(is_late())
        .select("customer_id", "order_id", days_late().alias("overdue_days"))
    )


def business_days_late(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return each late payment with its delay in calendar days and business days."""
    late = calendar.with_business_day_number(
        ledger.where(is_late()), "due_no", F.col("due_date")
    )
    return calendar.with_business_day_number(
        late, "paid_no", F.col("paid_date")
    ).select(
        "order_id",
        "customer_id",
        days_late().alias("overdue_days"),
        (F.col("paid_no") - F.col("due_no")).alias("business_days"),
    )


def customer_overdue_summary(ledger: DataFrame, period: Period) -> DataFrame:
    """Summarize payment status per customer for orders that matured in ``period``, paid or not."""
    return (
        matured_orders(ledger, period)
        .groupBy("customer_id")
        .agg(
            F.count_if(days_late() < 0).alias("early_orders"),
            F.count_if(days_late() == 0).alias("on_time_orders"),
            F.count_if(is_late()).alias("late_orders"),
            F.count_if(is_unpaid()).alias("unpaid_orders"),
            money_sum_if(is_late(), F.col("total_due")).alias("late_value"),
            money_sum_if(is_unpaid(), F.col("total_due")).alias("unpaid_value"),
            F.max(F.when(is_late(), days_late())).alias("max_overdue_days"),
        )
    )


def late_payment_streaks(ledger: DataFrame, shortest: int = 3) -> DataFrame:
    """Find streaks of at least ``shortest`` consecutive late payments per customer.

    Uses gaps and islands over paid orders sorted by date, then id: late orders with the same
    running count of timely payments form one streak. It is current if no paid order follows it.
    """
    paid = ledger.where(days_late().isNotNull()).select(
        "customer_id",
        "order_date",
        "order_id",
        "total_due",
        days_late().alias("days_late"),
    )
    is_timely = F.col("days_late") <= 0
    windowed = SlicedWindow.of(
        paid, ["order_date", "order_id"], group_by=["customer_id"]
    ).measure(
        place=running_count(),
        streak=running_count(counting=is_timely),
        next_order=lead_value(F.col("order_id")),
    )
    return (
        windowed.rows.where(~is_timely)
        .groupBy("customer_id", "streak")
        .agg(
            F.min_by("order_id", "place").alias("first_order_id"),
            F.max_by("order_id", "place").alias("last_order_id"),
            F.count("*").alias("order_count"),
            money_sum("total_due").alias("late_value"),
            F.sum("days_late").alias("total_overdue_days"),
            F.bool_or(F.col("next_order").isNull()).alias("is_current"),
        )
        .where(F.col("order_count") >= shortest)
        .drop("streak")
    )


def customer_lateness_trend(ledger: DataFrame, fewest_orders: int = 5) -> DataFrame:
    """Compute each customer's mean days late and its least-squares slope per year of order dates.

    The regression requires at least ``fewest_orders`` paid orders and two distinct order dates.
    """
    slope_per_day = F.regr_slope(days_late(), F.unix_date("order_date"))
    return (
        ledger.where(days_late().isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("paid_orders"),
            F.avg(days_late()).alias("mean_days_late"),
            (slope_per_day * DAYS_PER_YEAR).alias("days_per_year"),
            (F.min("order_date") < F.max("order_date")).alias("spans_days"),
        )
        .where((F.col("paid_orders") >= fewest_orders) & F.col("spans_days"))
        .drop("spans_days")
    )


def territory_rollup(ledger: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up quarterly sales, extended terms and lateness by territory, by country and overall."""
    by_territory = ledger.groupBy(order_quarter(), "territory_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_due").alias("orders_value"),
        F.count_if(is_extended()).alias("extended_orders"),
        F.count_if(is_late()).alias("late_orders"),
        F.count_if(is_unpaid()).alias("unpaid_orders"),
    )
    countries = territories.select("territory_id", "country_code").distinct()
    keys = ["quarter_start", "country_code", "territory_id"]
    rollup_level = (
        F.when(F.grouping("territory_id") == 0, "territory")
        .when(F.grouping("country_code") == 0, "country")
        .otherwise("all")
    )
    counts = ["extended_orders", "late_orders", "unpaid_orders"]
    return (
        by_territory.join(countries, "territory_id", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            money_sum("orders_value").alias("orders_value"),
            *(F.sum(name).alias(name) for name in ("order_count", *counts)),
        )
        .select(
            "quarter_start",
            "rollup_level",
            *keys[1:],
            "order_count",
            "orders_value",
            *counts,
        )
    )
