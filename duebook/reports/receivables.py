"""Accounts receivable reports: open balances, concentration and collection speed.

An order is open on a day if it was placed, but not yet paid, by the end of that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_start
from duebook.functions.money import MONEY, money_sum, money_sum_if
from duebook.functions.payments import days_to_pay, is_open_on, is_unpaid
from duebook.operators.lineup import SlicedWindow, running_count, running_total
from duebook.periods import Period


def daily_open_receivables(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the open and overdue balances per territory for each day of ``period``.

    Each order changes the balances on at most four days. These movements are aggregated by day
    before the running totals are computed, which avoids exploding orders into one row per open day.
    """
    start_date, end_date = period.bounds()
    overdue_from = F.date_add("due_date", 1)
    open_flag = is_open_on(F.col("order_date")).cast("int")
    overdue_flag = (overdue_from.isNotNull() & is_open_on(overdue_from)).cast("int")
    movements = F.array(
        _movement_struct(F.col("order_date"), open_flag, F.lit(0)),
        _movement_struct(
            F.when(overdue_flag == 1, overdue_from), F.lit(0), overdue_flag
        ),
        _movement_struct(F.col("paid_date"), -open_flag, -overdue_flag),
        _movement_struct(F.lit(start_date), F.lit(0), F.lit(0)),
    )
    daily_changes = (
        ledger.groupBy("territory_id", "order_date", "due_date", "paid_date")
        .agg(F.count("*").alias("orders"), money_sum("total_due").alias("value"))
        .select("territory_id", "orders", "value", F.inline(movements))
        .where(F.col("day") <= end_date)
        .groupBy("territory_id", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(
            F.sum(F.col("open") * F.col("orders")).alias("orders"),
            F.sum(F.col("open") * F.col("value")).alias("open"),
            F.sum(F.col("overdue") * F.col("value")).alias("overdue"),
        )
    )
    window = Window.partitionBy("territory_id").orderBy("day")
    return daily_changes.select(
        "territory_id",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date)).alias(
            "until"
        ),
        F.sum("orders").over(window).alias("open_orders"),
        F.sum("open").over(window).cast(MONEY).alias("open_value"),
        F.sum("overdue").over(window).cast(MONEY).alias("overdue_value"),
    ).select(
        "territory_id",
        F.explode(F.sequence("day", "until")).alias("balance_date"),
        "open_orders",
        "open_value",
        "overdue_value",
    )


def days_sales_outstanding(orders: DataFrame) -> DataFrame:
    """Compute month-end days sales outstanding (DSO) for each territory and month with sales."""
    # Treat a prepaid order as settled in the month it was placed, not earlier.
    settled_date = F.when(~is_unpaid(), F.greatest("paid_date", "order_date"))
    cohorts = orders.groupBy(
        "territory_id",
        month_start("order_date").alias("sold"),
        month_start(settled_date).alias("settled"),
    ).agg(F.sum("total_due").alias("value"))
    is_sale = F.col("event") == "sold"
    monthly_totals = (
        cohorts.unpivot(
            ["territory_id", "value"], ["sold", "settled"], "event", "month_start"
        )
        .where(F.col("month_start").isNotNull())
        .groupBy("territory_id", "month_start")
        .agg(
            money_sum(F.when(is_sale, F.col("value"))).alias("sales_value"),
            F.sum(F.when(is_sale, F.col("value")).otherwise(-F.col("value"))).alias(
                "change"
            ),
        )
    )
    window = Window.partitionBy("territory_id").orderBy("month_start")
    sales = F.col("sales_value")
    ratio = F.col("open_value").cast("double") / F.when(sales > 0, sales.cast("double"))
    return (
        monthly_totals.withColumn(
            "open_value", F.sum("change").over(window).cast(MONEY)
        )
        .where(sales.isNotNull())
        .withColumn("dso", ratio * F.dayofmonth(F.last_day("month_start")))
        .drop("change")
    )


def collection_curve(
    ledger: DataFrame, day: date, ages: Sequence[int] = (7, 14, 21, 30, 60, 90)
) -> DataFrame:
    """Return the order count and value paid within each of ``ages`` days, by order month and term.

    An age is included only if the month ended at least that many days before ``day``.
    """
    curve_points = [
        F.struct(
            F.lit(age).alias("age_days"),
            F.count("*").alias("cohort_orders"),
            money_sum("total_due").alias("cohort_value"),
            F.count_if(days_to_pay() <= age).alias("paid_orders"),
            money_sum_if(days_to_pay() <= age, F.col("total_due")).alias("paid_value"),
        )
        for age in ages
    ]
    return (
        ledger.groupBy(month_start("order_date").alias("month_start"), "term_days")
        .agg(F.array(*curve_points).alias("curve"))
        .select("month_start", "term_days", F.inline("curve"))
        .where(F.date_add(F.last_day("month_start"), "age_days") <= day)
    )


def customer_statements(orders: DataFrame) -> DataFrame:
    """Return each customer's invoices and payments with a running balance.

    Entries are numbered by date, then type (invoices before payments), then order ID.
    """
    entries = _build_account_entries(orders)
    window = SlicedWindow.of(
        entries, ["entry_date", "entry_type", "order_id"], group_by=["customer_id"]
    )
    return window.measure(
        entry_no=running_count(), balance=running_total(F.col("amount"))
    ).rows.select(
        "customer_id",
        "entry_no",
        "order_id",
        "entry_type",
        "entry_date",
        "amount",
        F.col("balance").cast(MONEY),
    )


def receivables_concentration(orders: DataFrame, day: date) -> DataFrame:
    """Rank customers with a positive balance on ``day``, largest first, with cumulative shares."""
    balances = (
        orders.where(is_open_on(day))
        .groupBy("customer_id")
        .agg(money_sum("total_due").alias("open_value"))
        .where(F.col("open_value") > 0)
        .withColumn("largest_first", -F.col("open_value"))
    )
    window = SlicedWindow.of(balances, ["largest_first", "customer_id"])
    total_open_value = window.rows.agg(F.sum("open_value").cast("double")).scalar()
    ranked = window.measure(
        exposure_rank=running_count(), so_far=running_total(F.col("open_value"))
    )
    return ranked.rows.select(
        "customer_id",
        "open_value",
        "exposure_rank",
        F.col("so_far").cast(MONEY).alias("cumulative_value"),
        (F.col("so_far").cast("double") / total_open_value).alias("cumulative_share"),
    )


def peak_credit_exposure(orders: DataFrame) -> DataFrame:
    """Return each customer's highest end-of-day balance, as a guide for setting credit limits.

    ``peak_date`` is the first day with that balance. Customers who never had a positive balance
    are excluded.
    """
    # Aggregate by day first to limit each customer's window partition to one row per date.
    daily_changes = (
        _build_account_entries(orders.where(is_open_on(F.col("order_date"))))
        .groupBy("customer_id", "entry_date")
        .agg(money_sum("amount").alias("change"))
    )
    window = Window.partitionBy("customer_id").orderBy("entry_date")
    return (
        daily_changes.withColumn("balance", F.sum("change").over(window).cast(MONEY))
        .where(F.col("balance") > 0)
        .groupBy("customer_id")
        .agg(
            F.max("balance").alias("peak_balance"),
            F.min_by("entry_date", F.struct(-F.col("balance"), "entry_date")).alias(
                "peak_date"
            ),
        )
    )


def _movement_struct(day: Column, open_sign: Column, overdue_sign: Column) -> Column:
    return F.struct(
        day.alias("day"), open_sign.alias("open"), overdue_sign.alias("overdue")
    )


def _build_account_entries(orders: DataFrame) -> DataFrame:
    """Build an invoice entry for each order and a payment entry for each paid order."""
    invoice = _entry_struct("invoice", "order_date", F.col("total_due"))
    payment = _entry_struct("payment", "paid_date", -F.col("total_due"))
    entries = orders.select(
        "customer_id", "order_id", F.inline(F.array(invoice, payment))
    )
    return entries.where(F.col("entry_date").isNotNull())


def _entry_struct(entry_type: str, day: str, amount: Column) -> Column:
    return F.struct(
        F.lit(entry_type).alias("entry_type"),
        F.col(day).alias("entry_date"),
        amount.alias("amount"),
    )
