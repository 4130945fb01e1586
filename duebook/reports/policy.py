"""Impact and what-if analysis of payment term and due date rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import add_quarters, quarter_end, skip_weekend
from duebook.functions.money import MONEY, WIDE_MONEY, money_sum_if
from duebook.functions.payments import (
    STANDARD_TERM,
    qualifies_for_extension,
    is_extended,
    is_late,
    is_unpaid,
    order_quarter,
)
from duebook.operators.calendar import BusinessCalendar, nominal_date
from duebook.operators.orders import deduplicate_orders
from duebook.operators.terms import derive_entitlements, with_term
from duebook.reports.terms import aggregate_customer_quarters


def unpaid_extension_audit(ledger: DataFrame) -> DataFrame:
    """Find customer quarters with orders on an extended term granted solely for unpaid orders."""
    is_qualifying_unpaid = qualifies_for_extension() & is_unpaid()
    customer_quarters = aggregate_customer_quarters(
        ledger,
        F.count_if(qualifies_for_extension() & ~is_unpaid()).alias("early_orders"),
        F.count_if(is_qualifying_unpaid).alias("unpaid_orders"),
        money_sum_if(is_qualifying_unpaid, F.col("total_due")).alias("unpaid_value"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    quarter_stats = F.struct(
        "quarter_start", "early_orders", "unpaid_orders", "unpaid_value"
    )
    return (
        customer_quarters.withColumn(
            "before", F.lag(quarter_stats).over(customer_window)
        )
        .where(
            is_extended()
            & (F.col("before.quarter_start") == add_quarters("quarter_start", -1))
        )
        .where(
            (F.col("before.early_orders") == 0) & (F.col("before.unpaid_orders") > 0)
        )
        .select(
            "customer_id",
            "quarter_start",
            "before.unpaid_orders",
            "before.unpaid_value",
            F.col("order_count").alias("extended_orders"),
            F.col("orders_value").alias("extended_value"),
        )
    )


def paid_only_rule_effect(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Report the quarterly impact of extending terms for early payments but not unpaid orders.

    The full term history is recomputed under the stricter rule, with payment dates unchanged.
    A few orders gain the extension: a shorter term can keep an early payment's due date within
    its order quarter.
    """
    entitlements = derive_entitlements(ledger.where(~is_unpaid()), calendar)
    strict_ledger = with_term(
        ledger.select("*", order_quarter()), entitlements, "strict_term"
    )
    loses_extension = F.col("strict_term") < F.col("term_days")
    is_newly_late = ~is_late() & (F.col("paid_date") > F.col("strict_due"))
    return (
        calendar.with_business_day(
            strict_ledger, "strict_due", nominal_date("strict_term")
        )
        .groupBy(order_quarter())
        .agg(
            F.count_if(is_extended()).alias("extended_orders"),
            F.count_if(loses_extension).alias("losing_orders"),
            money_sum_if(loses_extension, F.col("total_due")).alias("losing_value"),
            F.count_if(F.col("strict_term") > F.col("term_days")).alias(
                "gaining_orders"
            ),
            F.count_if(is_newly_late).alias("newly_late_orders"),
        )
    )


def extended_term_effect(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Report the extra credit granted and late payments avoided by the extended term, per quarter.

    The baseline for each order is the due date it would have had on the standard term.
    """
    total_due = F.col("total_due")
    base_date = F.col("base_date")
    extra_value_days = total_due * F.datediff("due_date", base_date)
    return (
        calendar.with_business_day(ledger, "base_date", nominal_date(STANDARD_TERM))
        .groupBy(order_quarter())
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_extended()).alias("extended_orders"),
            money_sum_if(is_extended(), total_due).alias("extended_value"),
            money_sum_if(is_extended(), extra_value_days, WIDE_MONEY).alias(
                "extra_value_days"
            ),
            F.count_if((F.col("paid_date") > base_date) & ~is_late()).alias(
                "spared_orders"
            ),
        )
    )


def holiday_impact(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Summarize the due dates each weekday holiday postpones, and those pushed past quarter end.

    Each order is counted once, on the first holiday that delays it. A running sum over consecutive
    holidays then attributes it to every later holiday in the same closure.
    """
    last_day = quarter_end("order_date")
    crosses_quarter_end = (nominal_date() <= last_day) & (F.col("due_date") > last_day)
    by_first_holiday = (
        ledger.withColumn("holiday_date", skip_weekend(nominal_date()))
        .where(F.col("due_date") > F.col("holiday_date"))
        .groupBy("holiday_date")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_due").alias("value"),
            F.count_if(crosses_quarter_end).alias("crossing"),
        )
    )
    closure_window = Window.partitionBy("reopens_on").orderBy("holiday_date")
    return (
        calendar.closed_weekdays.join(by_first_holiday, "holiday_date", "left")
        .fillna(0)
        .select(
            "holiday_date",
            F.sum("orders").over(closure_window).alias("delayed_orders"),
            F.sum("value").over(closure_window).cast(MONEY).alias("delayed_value"),
            F.sum("crossing").over(closure_window).alias("crossing_orders"),
        )
    )


def point_in_time_terms(
    entered_orders: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Compare each customer's quarterly term from the full history with its point-in-time term.

    The point-in-time term is what a live system would have granted as of quarter end. It excludes
    orders with a later ``entered_at`` and treats orders paid after that date as unpaid.
    """
    cutoff = quarter_end("order_date")
    as_of_orders = entered_orders.where(
        F.col("entered_at").cast("date") <= cutoff
    ).withColumn("paid_date", F.when(F.col("paid_date") <= cutoff, F.col("paid_date")))
    quarters = (
        deduplicate_orders(entered_orders)
        .groupBy("customer_id", order_quarter())
        .agg(F.count("*").alias("order_count"))
    )
    restated_terms = with_term(
        quarters, derive_entitlements(entered_orders, calendar), "term_days"
    )
    return with_term(
        restated_terms, derive_entitlements(as_of_orders, calendar), "live_term_days"
    )
