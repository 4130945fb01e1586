"""Jobs that maintain tables derived from the ledger: closed months, interest and sales facts."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import MONEY
from duebook.periods import Period
from duebook.reports.dunning import late_interest
from duebook.reports.facts import sales_facts
from duebook.reports.rollforward import month_end_rollforward
from duebook.sources.scratch import scratch_scope
from duebook.sources.warehouse import Warehouse


def close_months(
    warehouse: Warehouse,
    entered_orders: DataFrame,
    corrections: DataFrame,
    period: Period,
) -> DataFrame:
    """Append the open months in ``period`` to ``closed_months`` and return that table.

    Closed months are immutable. A closed month's stored closing balance becomes the next month's
    opening balance, and its late-arriving rows are booked as restatements.
    """
    table = warehouse.table("closed_months").create_if_missing().pinned()
    stored = table.read()
    month_end = F.col("month_end")
    closed_month_ends = [
        day for (day,) in stored.select(month_end).distinct().collect()
    ]
    prior_balances = stored.select(
        F.col("territory_id").alias("_territory"),
        F.last_day(F.add_months(month_end, 1)).alias("_into"),
        F.col("closing_value").alias("_carried"),
    )
    join_condition = F.col("territory_id").eqNullSafe(F.col("_territory")) & (
        month_end == F.col("_into")
    )
    prior_month_closed = F.last_day(F.add_months(month_end, -1)).isin(closed_month_ends)
    opening = F.when(prior_month_closed, F.zeroifnull("_carried")).otherwise(
        F.col("opening_value")
    )
    restated = F.col("opening_value") + F.col("restated_value") - opening
    table.append(
        month_end_rollforward(entered_orders, corrections, period)
        .where(~month_end.isin(closed_month_ends))
        .join(prior_balances, join_condition, "left")
        .withColumns(
            {
                "opening_value": opening.cast(MONEY),
                "restated_value": restated.cast(MONEY),
            }
        )
        .select(*stored.columns)
    )
    return warehouse.read("closed_months")


def late_interest_run(
    warehouse: Warehouse, ledger: DataFrame, last_day: date, yearly_rate: Fraction
) -> DataFrame:
    """Publish each customer's monthly interest through ``last_day`` to ``interest_charges``.

    The table is fully overwritten, so reruns pick up corrections and never double-charge a day.
    """
    return warehouse.publish(
        "interest_charges", late_interest(ledger, last_day, yearly_rate)
    )


def publish_sales_facts(
    warehouse: Warehouse,
    ledger: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Overwrite ``sales_facts``, the denormalized order line table, and return it as stored."""
    with scratch_scope(warehouse.spark):
        return warehouse.publish(
            "sales_facts", sales_facts(ledger, lines, products, customers)
        )
