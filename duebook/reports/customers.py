"""Customer reports on purchases and payment timeliness.

The receivable index is the average number of days paid early, weighted by order value. It is
negative for late payers. Unpaid orders add only to the denominator, pulling the index toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import add_quarters, quarter_start
from duebook.functions.money import (
    MONEY,
    WIDE_MONEY,
    divide_money,
    money_sum,
    money_sum_if,
)
from duebook.functions.ordering import customer_report_order
from duebook.functions.payments import days_late, receivable_weight
from duebook.operators.joins import join_skewed
from duebook.operators.orders import (
    join_order_lines,
    matured_orders,
    prune_lines_by_order_range,
    product_names,
)
from duebook.periods import Period
from duebook.sources.scratch import materialize


def order_receivable_weights(ledger: DataFrame, period: Period) -> DataFrame:
    """Return days paid early and the receivable weight of each order that matured in ``period``."""
    return matured_orders(ledger, period).select(
        "order_id",
        "customer_id",
        "total_due",
        (-days_late()).alias("days_early"),
        receivable_weight().cast(MONEY).alias("receivable_weight"),
    )


def customer_receivables(
    ledger: DataFrame, period: Period, fanout: bool = False
) -> DataFrame:
    """Return value, count and receivable index per customer for orders that matured in ``period``.

    With ``fanout``, every order is counted once per order of the same customer. This reproduces
    the inflated figures in legacy reports and is needed to reconcile against them.
    """
    value, count = F.sum("total_due"), F.count("*")
    receivable_index = divide_money(F.sum(receivable_weight()), value)
    if fanout:
        value = (value * count).cast(WIDE_MONEY)
        count = count * count
    else:
        value = money_sum("total_due")
    return (
        matured_orders(ledger, period)
        .groupBy("customer_id")
        .agg(
            value.alias("orders_value"),
            count.alias("number_of_orders"),
            receivable_index.alias("receivable_index"),
        )
    )


def customer_product_quantities(
    ledger: DataFrame, lines: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Sum quantities by customer and catalog product for orders that matured in ``period``."""
    quantities = (
        join_order_lines(
            matured_orders(ledger, period),
            prune_lines_by_order_range(ledger, lines, period),
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("order_qty").alias("order_qty"))
    )
    enriched = join_skewed(quantities, product_names(products), "product_id")
    return enriched.select("customer_id", "product_id", "product_name", "order_qty")


def customer_statistics(
    ledger: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    period: Period,
    fanout: bool = False,
) -> DataFrame:
    """Return a summary row per customer, followed by their products by descending quantity."""
    matured = materialize(
        matured_orders(ledger, period).drop("territory_id", "term_days")
    )
    summaries = customer_receivables(matured, period, fanout)
    details = customer_product_quantities(matured, lines, products, period)
    report = summaries.unionByName(details, allowMissingColumns=True)
    return report.orderBy(*customer_report_order())


def top_products_per_customer(
    ledger: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    period: Period,
    places: int = 3,
) -> DataFrame:
    """Return each customer's top products by quantity. Ties share a rank and are all included."""
    # Spark also applies the rank filter before the shuffle, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("order_qty"))
    lines_with_qty = lines.where(F.col("order_qty").isNotNull())
    return (
        customer_product_quantities(ledger, lines_with_qty, products, period)
        .withColumn("qty_rank", F.rank().over(rank_window))
        .where(F.col("qty_rank") <= places)
    )


def rolling_receivable_index(ledger: DataFrame, quarters: int = 4) -> DataFrame:
    """Compute the rolling receivable index for each quarter in which a customer ordered.

    Each row covers orders placed in the trailing ``quarters`` quarters and due by its quarter end.
    """
    cohorts = ledger.groupBy(
        "customer_id",
        quarter_start("order_date").alias("placed_in"),
        quarter_start("due_date").alias("due_in"),
    ).agg(
        F.count("*").alias("orders"),
        F.sum("total_due").alias("value"),
        F.sum(receivable_weight()).alias("weight"),
    )
    is_due = F.col("due_in") <= F.col("quarter_start")
    value = money_sum_if(is_due, F.col("value"))
    # Cohorts per customer are bounded by the number of quarters. Repartition before the explode
    # to avoid shuffling the replicated rows.
    return (
        cohorts.repartition("customer_id")
        .withColumn("age", F.explode(F.lit(list(range(quarters)))))
        .withColumn("quarter_start", add_quarters("placed_in", F.col("age")))
        .groupBy("customer_id", "quarter_start")
        .agg(
            F.sum(F.when(is_due, F.col("orders")).otherwise(0)).alias(
                "number_of_orders"
            ),
            value.alias("orders_value"),
            divide_money(F.sum(F.when(is_due, F.col("weight"))), value).alias(
                "receivable_index"
            ),
            F.bool_or(F.col("age") == 0).alias("has_ordered"),
        )
        .where("has_ordered")
        .drop("has_ordered")
    )
