"""Product sales reports, market basket analysis and order total reconciliation."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import (
    MONEY,
    WIDE_MONEY,
    divide_money,
    divide_integral,
    money_sum,
    money_sum_if,
)
from duebook.functions.ordering import product_report_order
from duebook.functions.payments import days_late
from duebook.operators.baskets import PAIR_KEY, Baskets, EquivalentProducts
from duebook.operators.components import connected_components
from duebook.operators.joins import join_skewed
from duebook.operators.orders import (
    lines_in_period,
    join_order_lines,
    order_items,
    product_names,
)
from duebook.periods import Period
from duebook.sources.scratch import materialize


def line_aggregates() -> list[Column]:
    """Return order line aggregates. Sums ignore nulls and are null if every input is null."""
    return [
        F.count("*").alias("line_count"),
        F.sum("order_qty").alias("total_qty"),
        money_sum("line_total").alias("total_value"),
    ]


def product_totals(orders: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """Return line count, quantity and value per product in ``period``, in the catalog or not."""
    return (
        lines_in_period(orders, lines, period)
        .groupBy("product_id")
        .agg(*line_aggregates())
    )


def product_averages(
    orders: DataFrame, lines: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return truncated average line quantity and value per catalog product in ``period``."""
    return _compute_averages(product_totals(orders, lines, period), products)


def product_customer_quantities(
    orders: DataFrame, lines: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return quantity and line count by catalog product and customer in ``period``."""
    return _filter_listed_purchases(
        _aggregate_purchases(orders, lines, period), products
    )


def product_statistics(
    orders: DataFrame, lines: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return each product's averages, followed by its customers by descending quantity."""
    purchases = materialize(_aggregate_purchases(orders, lines, period))
    totals = purchases.groupBy("product_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "total_qty", "total_value")
        )
    )
    return (
        _compute_averages(totals, products)
        .unionByName(
            _filter_listed_purchases(purchases, products), allowMissingColumns=True
        )
        .orderBy(*product_report_order())
    )


def top_customers_per_product(
    orders: DataFrame, lines: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return each catalog product's top customer in ``period``, by value and by order count.

    A null line total counts as 0, and ties are broken by the smallest customer id.
    """
    customer_totals = (
        lines_in_period(orders, lines, period)
        .groupBy("product_id", "customer_id")
        .agg(
            money_sum(F.coalesce("line_total", F.lit(0))).alias("value"),
            F.count_distinct("order_id").alias("orders"),
        )
    )

    def get_top_customer(measure: str) -> Column:
        return F.min_by("customer_id", F.struct(-F.col(measure), "customer_id"))

    top_customers = customer_totals.groupBy("product_id").agg(
        get_top_customer("value").alias("top_value_customer_id"),
        F.max("value").alias("top_value"),
        get_top_customer("orders").alias("top_orders_customer_id"),
        F.max("orders").alias("top_orders"),
    )
    return product_names(products).join(top_customers, "product_id")


def product_late_exposure(ledger: DataFrame, lines: DataFrame, day: date) -> DataFrame:
    """Return each product's sales due by ``day``, with the amounts paid late or left unpaid."""
    due = ledger.where(F.col("due_date") <= day).select(
        "order_id", days_late().alias("days_late")
    )
    value = F.col("line_total")
    delay = F.col("days_late")
    return (
        join_order_lines(due, lines)
        .groupBy("product_id")
        .agg(
            money_sum_if(value.isNotNull(), value).alias("sold_value"),
            money_sum_if(delay > 0, value).alias("late_value"),
            money_sum_if(delay.isNull(), value).alias("unpaid_value"),
            money_sum_if(delay > 0, value * delay, WIDE_MONEY).alias("late_value_days"),
        )
    )


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile order totals against line sums, including unmatched orders from either side."""
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count("line_total").alias("priced_lines"),
        money_sum("line_total").alias("lines_total"),
    )
    headers = orders.select("order_id", "total_due", F.lit(True).alias("has_header"))
    status = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(F.col("lines").isNull(), "no_lines")
        .when(F.col("priced_lines") < F.col("lines"), "unpriced_lines")
        .otherwise("complete")
    )
    return headers.join(line_totals, "order_id", "full").select(
        "order_id",
        "total_due",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        "lines_total",
        (F.col("total_due") - F.col("lines_total")).cast(MONEY).alias("difference"),
        status.alias("status"),
    )


def products_bought_together(lines: DataFrame, fewest_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``fewest_orders`` orders.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    baskets = Baskets.of(materialize(order_items(lines)))
    support_product = F.col("orders_a").cast("double") * F.col("orders_b")
    return baskets.frequent_pairs(fewest_orders).withColumn(
        "lift",
        F.col("shared_orders").cast("double") * baskets.order_count() / support_product,
    )


def product_groups(
    lines: DataFrame, fewest_orders: int = 3, least_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into connected components, each identified by its smallest product id.

    Two products share an edge if they co-occur in at least ``fewest_orders`` orders and the Jaccard
    similarity of their order sets is at least ``least_share``. Equivalent products are paired only
    once, and pairs whose order counts differ too much to reach that similarity are pruned.
    """
    equivalents = EquivalentProducts.of(materialize(order_items(lines)), fewest_orders)
    overlap = F.col("shared_orders")
    union_size = F.col("orders_a") + F.col("orders_b") - overlap
    pairs = Baskets.of(equivalents.items).frequent_pairs(
        fewest_orders, least_balance=least_share
    )
    edges = pairs.where(
        overlap * least_share.denominator >= union_size * least_share.numerator
    )
    components = materialize(
        connected_components(edges.select(*PAIR_KEY)).toDF("first_twin", "component")
    )
    group_ids = components.groupBy("component").agg(
        F.min("first_twin").alias("smallest")
    )
    labeled = join_skewed(
        equivalents.members,
        join_skewed(components, group_ids, "component"),
        "first_twin",
        "left",
    )
    members = materialize(
        labeled.select(
            "product_id", F.coalesce("smallest", "first_twin").alias("group_id")
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_skewed(members, group_sizes, "group_id")


def _aggregate_purchases(
    orders: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    period_lines = lines_in_period(orders, lines, period)
    return period_lines.groupBy("product_id", "customer_id").agg(*line_aggregates())


def _filter_listed_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    matched = join_skewed(
        purchases, products.select("product_id").distinct(), "product_id"
    )
    return matched.select(
        "product_id", "customer_id", F.col("total_qty").alias("order_qty"), "line_count"
    )


def _compute_averages(totals: DataFrame, products: DataFrame) -> DataFrame:
    return totals.join(product_names(products), "product_id").select(
        "product_id",
        "product_name",
        divide_integral(F.col("total_qty"), F.col("line_count")).alias(
            "avg_qty_per_line"
        ),
        divide_money(F.col("total_value"), F.col("line_count")).alias(
            "avg_value_per_line"
        ),
    )
