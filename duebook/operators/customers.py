"""Current and point-in-time lookups on versioned customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import join_skewed


def current_customers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each customer, with its ``version_count``.

    ``versions`` must be deduplicated. Timestamp ties go to the highest territory id, with nulls
    sorting lowest, so the result does not depend on arrival order.
    """
    latest = F.max(F.struct("modified_at", "territory_id"))
    return versions.groupBy("customer_id").agg(
        latest["territory_id"].alias("territory_id"),
        latest["modified_at"].alias("modified_at"),
        F.count("*").alias("version_count"),
    )


def with_home_territory(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``home_territory_id``, the customer's territory as of the end of the order date.

    An order that predates all versions uses the earliest, and an unknown customer gives null. Ties
    go to the highest territory id. A customer's history has at most one entry per calendar day.
    """
    modified_at = F.col("modified_at")
    territory = F.col("territory_id")
    histories = (
        versions.groupBy("customer_id", modified_at)
        .agg(F.max(territory).alias("territory_id"))
        .groupBy("customer_id", modified_at.cast("date").alias("day"))
        .agg(
            F.min_by(territory, modified_at).alias("first"),
            F.max_by(territory, modified_at).alias("last"),
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "first", "last"))).alias(
                "_history"
            )
        )
    )
    history = F.col("_history")
    history_to_date = F.filter(
        history, lambda entry: entry["day"] <= F.col("order_date")
    )
    home_territory = F.when(
        history[0]["day"] > F.col("order_date"), history[0]["first"]
    )
    home_territory = home_territory.otherwise(
        F.try_element_at(history_to_date, F.lit(-1))["last"]
    )
    joined = join_skewed(orders, histories, "customer_id", "left")
    return joined.withColumn("home_territory_id", home_territory).drop("_history")
