"""Aggregators that reduce the partial rows appended to a table to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import money_sum
from duebook.functions.payments import latest_correction

Aggregator = Callable[[DataFrame], DataFrame]


def make_sum_aggregator(
    key_cols: Sequence[str], money_col: str, sum_cols: Sequence[str]
) -> Aggregator:
    """Build an aggregator that sums ``sum_cols`` by key, using ``money_sum`` for ``money_col``."""

    def aggregate(rows: DataFrame) -> DataFrame:
        sums = (
            (money_sum if name == money_col else F.sum)(name).alias(name)
            for name in sum_cols
        )
        return rows.groupBy(*key_cols).agg(*sums)

    return aggregate


def last_correction(rows: DataFrame) -> DataFrame:
    """Return the latest correction for each order."""
    return rows.groupBy("order_id").agg(*latest_correction())


def counted_corrections(rows: DataFrame) -> DataFrame:
    """Return the latest correction and the total correction count for each order."""
    correction_count = F.sum("correction_count").alias("correction_count")
    return rows.groupBy("order_id").agg(*latest_correction(), correction_count)


def last_revision(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision`` for each order, treating null as 0."""
    value_cols = [name for name in rows.columns if name != "order_id"]
    latest_values = (
        F.max_by(name, F.zeroifnull("revision")).alias(name) for name in value_cols
    )
    return rows.groupBy("order_id").agg(*latest_values).select(*rows.columns)


def still_late(rows: DataFrame) -> DataFrame:
    """Return each order's latest revision, treating a null ``overdue_days`` as a tombstone."""
    return last_revision(rows).where(F.col("overdue_days").isNotNull()).drop("revision")
