"""Validate holiday changes and merge them into the holiday list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with a date and an action of exactly ``add`` or ``withdraw``."""
    return changes.where(_rejection_reason().isNull()).distinct()


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct rejected changes as received, with the first ``reason`` that applies."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def merge_holiday_changes(holidays: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge already validated ``changes`` into ``holidays``, returning one row per date.

    The latest change per date applies, by timestamp and then change id. An existing date keeps its
    lowest id, and new ids follow the current maximum. New dates are bounded by the calendar, so
    they are safe to collect into one array.
    """
    latest_action = F.max_by("action", F.struct("changed_at", "change_id"))
    actions = changes.groupBy("holiday_date").agg(latest_action.alias("action"))
    existing = holidays.groupBy("holiday_date").agg(
        F.min("holiday_id").alias("holiday_id")
    )
    merged = existing.join(actions, "holiday_date", "full")
    merged = merged.where(~F.col("action").eqNullSafe("withdraw"))
    is_new = F.col("holiday_id").isNull()
    max_id = holidays.agg(F.zeroifnull(F.max("holiday_id"))).scalar()
    inserts = (
        merged.where(is_new)
        .agg(F.sort_array(F.collect_list("holiday_date")).alias("days"))
        .select(F.posexplode("days").alias("index", "holiday_date"))
        .select((max_id + F.col("index") + 1).alias("holiday_id"), "holiday_date")
    )
    return merged.where(~is_new).select(*inserts.columns).union(inserts)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("holiday_date").isNull(), "missing_holiday_date")
        .when(F.col("action").isNull(), "missing_action")
        .when(~F.col("action").isin("add", "withdraw"), "unknown_action")
    )
