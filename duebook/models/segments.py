"""Segments of customers who pay alike."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import divide_integral
from duebook.functions.payments import days_to_pay, is_late, is_unpaid
from duebook.operators.lineup import SlicedWindow, running_count
from duebook.sources.scratch import materialize

FEATURE_COLUMNS = ["mean_days", "late_share", "unpaid_share"]

Centroids = dict[int, tuple[float, ...]]


def payer_profiles(ledger: DataFrame, day: date, fewest_payments: int = 3) -> DataFrame:
    """How each customer with enough payments has paid the orders that fell due by ``day``."""
    return (
        ledger.where(F.col("due_date") <= day)
        .groupBy("customer_id")
        .agg(
            F.avg(days_to_pay()).alias("mean_days"),
            (F.count_if(is_late()) / F.count("*")).alias("late_share"),
            (F.count_if(is_unpaid()) / F.count("*")).alias("unpaid_share"),
            F.count("paid_date").alias("payments"),
        )
        .where(F.col("payments") >= fewest_payments)
        .drop("payments")
    )


def payer_segments(
    ledger: DataFrame,
    day: date,
    segments: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 200,
) -> DataFrame:
    """Payer profiles clustered by k-means, with each trait scaled to unit variance.

    The clusters start as equal groups by ``mean_days``, and all sums are exact, so the outcome does
    not depend on the size of the cluster. They have settled once an iteration moves at most the
    share ``tolerance`` of the customers; the job fails if ``max_iterations`` do not get there.
    ``segment`` 1 holds the quickest payers, and a segment that loses all its customers is dropped.
    """
    profiles = materialize(payer_profiles(ledger, day))
    customers, deviations = _compute_feature_stats(profiles)
    if not deviations:
        return profiles.withColumn("segment", F.lit(1))
    ranked = (
        SlicedWindow.of(profiles, ["mean_days", "customer_id"])
        .measure(place=running_count())
        .rows
    )
    equal_group = divide_integral((F.col("place") - 1) * segments, F.lit(customers))
    cluster = F.lit(-1)
    centres, _ = _update_centroids(ranked, cluster, equal_group)
    for _ in range(max_iterations):
        before = cluster
        cluster = _nearest_centroid(centres, deviations)
        centres, moved = _update_centroids(profiles, before, cluster)
        if moved <= tolerance * customers:
            quickest_first = F.lit(sorted(centres, key=centres.get))
            segment = F.array_position(quickest_first, cluster).cast("int")
            return profiles.withColumn("segment", segment)
    raise ArithmeticError(f"the segments did not settle in {max_iterations} iterations")


def _deterministic_mean(value: Column) -> Column:
    """A mean that, unlike one of doubles, is the same in whatever order rows are added."""
    return F.sum(value.cast("decimal(28,12)")).cast("double") / F.nullifzero(
        F.count("*")
    )


def _compute_feature_stats(profiles: DataFrame) -> tuple[int, dict[str, float]]:
    """The number of customers, and the standard deviation of each trait that is not constant."""
    customers, *means = profiles.agg(
        F.count("*"), *(_deterministic_mean(F.col(one)) for one in FEATURE_COLUMNS)
    ).first()
    squares = (
        (F.col(trait) - F.lit(mean)) ** 2 for trait, mean in zip(FEATURE_COLUMNS, means)
    )
    variances = profiles.agg(*map(_deterministic_mean, squares)).first()
    return customers, {
        trait: math.sqrt(one) for trait, one in zip(FEATURE_COLUMNS, variances) if one
    }


def _update_centroids(
    profiles: DataFrame, before: Column, cluster: Column
) -> tuple[Centroids, int]:
    """The mean traits of each ``cluster``, and how many customers were in another ``before``."""
    rows = (
        profiles.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.count_if(F.col("cluster") != before),
            *(_deterministic_mean(F.col(one)) for one in FEATURE_COLUMNS),
        )
        .collect()
    )
    return {row[0]: row[2:] for row in sorted(rows)}, sum(row[1] for row in rows)


def _nearest_centroid(centres: Centroids, deviations: dict[str, float]) -> Column:
    def distance(centre: tuple[float, ...]) -> Column:
        means = dict(zip(FEATURE_COLUMNS, centre))
        return sum(
            ((F.col(one) - means[one]) / scale) ** 2
            for one, scale in deviations.items()
        )

    distances = F.array(*map(distance, centres.values()))
    closest = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(list(centres)), closest)
