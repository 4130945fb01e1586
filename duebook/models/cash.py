"""Weekly cash receipts forecast.

Orders are first aggregated into cohorts by territory, order week (``sold``) and payment week
(``paid``). Week 0 is the first forecast week, so historical weeks have negative indices.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import money_sum_if
from duebook.sources.scratch import materialize

_RUN_RATE_WEEKS = 52


def cash_receipts_forecast(orders: DataFrame, day: date, weeks: int = 13) -> DataFrame:
    """Return forecast and actual receipts per territory for the ``weeks`` after ``day``.

    The forecast covers orders open on ``day`` and new sales at the trailing year's weekly run rate.
    Both are allocated to weeks using the historical collection profile. Data dated after ``day``
    does not affect the forecast.
    """
    forecast_start = F.lit(day + timedelta(days=1))
    sold_week, paid_week = (
        F.floor(F.datediff(col_name, forecast_start) / 7)
        for col_name in ("order_date", "paid_date")
    )
    cohorts = materialize(
        orders.groupBy(
            "territory_id", sold_week.alias("sold"), paid_week.alias("paid")
        ).agg(F.count("*").alias("orders"), F.sum("total_due").alias("value"))
    )
    week, value = F.col("week"), F.col("value")
    expected_receipts = value.cast("double") * _expected_share(
        week, _collection_profile(cohorts)
    )
    return (
        cohorts.withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .groupBy(
            "territory_id", F.date_add(forecast_start, week * 7).alias("week_start")
        )
        .agg(
            money_sum_if(F.col("paid") == week, value).alias("actual_value"),
            F.sum(expected_receipts).alias("forecast_value"),
            F.bool_or(F.col("sold") < 0).alias("has_history"),
        )
        .where("has_history")
        .drop("has_history")
    )


def _collection_profile(cohorts: DataFrame) -> list[float]:
    """Estimate the cumulative share of orders paid by age in weeks, up to the highest payment age.

    Uses the Kaplan-Meier estimator, with open orders right-censored at their current age. The
    number of ages collected to the driver is bounded by the date range.
    """
    sold_week = F.col("sold")
    paid_week = F.col("paid")
    observed_age = F.when(
        paid_week < 0, F.greatest(paid_week - sold_week, F.lit(0))
    ).otherwise(-sold_week - 1)
    age_totals = (
        cohorts.where(sold_week < 0)
        .groupBy(observed_age)
        .agg(
            F.sum("orders"), F.sum(F.when(paid_week < 0, F.col("orders")).otherwise(0))
        )
    )
    counts_by_age = {
        age: (orders, payments) for age, orders, payments in age_totals.collect()
    }
    max_payment_age = max(
        (age for age, (_, payments) in counts_by_age.items() if payments), default=0
    )
    at_risk = sum(orders for orders, _ in counts_by_age.values())
    survival_prob = 1.0
    profile = []
    for age in range(max_payment_age + 1):
        orders, payments = counts_by_age.get(age, (0, 0))
        survival_prob *= 1 - payments / max(at_risk, 1)
        at_risk -= orders
        profile.append(1 - survival_prob)
    return profile


def _expected_share(week: Column, profile: list[float]) -> Column:
    """Return a cohort's expected contribution to receipts in ``week``, as a share of its value.

    Open cohorts contribute their own payments. Cohorts from the trailing year also serve as a
    proxy for future sales.
    """
    sold_week = F.col("sold")
    paid_week = F.col("paid")
    cumulative_shares = F.lit(profile)

    def get_collected_share(age: Column) -> Column:
        return F.get(
            cumulative_shares, F.least(age, F.lit(len(profile) - 1)).cast("int")
        )

    is_open = (sold_week < 0) & (paid_week.isNull() | (paid_week >= 0))
    weekly_share = get_collected_share(week - sold_week) - get_collected_share(
        week - sold_week - 1
    )
    outstanding_share = 1 - get_collected_share(-sold_week - 1)
    receivables_share = F.when(
        is_open & (outstanding_share > 0), weekly_share / outstanding_share
    ).otherwise(0)
    is_recent = sold_week.between(-_RUN_RATE_WEEKS, -1)
    return receivables_share + F.when(
        is_recent, get_collected_share(week) / _RUN_RATE_WEEKS
    ).otherwise(0)
