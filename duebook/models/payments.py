"""Models that predict late payment and days to pay for new orders.

Both use point-in-time payment history features, computed the same way for training and scoring.
Payments dated on or after the start of the prediction period are excluded to prevent leakage.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import (
    STANDARD_TERM,
    days_to_pay,
    is_extended,
    is_late,
    is_unpaid,
)
from duebook.models.habits import (
    scale_days,
    is_payment_observed,
    unscale_days,
    with_payment_history,
)
from duebook.periods import Period
from duebook.sources.scratch import materialize

_REGULARISATION = 1e-4


def late_payment_model(ledger: DataFrame, period: Period) -> DataFrame:
    """Predict the probability that each order in ``period`` is not paid by its due date.

    Trains a logistic regression on orders due before the period. ``missed`` holds the actual
    outcome for evaluation.
    """
    period_start, _ = period.bounds()
    scaled_term = scale_days(F.datediff("due_date", "order_date"))
    certainty = F.col("certainty")
    # The gap between typical delay and payment term is more informative with more payment history.
    term_gaps = [
        (F.col(col_name) - scaled_term) * certainty
        for col_name in ("habit", "recent_habit")
    ]
    training_set, scoring_set = _build_train_and_scoring_sets(
        ledger,
        period,
        learns=F.col("due_date") < period_start,
        outcome=(is_unpaid() | is_late()).alias("missed"),
        features=[
            *term_gaps,
            certainty,
            F.col("open_share"),
            is_extended(),
            _log_order_value(),
        ],
    )
    miss_probability = F.lit(0.5)
    if not training_set.isEmpty():
        labelled = training_set.withColumn("label", F.col("missed").cast("double"))
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(labelled)
        scoring_set = model.transform(scoring_set)
        # The probability vector has no positive-class entry if all training labels are negative.
        miss_probability = F.coalesce(
            F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
        )
    return scoring_set.select(
        "order_id", "missed", miss_probability.alias("miss_probability")
    )


def days_to_pay_model(orders: DataFrame, period: Period) -> DataFrame:
    """Predict days to pay for each order in ``period``.

    Trains a linear regression on all orders placed and paid before the period, including prepaid
    ones. The label is transformed with ``scale_days``, so the model estimates the typical delay
    rather than a mean inflated by a few very late payments. ``actual_days`` holds the actual
    outcome, or null if unpaid.
    """
    period_start, _ = period.bounds()
    training_set, scoring_set = _build_train_and_scoring_sets(
        orders,
        period,
        learns=is_payment_observed(period_start),
        outcome=days_to_pay().alias("actual_days"),
        features=[
            *map(F.col, ("habit", "recent_habit", "certainty")),
            _log_order_value(),
        ],
    )
    predicted_days = F.lit(float(STANDARD_TERM))
    if not training_set.isEmpty():
        labelled = training_set.withColumn("label", scale_days(F.col("actual_days")))
        scoring_set = (
            LinearRegression(regParam=_REGULARISATION)
            .fit(labelled)
            .transform(scoring_set)
        )
        predicted_days = unscale_days(F.col("prediction"))
    return scoring_set.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _build_train_and_scoring_sets(
    orders: DataFrame,
    period: Period,
    learns: Column,
    outcome: Column,
    features: list[Column],
) -> tuple[DataFrame, DataFrame]:
    """Build outcomes and feature vectors for training (``learns``) and scoring (``period``) orders."""
    orders_with_history = with_payment_history(
        orders.where(learns | period.contains("order_date")), period.begin
    )
    feature_array = F.array(*(feature.cast("double") for feature in features)).alias(
        "features"
    )
    materialized = materialize(
        orders_with_history.select(
            "order_id", learns.alias("learns"), outcome, feature_array
        )
    )
    examples = materialized.withColumn("features", array_to_vector(F.col("features")))
    return examples.where(F.col("learns")), examples.where(~F.col("learns"))


def _log_order_value() -> Column:
    return F.log1p(F.abs(F.col("total_due").cast("double")))
