"""Compute sampling rates with entropy balancing (Hainmueller, Political Analysis 2012).

Entropy balancing minimises relative entropy to the original corpus while meeting each source's
token target and preserving the token-weighted means of selected features. Rates have the form
``min(cap, exp(levels[source] + tilts . features))``, where the intercepts (``levels``) and
coefficients (``tilts``) minimise a convex dual. Each Newton iteration runs one aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.columns import array_literal

# Targets and the cap can make a mean infeasible, so tilts are regularised with a cosh penalty.
# For a standardised feature that varies within sources, about 2% of the drift remains.
_RIDGE = 0.02

_TOLERANCE = 1e-4
_MAX_STEP = 4.0


class Multipliers(NamedTuple):
    """Dual variables: per-source intercepts (``levels``) and feature coefficients (``tilts``)."""

    levels: np.ndarray
    tilts: np.ndarray

    def exponent(self, source_index: Column, features: Column) -> Column:
        """Return the log of a row's uncapped sampling rate, given its source index."""
        level = F.get(
            array_literal(self.levels.tolist(), "array<double>"), source_index
        )
        return sum(
            (features[i] * tilt for i, tilt in enumerate(self.tilts.tolist())), level
        )


class DualAggregates(NamedTuple):
    """The data term of the dual objective and its per-source derivatives, from one pass.

    Derivatives are indexed by the source's level first, followed by the tilts.
    """

    value: float
    gradients: np.ndarray
    hessians: np.ndarray


def aggregate_dual_terms(
    df: DataFrame, multipliers: Multipliers, cap: float
) -> DualAggregates:
    """Aggregate dual terms from ``source`` (0-based index), ``size`` and ``features`` (array)."""
    covariates = [
        F.lit(1.0),
        *(F.col("features")[i] for i in range(len(multipliers.tilts))),
    ]
    log_excess = F.col("exponent") - math.log(cap)
    sampled_size = F.col("size") * cap * F.exp(F.least(log_excess, F.lit(0.0)))
    curvature = F.when(log_excess < 0, F.col("taken")).otherwise(0.0)
    by_source = (
        df.withColumn(
            "exponent", multipliers.exponent(F.col("source"), F.col("features"))
        )
        .withColumn("taken", sampled_size)
        .groupBy("source")
        .agg(
            F.sum(F.col("taken") * (1 + F.greatest(log_excess, F.lit(0.0)))),
            F.array(*(F.sum(F.col("taken") * x) for x in covariates)),
            F.array(
                *(
                    F.array(*(F.sum(curvature * x * y) for y in covariates))
                    for x in covariates
                )
            ),
        )
    )
    _, values, gradients, hessians = zip(*sorted(by_source.collect()))
    return DualAggregates(math.fsum(values), np.array(gradients), np.array(hessians))


def solve_dual(
    evaluate: Callable[[Multipliers], DualAggregates],
    initial: Multipliers,
    targets: np.ndarray,
    feature_totals: np.ndarray,
    max_passes: int,
) -> Multipliers:
    """Run damped Newton iterations to match the source ``targets`` and ``feature_totals``.

    Raises ``ArithmeticError`` if it does not converge within ``max_passes`` calls to ``evaluate``.
    """
    ridge = _RIDGE * targets.sum()
    current = initial
    best_dual = math.inf
    step_limit = _MAX_STEP
    for _ in range(max_passes):
        aggregates = evaluate(current)
        gradient = Multipliers(
            aggregates.gradients[:, 0] - targets,
            aggregates.gradients[:, 1:].sum(axis=0)
            - feature_totals
            + ridge * np.sinh(current.tilts),
        )
        if (
            np.abs([*gradient.levels / targets, *gradient.tilts / targets.sum()]).max()
            <= _TOLERANCE
        ):
            return current
        penalty = ridge * np.cosh(current.tilts).sum()
        dual = (
            aggregates.value
            - current.levels @ targets
            - current.tilts @ feature_totals
            + penalty
        )
        if dual <= best_dual + 1e-12 * targets.sum():
            best = current
            best_dual = dual
            best_gradient = gradient
            hessians = aggregates.hessians
            step_limit = min(2 * step_limit, _MAX_STEP)
        else:
            # The rejected step moved rates below the cap, so include the curvature at that point.
            hessians = (hessians + aggregates.hessians) / 2
            step_limit = step_limit / 4
        step = _newton_step(
            hessians, best_gradient, ridge * np.cosh(best.tilts), step_limit
        )
        current = Multipliers(best.levels - step.levels, best.tilts - step.tilts)
    raise ArithmeticError(f"entropy balancing did not converge in {max_passes} passes")


def _newton_step(
    hessians: np.ndarray,
    gradient: Multipliers,
    ridge_diag: np.ndarray,
    step_limit: float,
) -> Multipliers:
    """Compute a damped Newton step using the Schur complement.

    Sources share no rows, so their levels can be eliminated and only the tilts need a linear solve.
    Capped rates contribute no curvature. Damping keeps the step within ``step_limit`` in that
    case, and decays as the gradient approaches zero.
    """
    level_diag = (
        hessians[:, 0, 0] + np.abs(gradient.levels) / step_limit + np.finfo(float).tiny
    )
    coupling = hessians[:, 0, 1:]
    means = coupling / level_diag[:, None]
    reduced_gradient = gradient.tilts - gradient.levels @ means
    damping = np.diag(ridge_diag + np.linalg.norm(reduced_gradient) / step_limit)
    tilt_step = np.linalg.solve(
        hessians[:, 1:, 1:].sum(axis=0) - coupling.T @ means + damping, reduced_gradient
    )
    return Multipliers(gradient.levels / level_diag - means @ tilt_step, tilt_step)
