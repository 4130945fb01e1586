"""Projection of customer counts by payment term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.payments import EXTENDED_TERM, STANDARD_TERM
from duebook.reports.terms import INACTIVE, count_term_transitions

STATES = [INACTIVE, STANDARD_TERM, EXTENDED_TERM]


def term_mix_projection(ledger: DataFrame, quarters: int = 8) -> DataFrame:
    """Project the number of customers on each term, or inactive, for the next ``quarters``.

    Runs a Markov chain from the ledger's last quarter, with transition probabilities estimated
    from each customer's first order onward. A state with no observed transitions is absorbing.
    """
    initial_counts = (
        _count_customers_if(F.col("is_last") & (F.col("to_term") == state))
        for state in STATES
    )
    transition_rows = (
        F.array(*(_transition_probability(from_state, to_state) for to_state in STATES))
        for from_state in STATES
    )
    mix = F.aggregate(
        F.array_repeat("shares", "quarters_ahead"), F.col("start"), _next_quarter_mix
    )
    counts_by_state = F.explode(F.map_from_arrays(F.lit(STATES), mix))
    return (
        count_term_transitions(ledger)
        .agg(
            F.array(*initial_counts).alias("start"),
            F.array(*transition_rows).alias("shares"),
        )
        .withColumn("quarters_ahead", F.explode(F.sequence(F.lit(0), F.lit(quarters))))
        .select(
            "quarters_ahead", counts_by_state.alias("term_state", "expected_customers")
        )
    )


def _count_customers_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("customer_count"))), F.lit(0.0))


def _transition_probability(from_state: int, to_state: int) -> Column:
    is_from_state = F.col("from_term") == from_state
    observed_rate = F.try_divide(
        _count_customers_if(is_from_state & (F.col("to_term") == to_state)),
        _count_customers_if(is_from_state),
    )
    return F.coalesce(observed_rate, F.lit(float(from_state == to_state)))


def _next_quarter_mix(mix: Column, shares: Column) -> Column:
    """Multiply the state vector ``mix`` by the transition matrix ``shares``."""
    indices = range(len(STATES))
    return F.array(*(sum(mix[i] * shares[i][j] for i in indices) for j in indices))
