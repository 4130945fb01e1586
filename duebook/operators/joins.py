"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup`` that has none.

    Adaptive query execution splits a hot key over many tasks, but only if the join does not share
    its partitioning with an upstream or downstream aggregation. Joining on the bitwise complement
    of the first key, an integer id, matches the same rows and gives the join its own partitioning.
    Spark still broadcasts the lookup if it is small enough.

    Deduplicate ``df`` first. Skew is detected by compressed size, and identical rows compress too
    well to trigger it.
    """
    first_key, *other_keys = keys = [on] if isinstance(on, str) else on
    conditions = [F.bitwise_not(first_key) == F.bitwise_not(f"_{first_key}")]
    conditions += [F.col(key) == F.col(f"_{key}") for key in other_keys]
    aliases = {key: f"_{key}" for key in keys}
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to whether the row's ``key`` exists in ``other``."""
    keys = other.select(key).distinct().withColumn(output_col, F.lit(True))
    return join_skewed(df, keys, key, "left").withColumn(
        output_col, F.col(output_col).isNotNull()
    )
