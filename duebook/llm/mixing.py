"""Sample a training mix in which each source has its target share of tokens.

Weights are converted to token targets, entropy balancing derives per-document sampling rates, and
the rates are rounded to integer copy counts, all with DataFrame expressions. Text is never
shuffled: the solver aggregates a narrow projection, and one row per source is broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from duebook.llm.balancing import Multipliers, solve_dual, aggregate_dual_terms
from duebook.llm.columns import (
    WORD_PATTERN,
    array_literal,
    count_matches,
    temp_column_name,
    text_or_empty,
)
from duebook.sources.scratch import materialize, scratch_scope

Weights = Mapping[str | None, float] | Sequence[float]

# Successively finer priority buckets. Each holds at most about 1/scale of a source's documents.
_BAND_SCALES = (2**4, 2**11, 2**18)


def allocate_capped_targets(
    limits: np.ndarray, weights: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a limit."""
    targets = np.zeros(len(limits))
    active = weights > 0
    while active.any():
        remaining = total - targets[~active].sum()
        targets[active] = remaining * weights[active] / weights[active].sum()
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        active &= ~over_limit
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    hold: Sequence[Column] | None = None,
    seed: int = 0,
    max_sources: int = 100_000,
    max_passes: int = 200,
) -> DataFrame:
    """Add the ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns to ``docs``.

    The mix has ``volume`` times the corpus's tokens, allocated to each ``source`` by ``weights``.
    Sources missing from a mapping get zero weight. A sequence is assigned cyclically to the sources
    in code point order, nulls last. No document is sampled more than ``max_copies`` times; a
    source's shortfall is redistributed to the others. ``size`` is a document's token count and
    defaults to the word count of its ``text``.

    Reweighting sources shifts any feature that differs between them, so rates are exponentially
    tilted to keep the token-weighted mean of each expression in ``hold`` near the corpus mean.
    ``hold`` defaults to the log of the size, and null values are treated as zero.

    Each source's token count is within half a document of its target. The random draw depends only
    on ``doc_id`` and ``seed``, so runs are deterministic, and rows with the same id and size act as
    one document. A null source is treated as its own source. A null or negative size is treated as
    zero, and such documents get no copies. Other columns pass through. Raises an error if
    ``max_sources`` or ``max_passes`` is exceeded.
    """
    size = count_matches(text_or_empty("text"), WORD_PATTERN) if size is None else size
    sized_df = docs.withColumn("size", F.greatest(size.cast("long"), F.lit(0)))
    covariates = [F.log1p("size")] if hold is None else hold
    features = F.array(*(F.zeroifnull(col.cast("double")) for col in covariates)).cast(
        "array<double>"
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    source_name = F.make_valid_utf8(F.col("source").cast("string"))

    with scratch_scope(docs.sparkSession):
        features_df = sized_df.select(source_name, "size", features, random_value).toDF(
            "name", "size", "features", "draw"
        )
        features_df = materialize(features_df)
        stats = _SourceStats.of(features_df, len(covariates), max_sources)
        limits = max_copies * stats.sizes
        targets = allocate_capped_targets(
            limits, stats.weigh(weights), volume * stats.sizes.sum()
        )
        indexed_df = stats.number(
            features_df.where(F.col("size") > 0), F.col("name"), "source"
        )
        indexed_df = indexed_df.withColumn(
            "features", stats.standardise(F.col("features"))
        )
        rates = _SamplingRates.balance(
            indexed_df, stats, targets, max_copies, max_passes
        )
        rates_df = indexed_df.withColumn(
            "rate", rates.of(F.col("source"), F.col("features"))
        )
        cutoffs = _find_priority_cutoffs(rates_df, targets)

    index_col = temp_column_name(sized_df)
    rate = rates.of(F.col(index_col), stats.standardise(features))
    rounds_up = _sampling_priority(random_value, F.col("rate")) < _lookup_by_source(
        cutoffs, index_col
    )
    columns = {
        "source_size": _lookup_by_source(stats.sizes, index_col, "long"),
        "target": _lookup_by_source(targets, index_col),
        "rate": F.when(F.col("size") > 0, rate).otherwise(0.0),
    }
    copies = F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
    mixed_df = stats.number(sized_df, source_name, index_col).withColumns(columns)
    return mixed_df.withColumn("copies", copies.cast("int")).drop(index_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed_df.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, copy_indices))
    )


@dataclass(frozen=True, eq=False)
class _SourceStats:
    """Source names and sizes in code point order, with token-weighted feature statistics."""

    names: list[str | None]
    sizes: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(
        cls, features_df: DataFrame, num_features: int, max_sources: int
    ) -> _SourceStats:
        features = [F.col("features")[index] for index in range(num_features)]
        moments = [
            F.sum(F.col("size") * feature**power)
            for power in (1, 2)
            for feature in features
        ]
        rows = features_df.groupBy("name").agg(F.sum("size"), *moments)
        rows = rows.orderBy(F.asc_nulls_last("name")).take(max_sources + 1)
        if len(rows) > max_sources:
            raise ValueError(
                f"more than {max_sources} sources; group them or raise max_sources"
            )
        sizes = np.array([row[1] for row in rows], np.int64)
        totals = (
            np.array([row[2:] for row in rows])
            .reshape(len(rows), 2, num_features)
            .sum(axis=0)
        )
        means, mean_squares = totals / max(sizes.sum(), 1)
        variances = mean_squares - means**2
        deviations = np.sqrt(
            np.where(variances > 1e-12 * mean_squares, variances, math.inf)
        )
        return cls([row[0] for row in rows], sizes, means, deviations)

    def weigh(self, weights: Weights) -> np.ndarray:
        if isinstance(weights, Mapping):
            source_weights = [weights.get(name, 0) for name in self.names]
        else:
            source_weights = list(islice(cycle(weights), len(self.names)))
        if len(source_weights) < len(self.names) or not all(
            0 <= weight < math.inf for weight in source_weights
        ):
            raise ValueError("weights must be given, finite and not negative")
        return np.array(source_weights, float)

    def number(self, df: DataFrame, source_name: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the index of each row's source."""
        join_key = temp_column_name(df) + "name"
        indexed_names = F.posexplode(array_literal(self.names, "array<string>")).alias(
            output_col, join_key
        )
        lookup_df = df.sparkSession.range(0, 1, 1, 1).select(indexed_names)
        return df.join(
            F.broadcast(lookup_df), source_name.eqNullSafe(F.col(join_key))
        ).drop(join_key)

    def standardise(self, features: Column) -> Column:
        """Scale features to zero mean and unit variance. Constant features become zero."""
        feature_stats = enumerate(zip(self.means.tolist(), self.deviations.tolist()))
        return F.array(
            *((features[i] - mean) / stddev for i, (mean, stddev) in feature_stats)
        )


@dataclass(frozen=True, eq=False)
class _SamplingRates:
    """Sampling rates: constant for excluded or capped sources, tilted for the other (free) ones."""

    flat: np.ndarray
    free_numbers: np.ndarray
    multipliers: Multipliers
    cap: int

    @classmethod
    def balance(
        cls,
        df: DataFrame,
        stats: _SourceStats,
        targets: np.ndarray,
        cap: int,
        max_passes: int,
    ) -> _SamplingRates:
        base_rates = targets / np.maximum(stats.sizes, 1)
        num_features = len(stats.means)
        is_free = (base_rates > 0) & (base_rates < cap)
        free_indices = np.where(is_free, np.cumsum(is_free) - 1, -1)
        multipliers = Multipliers(np.log(base_rates[is_free]), np.zeros(num_features))
        if is_free.any():
            free_index = _lookup_by_source(free_indices, "source", "int")
            sampled_tokens = F.col("size") * _lookup_by_source(base_rates, "source")
            sums = (
                F.zeroifnull(F.sum(sampled_tokens * F.col("features")[i]))
                for i in range(num_features)
            )
            fixed_totals = np.array(
                df.where(free_index < 0).agg(F.array(*sums)).first()[0], float
            )
            free_df = df.where(free_index >= 0).withColumn("source", free_index)
            multipliers = solve_dual(
                lambda params: aggregate_dual_terms(free_df, params, cap),
                multipliers,
                targets[is_free],
                -fixed_totals,
                max_passes,
            )
        return cls(base_rates, free_indices, multipliers, cap)

    def of(self, source_index: Column, features: Column) -> Column:
        free_index = _lookup_by_source(self.free_numbers, source_index, "int")
        tilted_rate = F.exp(self.multipliers.exponent(free_index, features))
        return F.least(
            F.coalesce(tilted_rate, _lookup_by_source(self.flat, source_index)),
            F.lit(float(self.cap)),
        )


def _lookup_by_source(
    values: np.ndarray, source_index: Column | str, data_type: str = "double"
) -> Column:
    return F.get(array_literal(values.tolist(), f"array<{data_type}>"), source_index)


def _sampling_priority(random_value: Column, rate: Column) -> Column:
    """Return the sequential Poisson sampling priority (Ohlsson, 1998); null for integer rates."""
    return F.log(random_value) - F.log(rate - F.floor(rate))


def _find_priority_cutoffs(rates_df: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Find each source's priority cutoff below which rounding up best matches its target.

    Bucketed sums narrow down the cutoff's range, so only a small fraction of each source is sorted.
    """
    size = F.col("size")
    running_window = Window.partitionBy("source").orderBy("band")
    remaining = targets.copy()
    cutoffs = np.full(len(targets), np.finfo(float).max)
    for source_index, guaranteed_tokens in (
        rates_df.groupBy("source").agg(F.sum(F.floor("rate") * size)).collect()
    ):
        remaining[source_index] -= guaranteed_tokens

    def find_cutoff_buckets(
        df: DataFrame, bucket: Column, fraction: float
    ) -> list[Row]:
        """Return each source's first bucket to exceed the target, and the token count before it.

        Only ``fraction`` of the bucket's own tokens count toward exceeding the target.
        """
        buckets_df = df.groupBy("source", bucket.alias("band")).agg(
            F.sum(size).alias("size")
        )
        return (
            buckets_df.withColumn("before", F.sum(size).over(running_window) - size)
            .where(
                F.col("before") + fraction * size
                > _lookup_by_source(remaining, "source")
            )
            .groupBy("source")
            .agg(F.min("band"), F.min("before"))
            .collect()
        )

    priority = F.col("priority")
    priority_df = rates_df.withColumn(
        "priority", _sampling_priority(F.col("draw"), F.col("rate"))
    )
    candidates_df = priority_df.where(priority.isNotNull())
    for scale in _BAND_SCALES:
        for source_index, bucket, tokens_before in find_cutoff_buckets(
            candidates_df, F.floor(priority * scale), fraction=1
        ):
            remaining[source_index] -= tokens_before
            cutoffs[source_index] = (bucket + 1) / scale
        upper = _lookup_by_source(cutoffs, "source")
        candidates_df = priority_df.where(
            (priority >= upper - 1 / scale) & (priority < upper)
        )
    for source_index, cutoff, _ in find_cutoff_buckets(
        candidates_df, priority, fraction=0.5
    ):
        cutoffs[source_index] = cutoff
    return cutoffs
