"""A random forest trained with DataFrame aggregations and evaluated as a plain SQL expression.

Features are binned by quantile. All trees are then trained together, one level at a time: an
aggregation builds per-node label histograms by feature and bin, cumulative sums over them score
every candidate split, and a join with the best splits routes examples to child nodes (Panda et al.,
VLDB 2009). Only integers are summed, so results do not depend on cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from duebook.llm.columns import array_literal
from duebook.sources.scratch import materialize, scratch_scope

_QUANTILES = [step / 32 for step in range(1, 32)]
_MIN_LEAF_SIZE = 2

# Fraction of the features sampled as split candidates at each node.
_FEATURE_FRACTION = 1 / 3

# Poisson(1) CDF: the probability that an example is bootstrapped at most 0, 1, 2, ... times.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))

_NODE_KEY = ["tree", "node"]


@dataclass(frozen=True)
class Forest:
    """A forest of SQL expressions over named feature columns, easy to read, store and compare."""

    trees: Sequence[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        trees: int,
        depth: int,
        seed: int,
    ) -> Forest:
        """Train on finite ``feature_cols`` and a ``label`` of 0 or 1. Empty input gives no trees.

        Splits minimize Gini impurity, and each leaf holds its fraction of positive labels. Only
        the splits, fewer than ``trees * 2 ** depth``, are returned to the caller or broadcast.
        """
        with scratch_scope(train_df.sparkSession):
            keyed_df = materialize(_with_keys(train_df, feature_cols, seed))
            if keyed_df.isEmpty():
                return cls(())
            binned_df = _with_bins(keyed_df, len(feature_cols))
            bounds = {
                (row.feature, row.bin): row
                for row in _compute_bin_bounds(binned_df).collect()
            }
            sampled_df = materialize(_bootstrap(binned_df, trees))
            roots = (
                sampled_df.groupBy("tree")
                .agg(F.sum("ones") / F.sum("weight"))
                .collect()
            )
            splits = _grow_trees(
                sampled_df,
                depth,
                math.ceil(_FEATURE_FRACTION * len(feature_cols)),
                seed,
            )

        def node_to_sql(tree: int, node: int, positive_rate: float) -> str:
            split = splits.get((tree, node))
            if split is None:
                return f"{positive_rate!r}D"
            left_bin = bounds[split.feature, split.bin]
            right_bin = bounds[split.feature, split.next_bin]
            left = node_to_sql(tree, 2 * node, split.left_share)
            right = node_to_sql(tree, 2 * node + 1, split.right_share)
            threshold = (left_bin.highest + right_bin.lowest) / 2
            return f"if(`{feature_cols[split.feature]}` <= {threshold!r}D, {left}, {right})"

        return cls(
            tuple(
                node_to_sql(tree, 1, positive_rate)
                for tree, positive_rate in sorted(roots)
            )
        )

    def vote(self) -> Column:
        """Return the mean tree prediction, from 0 to 1, or null if the forest has no trees."""
        predictions = F.array(*map(F.expr, self.trees)).cast("array<double>")
        total = F.aggregate(predictions, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, F.lit(len(self.trees)))


def _with_keys(
    train_df: DataFrame, feature_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return ``values``, ``label`` and a seeded hash ``key`` that differs even for duplicates."""
    values = F.array(*feature_cols).cast("array<double>").alias("values")
    counts_df = train_df.groupBy(
        values, F.col("label").cast("int").alias("label")
    ).count()
    exploded_df = counts_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    key = F.xxhash64(F.lit(seed), "values", "label", "copy")
    return exploded_df.select("values", "label", key.alias("key"))


def _with_bins(keyed_df: DataFrame, num_features: int) -> DataFrame:
    """Add ``bins``, which increase with the feature values. Each quantile gets its own bin."""
    quantiles = (
        F.percentile(F.col("values")[i], _QUANTILES) for i in range(num_features)
    )
    bin_edges = array_literal(
        keyed_df.agg(F.array(*quantiles)).first()[0], "array<array<double>>"
    )

    def assign_bin(value: Column, edges: Column) -> Column:
        return F.aggregate(
            edges, F.lit(0), lambda acc, edge: acc + F.sign(value - edge).cast("int")
        )

    return keyed_df.withColumn("bins", F.zip_with("values", bin_edges, assign_bin))


def _compute_bin_bounds(binned_df: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` value per ``feature`` and ``bin``."""
    exploded_df = binned_df.select(
        "values", F.posexplode("bins").alias("feature", "bin")
    )
    value = F.col("values")[F.col("feature")]
    return exploded_df.groupBy("feature", "bin").agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )


def _bootstrap(binned_df: DataFrame, trees: int) -> DataFrame:
    """Draw a bootstrap sample for each tree's root, with each row's sample count as ``weight``."""
    random_value = F.shiftrightunsigned(F.xxhash64("key", "tree"), 11) / 2**53
    weight = F.col("weight")
    return (
        binned_df.withColumn(
            "tree", F.explode(array_literal(list(range(trees)), "array<int>"))
        )
        .withColumn(
            "weight", sum((random_value > bound).cast("int") for bound in _POISSON_CDF)
        )
        .where(weight > 0)
        .withColumns({"node": F.lit(1).cast("long"), "ones": weight * F.col("label")})
        .select(*_NODE_KEY, "bins", "weight", "ones")
        .repartition("tree")
    )


def _grow_trees(
    sampled_df: DataFrame, depth: int, max_features: int, seed: int
) -> dict[tuple[int, int], Row]:
    """Return the splits keyed by tree and node. Node ``n`` has children ``2n`` and ``2n + 1``."""
    splits = {}
    goes_right = F.col("bins")[F.col("feature")] > F.col("bin")
    positive_rate = F.when(goes_right, F.col("right_share")).otherwise(
        F.col("left_share")
    )
    for level in range(1, depth + 1):
        splits_df = materialize(_find_best_splits(sampled_df, max_features, seed))
        level_splits = {
            (split.tree, split.node): split for split in splits_df.collect()
        }
        splits |= level_splits
        if not level_splits or level == depth:
            break
        impure_df = sampled_df.join(F.broadcast(splits_df), _NODE_KEY).where(
            (positive_rate > 0) & (positive_rate < 1)
        )
        children_df = impure_df.withColumn(
            "node", 2 * F.col("node") + goes_right.cast("int")
        )
        sampled_df = materialize(children_df.select(*sampled_df.columns))
    return splits


def _find_best_splits(sampled_df: DataFrame, max_features: int, seed: int) -> DataFrame:
    """Find each node's best split among ``max_features`` random features with positive gain."""
    histograms_df = (
        sampled_df.select(
            *_NODE_KEY, "weight", "ones", F.posexplode("bins").alias("feature", "bin")
        )
        .groupBy(*_NODE_KEY, "feature", "bin")
        .agg(F.sum("weight").alias("weight"), F.sum("ones").alias("ones"))
        .repartition(*_NODE_KEY)
    )
    feature_window = Window.partitionBy(*_NODE_KEY, "feature")
    running_window = feature_window.orderBy("bin")
    n_left = F.sum("weight").over(running_window)
    left_positives = F.sum("ones").over(running_window)
    n_right = F.sum("weight").over(feature_window) - n_left
    right_positives = F.sum("ones").over(feature_window) - left_positives
    split_stats = {
        "next_bin": F.lead("bin").over(running_window),
        "left_share": left_positives / n_left,
        "right_share": F.try_divide(right_positives, n_right),
        "smaller_side": F.least(n_left, n_right),
        "balance": n_left / (n_left + n_right) * n_right,
    }
    gain = F.col("balance") * (F.col("left_share") - F.col("right_share")) ** 2
    sampling_window = Window.partitionBy(*_NODE_KEY).orderBy(
        F.xxhash64(F.lit(seed), *_NODE_KEY, "feature")
    )
    split = F.struct(
        gain.alias("gain"), "feature", "bin", "next_bin", "left_share", "right_share"
    )
    return (
        histograms_df.withColumns(split_stats)
        .where((F.col("smaller_side") >= _MIN_LEAF_SIZE) & (gain > 0))
        .withColumn("turn", F.dense_rank().over(sampling_window))
        .where(F.col("turn") <= max_features)
        .groupBy(*_NODE_KEY)
        .agg(F.max(split).alias("split"))
        .select(*_NODE_KEY, "split.*")
    )
