"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013). Per-feature learning rates let
it learn a rare insult from a few examples, while L1 regularisation keeps nearly all other weights
at exactly zero. Training shards are fitted in parallel and their weights averaged. Scoring
broadcasts the non-zero weights and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duebook.llm.batches import map_texts, limit_arrow_batch_size
from duebook.llm.columns import temp_column_name, text_or_empty
from duebook.sources.scratch import materialize, scratch_scope

REJECTION_THRESHOLD = 0.7

# Unigrams are hashed into the first block of features and word pairs into the second.
_BLOCK_BITS = 21
_PAIR_FEATURE_OFFSET = 1 << _BLOCK_BITS
_INTERCEPT_INDEX = 2 << _BLOCK_BITS

# Word pairs are bigrams plus skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)

# Feature values by type. Pairs are down-weighted because they are numerous and mostly noise.
_WORD_VALUE = 1.0
_PAIR_VALUE = 0.15
_INTERCEPT_VALUE = 3.0

_WORD_PATTERN = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_features(text: str) -> np.ndarray:
    """Return sorted, distinct feature indices for the full text, ignoring case and punctuation."""
    words = map(str.encode, _WORD_PATTERN.findall(text.casefold()))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    pair_hashes = [
        ((hashes[:-gap] * _HASH_MULTIPLIER + gap) ^ hashes[gap:]) * _HASH_MULTIPLIER
        for gap in _PAIR_DISTANCES
    ]
    features = (np.concatenate([hashes, *pair_hashes]) >> (64 - _BLOCK_BITS)).astype(
        np.int32
    )
    features[len(hashes) :] += _PAIR_FEATURE_OFFSET
    features = np.append(np.sort(features), np.int32(_INTERCEPT_INDEX))
    return features[np.diff(features, prepend=-1) > 0]


def _feature_values(features: np.ndarray) -> np.ndarray:
    values = np.where(features < _PAIR_FEATURE_OFFSET, _WORD_VALUE, _PAIR_VALUE).astype(
        np.float32
    )
    values[features == _INTERCEPT_INDEX] = _INTERCEPT_VALUE
    return values


def _logistic(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-feature learning rate ``alpha / (beta + norm of past gradients)``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.0
    epochs: int = 6

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], boost: float
    ) -> np.ndarray:
        """Fit a dense weight vector, using ``boost`` as the sample weight of toxic examples."""
        z_accumulators = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        grad_norms = np.zeros_like(z_accumulators)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = examples[index].astype(np.intp)
                label = labels[index]
                values = _feature_values(features)
                z = z_accumulators[features]
                norm = grad_norms[features]
                weights = self._weights(z, norm)
                error = (_logistic(weights @ values) - label) * (boost if label else 1)
                gradient = error * values
                new_norm = np.sqrt(norm * norm + gradient * gradient)
                z_accumulators[features] = (
                    z + gradient - (new_norm - norm) / self.alpha * weights
                )
                grad_norms[features] = new_norm
        is_active = (z_accumulators > self.l1) | (z_accumulators < -self.l1)
        weights = np.zeros(len(z_accumulators), np.float32)
        weights[is_active] = self._weights(
            z_accumulators[is_active], grad_norms[is_active]
        )
        return weights

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + norm) / self.alpha + self.l2)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature indices and their non-zero weights. The hash space caps the size at 34 MB."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_frame(cls, weights: DataFrame) -> ToxicityModel:
        """Load a model from a DataFrame with ``feature`` and ``weight`` columns."""
        table = weights.toArrow().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that can be saved with any writer."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    toxic_weight: float = 2.0,
    max_examples: int = 30_000,
    shard_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs``, using the 0/1 ``toxic`` column of ``labels``.

    Up to ``max_examples`` labelled ``doc_id`` values are sampled by hash, and each task trains on
    about ``shard_bytes`` of untruncated text. Toxic examples are rare, so they are weighted by
    ``toxic_weight``, and the intercept is then adjusted for equal class priors.

    Null ids and labels are ignored, rows are deduplicated, and an id with conflicting labels is
    treated as toxic. If either class is missing, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        hashed_rows = [
            (row["draw"], hashed_features(row["text"]), row["toxic"]) for row in rows
        ]
        _, features, shard_labels = zip(*sorted(hashed_rows, key=itemgetter(0)))
        if len(set(shard_labels)) < 2:
            return
        weights = optimiser.fit(features, shard_labels, toxic_weight)
        margins = np.array(
            [weights[indices] @ _feature_values(indices) for indices in features], float
        )
        weights[_INTERCEPT_INDEX] += (
            _fit_class_balance_offset(margins, np.array(shard_labels), toxic_weight)
            / _INTERCEPT_VALUE
        )
        active_features = np.flatnonzero(weights).astype(np.int32)
        yield pa.record_batch(
            {"feature": active_features, "weight": weights[active_features]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
        )
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = total_bytes // shard_bytes + 1
        shard_weights = (
            examples.withColumn("draw", F.xxhash64("text", "doc_id"))
            .withColumn("shard", F.pmod("draw", F.lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature int, weight float")
        )
        mean_weight = (F.sum("weight") / num_shards).cast("float").alias("weight")
        return ToxicityModel.from_frame(
            shard_weights.groupBy("feature").agg(mean_weight)
        )


def _fit_class_balance_offset(
    margins: np.ndarray, labels: np.ndarray, boost: float
) -> float:
    """Return the offset that calibrates the margins to equal class priors.

    An intercept learned online is biased toward recent examples, so it is first refitted by bisection.
    """
    sample_weights = np.where(labels, boost, 1)
    low = -50.0
    high = 50.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        errors = 0.5 + 0.5 * np.tanh((margins + mid) / 2) - labels
        low, high = (low, mid) if sample_weights @ errors > 0 else (mid, high)
    return low - math.log(sample_weights @ labels / (sample_weights @ (1 - labels)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Return ``docs`` with ``output_col`` set to the probability that the full ``text`` is toxic.

    Null text is treated as empty and scored by the intercept alone. Rows are scored independently,
    so duplicates are kept, and other columns pass through.
    """
    weighted_values = model.weights.astype(np.float64) * _feature_values(model.features)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, weighted_values)
    )

    def score_text(text: str) -> float:
        model_features, contributions = broadcast_model.value
        features = hashed_features(text)
        positions = np.searchsorted(model_features, features)
        in_bounds = positions < len(model_features)
        matches = positions[in_bounds][
            model_features[positions[in_bounds]] == features[in_bounds]
        ]
        return _logistic(contributions[matches].sum())

    return docs.withColumn(output_col, map_texts(docs, score_text, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    score_col = temp_column_name(docs)
    return (
        score_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
