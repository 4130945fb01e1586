"""Tests for toxicity classifier training, sparsity and scoring."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from duebook.llm.toxicity import (
    Ftrl,
    ToxicityModel,
    drop_toxic,
    hashed_features,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    collect_records,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic stand-ins for toxic terms.
INSULTS = ["grobnik", "snarfle", "blorg"]


def labelled_text(seed):
    is_toxic = seed % 5 == 0
    insults = random.Random(seed).sample(INSULTS, 2) if is_toxic else ["", ""]
    return (
        f"{generate_text(seed, 20)} {insults[0]} {generate_text(-seed, seed % 40)} {insults[1]}",
        int(is_toxic),
    )


def train(spark, examples, **kwargs):
    texts, labels = zip(*examples)
    return train_toxicity(
        documents(spark, texts),
        table(spark, enumerate(labels), LABELS_SCHEMA),
        **kwargs,
    )


def score_texts(spark, texts, model):
    return [
        row["score"]
        for row in collect_records(
            score_toxicity(documents(spark, texts), model), "doc_id"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, map(labelled_text, range(900)), shard_bytes=80_000)


def test_shard_averaged_model_is_sparse_and_classifies_unseen_texts(spark, model):
    texts, labels = zip(*map(labelled_text, range(1000, 1200)))
    assert (
        tuple(int(score >= 0.7) for score in score_texts(spark, texts, model)) == labels
    )
    assert len(model.weights) < 100


def test_ftrl_matches_published_update_rule():
    optimiser = Ftrl(alpha=0.5, beta=1, l1=0.7, l2=0.1, epochs=9)
    features = [3, 8]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - 0.7, 0), z[i])
        return -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for _ in range(9):
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - 1
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    weights = optimiser.fit([np.array(features)], [1], boost=1)
    assert list(np.flatnonzero(weights)) == features
    assert weights[features] == pytest.approx(
        [compute_weight(i) for i in features], rel=1e-5
    )


def test_skip_grams_capture_word_order(spark):
    def make_example(seed):
        first, last = ("shut", "up") if seed % 2 else ("up", "shut")
        return f"{first} {generate_text(seed, 2)} {last}", seed % 2

    model = train(spark, map(make_example, range(800)))
    toxic_score, non_toxic_score = score_texts(
        spark, ["Shut it all up!", "up it all shut"], model
    )
    assert toxic_score > 0.7 > non_toxic_score


def test_features_ignore_case_punctuation_and_duplicates():
    assert np.array_equal(hashed_features("Éa, b!"), hashed_features("éA B"))
    assert len(hashed_features("a a a a a a")) == 1 + 3 + 1


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    *edge_case_scores, long_text_score = score_texts(
        spark, [*EDGE_CASE_TEXTS, "filler " * 300_000 + "grobnik blorg"], model
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score < 0.7 for score in edge_case_scores
    )
    assert long_text_score >= 0.7


def test_filter_preserves_duplicates_null_ids_and_colliding_columns(spark, model):
    non_toxic_rows = [
        (1, "fine", "a", "b"),
        (1, "fine", "a", "b"),
        (None, None, None, None),
    ]
    schema = "doc_id long, text string, score string, _______ string"
    docs_df = table(spark, [*non_toxic_rows, (2, "blorg snarfle", "c", "d")], schema)
    filtered_df = drop_toxic(docs_df, model)
    assert [
        tuple(row.values()) for row in collect_records(filtered_df, "doc_id")
    ] == non_toxic_rows
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_training_ignores_nulls_duplicates_and_partitioning(spark):
    examples = [(seed, *labelled_text(seed)) for seed in range(100)]
    schema = "doc_id long, text string, toxic int, shard int"
    clean_df = table(spark, examples, schema)
    noise_rows = [(None, "blorg", 0), (500, "blorg", None), (0, examples[0][1], 0)]
    noisy_df = table(
        spark, [*examples, *examples[:30], *noise_rows], schema
    ).repartition(5)
    expected = train_toxicity(clean_df, clean_df)
    actual = train_toxicity(noisy_df, noisy_df)
    assert np.array_equal(expected.weights, actual.weights) and len(actual.weights)


def test_model_round_trips_through_dataframe(spark, model):
    restored = ToxicityModel.from_frame(model.to_frame(spark))
    assert score_texts(spark, ["blorg", "fine"], restored) == score_texts(
        spark, ["blorg", "fine"], model
    )


def test_untrained_model_scores_every_text_one_half(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(empty_df, table(spark, [], LABELS_SCHEMA))
    assert score_texts(spark, ["blorg", None], model) == [0.5, 0.5]
    assert score_toxicity(empty_df, model).count() == 0


@pytest.mark.parametrize(
    "labels", [[1, 1, 0, 1, 0, 1, 0], [0] * 30 + [1] * 3, [1] * 9], ids=len
)
def test_uninformative_labels_do_not_flag_unseen_text(spark, labels):
    model = train(spark, [(f"word{i}", label) for i, label in enumerate(labels)])
    assert score_texts(spark, ["something new"], model)[0] < 0.51
