"""Tests for secret scanning and its random forest classifier. All credentials are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from duebook.llm.forest import Forest
from duebook.llm.secret_scan import (
    CANDIDATE_PATTERN,
    find_candidates,
    finding_features,
    frequent_words,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    collect_records,
    uses_python_workers,
    table,
)

FILES_SCHEMA = "doc_id long, text string, path string"
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
SECRET_LINE = 'api_key = "q7Zp2Lx9Vb4Nw8Rt1Ks6Hd3F"'


def made_up_file(seed):
    """Generate a file row. Every fifth seed has a secret; negatives differ in name, path or value."""
    rng = random.Random(seed)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
    )
    name = rng.choice(["api_key", "token", "password"])
    path = "src/client.py"
    if seed % 5 == 1:
        name = rng.choice(["checksum", "commit"])
    elif seed % 5 == 2:
        path = "tests/client.py"
    elif seed % 5 == 3:
        value = "".join(
            rng.choices(["Insert", "Your", "Token", "Here", "Example"], k=5)
        )
    elif seed % 5 == 4:
        value = "x" * len(value)
    return (
        seed,
        f'{generate_text(seed, 9)} {name} = "{value}" {generate_text(-seed, 9)}',
        path,
    )


@pytest.fixture(scope="module")
def findings(spark):
    candidates_df = find_candidates(
        table(spark, map(made_up_file, range(600)), FILES_SCHEMA)
    )
    return candidates_df.withColumn("is_secret", F.col("doc_id") % 5 == 0)


@pytest.fixture(scope="module")
def model(findings):
    return train_secret_model(findings)


def test_candidates_and_offsets_match_regex_scan(spark):
    rng = random.Random(13)
    fragments = ["abcdefgh", "0123456789", "=", '"', "'", " ", "😀", "é", "\n", "-/"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, f"{SECRET_LINE} é\n" * 5000]
    docs_df = documents(spark, texts).withColumn("path", F.lit(None))
    rows = collect_records(find_candidates(docs_df), "doc_id", "start")
    assert [
        (row["doc_id"], row["candidate"], row["start"], row["end"]) for row in rows
    ] == [
        (doc_id, match[0], *match.span())
        for doc_id, text in enumerate(texts)
        for match in re.finditer(CANDIDATE_PATTERN, text or "", re.ASCII)
    ]
    for row in rows:
        text = texts[row["doc_id"]]
        assert text.endswith(row["before"], 0, row["start"]) and text.startswith(
            row["after"], row["end"]
        )


def test_finding_features_match_expected_values(spark):
    finding_df = table(
        spark,
        [("MyToken9key", 'the sha, auth_key = "', '" end', "docs/a.toml")],
        FINDINGS_SCHEMA,
    )
    [row] = collect_records(
        finding_df.withColumns(finding_features(["token", "ken", "key"]))
    )
    expected = {
        "length": 11,
        "class_changes": 5 / 11,
        "letter_digit_changes": 2 / 11,
        "dictionary_coverage": 8 / 11,
        "assigned": 1,
        "named_secret": 1,
        "named_harmless": 0,
        "secret_cues": 2,
        "harmless_cues": 1,
        "in_samples": 1,
        "in_settings": 1,
        "in_generated": 0,
    }
    assert expected.items() <= row.items()


def test_classifies_held_out_files_without_python_workers_or_shuffle(spark, model):
    scanned_df = scan_secrets(
        table(spark, map(made_up_file, range(1000, 1400)), FILES_SCHEMA), model
    )
    is_correct = [
        row["is_secret"] == (row["doc_id"] % 5 == 0)
        for row in collect_records(scanned_df)
    ]
    assert len(is_correct) == 400 and sum(is_correct) >= 392
    assert not uses_python_workers(scanned_df) and "Exchange" not in get_physical_plan(
        scanned_df
    )


def test_training_ignores_duplicates_unlabelled_rows_and_partitioning(findings, model):
    unlabelled_df = findings.withColumn("is_secret", F.lit(None).cast("boolean"))
    assert (
        train_secret_model(findings.union(findings).union(unlabelled_df).repartition(5))
        == model
    )


def test_sql_forest_learns_feature_interaction(spark):
    points = [(float(x % 20), float(x // 20)) for x in range(400)]
    rows = [(x, y, float((x < 10) and (y > 4))) for x, y in points]
    train_df = table(spark, rows, "x double, y double, label double")
    forest = Forest.fit(train_df, ["x", "y"], trees=9, depth=6, seed=0)
    assert train_df.where(F.round(forest.vote()) != F.col("label")).count() == 0


def test_stump_splits_informative_feature_at_class_midpoint(spark):
    rows = [(1.0, 7.0, 0.0)] * 990 + [(0.0, 7.0, 1.0)] * 20
    train_df = table(spark, rows, "count double, values double, label double")
    forest = Forest.fit(train_df, ["values", "count"], trees=4, depth=3, seed=0)
    assert forest.trees == ("if(`count` <= 0.5D, 1.0D, 0.0D)",) * 4


def test_unsplit_trees_predict_positive_rate_of_their_sample(spark):
    rows = [(1.0, float(i % 4 == 0)) for i in range(800)]
    train_df = table(spark, rows, "x double, label double")
    forest = Forest.fit(train_df, ["x"], trees=16, depth=3, seed=0)
    assert len(set(forest.trees)) > 8
    assert train_df.select(forest.vote()).first()[0] == pytest.approx(0.25, abs=0.02)


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    rows = [(None, SECRET_LINE, None, "x", "y")] * 2 + [
        (1, "ab" * 50_000, None, "x", "y")
    ]
    docs_df = table(spark, rows, f"{FILES_SCHEMA}, score string, length string")
    results = collect_records(scan_secrets(docs_df, model), "doc_id")
    assert [(row["end"], row["is_secret"]) for row in results] == [
        (100_000, False),
        (35, True),
        (35, True),
    ]


def test_untrained_model_flags_every_candidate(spark):
    untrained_model = train_secret_model(table(spark, [], FINDINGS_SCHEMA))
    [row] = collect_records(
        scan_secrets(table(spark, [(1, "x" * 20, "")], FILES_SCHEMA), untrained_model)
    )
    assert (row["score"], row["is_secret"]) == (1.0, True)
    assert scan_secrets(table(spark, [], FILES_SCHEMA), untrained_model).count() == 0


def test_frequent_words_breaks_ties_alphabetically(spark):
    docs_df = documents(
        spark, ["pear fig, fig apple éclair", None, "to to to pear apple fig"]
    )
    assert frequent_words(docs_df, 2) == ["fig", "apple"]
