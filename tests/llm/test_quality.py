"""Tests for document quality metrics and host filtering by smoothed failure rate."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duebook.llm.quality import fit_prior, evaluate_quality, url_host
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    collect_records,
    uses_python_workers,
    table,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def collect_quality_results(spark, texts):
    return collect_records(
        evaluate_quality(documents(spark, texts), host=F.lit("host")), "doc_id"
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "1",
        "10",
        "é",
        "😀",
        "#",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\n \nx\nx ",
        generate_text(0, 150_000, 60),
        "a " * 100_000,
    ]
    for text, row in zip(texts, collect_quality_results(spark, texts), strict=True):
        assert reference_metrics(text).items() <= row.items()


def test_each_rule_fails_only_beyond_its_threshold(spark):
    unique_words = [f"word{i}" for i in range(60)]
    cases = {
        " ".join(unique_words[:50]): [],
        " ".join(unique_words[:49]): ["too_short"],
        " ".join(unique_words[:45] + unique_words[:15]): [],
        " ".join(unique_words[:44] + unique_words[:16]): ["repeated_phrases"],
        " ".join(unique_words) + "#" * 15: [],
        " ".join(unique_words) + "#" * 16: ["symbols"],
        " ".join(unique_words) + "\nmenu" * 3: [],
        " ".join(unique_words) + "\nmenu" * 4: ["repeated_lines"],
        " ".join(word * 3 for word in unique_words): ["word_length"],
    }
    assert [
        row["failed_rules"] for row in collect_quality_results(spark, cases)
    ] == list(cases.values())


def test_rejects_low_quality_host_but_not_small_sample_host(spark):
    host_counts = {f"sound{i}": (19, 1 + i % 3) for i in range(20)}
    host_counts |= {"farm": (5, 45), "unlucky": (1, 2), None: (2, 30)}
    texts = [
        (text, host)
        for host, (n_passing, n_failing) in host_counts.items()
        for text in [generate_text(1, 60)] * n_passing + ["short"] * n_failing
    ]
    docs_df = table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(texts)], DOCS_SCHEMA
    )
    rows = collect_records(evaluate_quality(docs_df))
    assert {row["host"] for row in rows if row["host_rejected"]} == {"farm"}
    retained_counts = Counter(row["host"] for row in rows if row["kept"])
    assert retained_counts == {
        host: n_passing
        for host, (n_passing, _) in host_counts.items()
        if host != "farm"
    }


def test_fit_prior_recovers_beta_distribution(spark):
    rng = random.Random(2)
    host_params = [(rng.randrange(5, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    host_counts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in host_params
    ]
    prior = fit_prior(table(spark, host_counts, "host_docs long, host_failures long"))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_evaluates_skewed_hosts_without_python_workers(spark):
    host = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text"), "id"
    )
    result_df = evaluate_quality(docs_df, host)
    assert dict(result_df.groupBy("host_docs").count().collect()) == {
        10_000: 10_000,
        1: 20_000,
    }
    assert not uses_python_workers(result_df)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, generate_text(1, 60), "a", "x", "y")] * 2 + [
        (None, None, None, "x", "y")
    ]
    result_df = evaluate_quality(
        table(spark, rows, f"{DOCS_SCHEMA}, host string, kept string")
    )
    actual = [
        (row["doc_id"], row["host_docs"], row["kept"])
        for row in collect_records(result_df, "doc_id")
    ]
    assert actual == [(1, 2, True), (1, 2, True), (None, 1, False)]
    assert evaluate_quality(table(spark, [], DOCS_SCHEMA)).count() == 0


def test_extracts_normalized_host_from_url(spark):
    urls_df = documents(
        spark, ["https://WWW.Example.org:8080/a?b#c", "not a url", None]
    )
    assert [row[0] for row in urls_df.select(url_host(F.col("text"))).collect()] == [
        "example.org",
        None,
        None,
    ]
