"""Tests that source mixing meets token targets, respects the copy limit and is deterministic."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm.balancing import (
    Multipliers,
    DualAggregates,
    solve_dual,
    aggregate_dual_terms,
)
from duebook.llm.mixing import allocate_capped_targets, mix_sources, explode_copies
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    collect_records,
    uses_python_workers,
    table,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, tokens long, english boolean"


def assert_sources_near_targets(rows, source_col="source"):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[source_col]].append(row)
    for docs in by_source.values():
        assert {doc["source_size"] for doc in docs} == {
            sum(doc["size"] for doc in docs)
        }
        sampled_size = sum(doc["size"] * doc["copies"] for doc in docs)
        assert (
            abs(sampled_size - docs[0]["target"])
            <= max(doc["size"] for doc in docs) / 2 + 1e-6
        )


def reference_sums(sources, sizes, features, multipliers, max_rate):
    design_matrix = np.column_stack([np.ones(len(sizes)), features])
    log_excess = (
        multipliers.levels[sources] + features @ multipliers.tilts - math.log(max_rate)
    )
    sampled_sizes = sizes * max_rate * np.exp(np.minimum(log_excess, 0))
    hessian_weights = sampled_sizes * (log_excess < 0)
    source_one_hot = np.eye(len(multipliers.levels))[sources]
    return DualAggregates(
        sampled_sizes @ (1 + np.maximum(log_excess, 0)),
        np.einsum("ds,d,da->sa", source_one_hot, sampled_sizes, design_matrix),
        np.einsum(
            "ds,d,da,db->sab",
            source_one_hot,
            hessian_weights,
            design_matrix,
            design_matrix,
        ),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    sources = rng.choices(["web", "books", None], [6, 3, 1], k=6000)
    english_share = {"web": 0.8, "books": 0.3, None: 0.5}
    rows = [
        (doc_id, source, rng.randrange(1, 400), rng.random() < english_share[source])
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SIZED_DOCS_SCHEMA)


def test_redistributes_excess_until_targets_are_within_limits():
    limits = np.array([10, 40, 1000, 1000])
    weights = np.array([5, 2, 1, 0])
    assert allocate_capped_targets(limits, weights, 100).tolist() == [10, 40, 50, 0]
    assert allocate_capped_targets(limits, weights, 8).tolist() == [5, 2, 1, 0]
    assert allocate_capped_targets(limits, weights, 9999).tolist() == [10, 40, 1000, 0]


def test_tilted_rates_meet_targets_and_preserve_language_share(corpus):
    weights = {"web": 3, "books": 4, None: 1}
    mixed_df = mix_sources(
        corpus, weights, 0.8, 3, F.col("tokens"), hold=[F.col("english")]
    )
    rows = collect_records(mixed_df)
    assert_sources_near_targets(rows)
    size, rate, is_english = (
        np.array([row[key] for row in rows]) for key in ("size", "rate", "english")
    )
    assert size @ rate == pytest.approx(0.8 * size.sum(), rel=1e-4)
    assert (size * rate) @ is_english / (size @ rate) == pytest.approx(
        size @ is_english / size.sum(), abs=0.005
    )
    rates = {(row["source"], row["english"]): row["rate"] for row in rows}
    rate_ratios = [rates[source, True] / rates[source, False] for source in weights]
    assert rate_ratios == pytest.approx([rate_ratios[0]] * 3) and rate_ratios[0] > 1.3
    assert not uses_python_workers(
        mixed_df
    ) and "hashpartitioning" not in get_physical_plan(mixed_df)


def test_mix_is_deterministic_across_partitionings(corpus):
    first, second = (
        collect_records(
            mix_sources(docs_df, (5, 2, 1), 1.5, size=F.col("tokens")), "doc_id"
        )
        for docs_df in (corpus, corpus.repartition(7))
    )
    assert [row["copies"] for row in first] == [row["copies"] for row in second]
    assert {row["copies"] for row in first if row["source"] == "books"} == {2}
    assert_sources_near_targets(first)


def test_dual_aggregates_match_numpy_reference(spark):
    rng = np.random.default_rng(7)
    sources = np.arange(50) % 3
    sizes = rng.integers(1, 99, 50)
    features = rng.normal(size=(50, 2))
    rows = zip(sources.tolist(), sizes.tolist(), features.tolist())
    multipliers = Multipliers(np.array([0.5, -1, 0]), np.array([0.4, -0.3]))
    aggregates = aggregate_dual_terms(
        table(spark, rows, "source int, size long, features array<double>"),
        multipliers,
        2,
    )
    for actual, expected in zip(
        aggregates, reference_sums(sources, sizes, features, multipliers, 2)
    ):
        assert actual == pytest.approx(expected)


def test_solver_converges_on_small_skewed_corpora():
    for seed in range(1500):
        rng = np.random.default_rng(seed)
        num_sources = rng.integers(1, 6)
        sources = np.arange(num_sources + rng.integers(0, 12)) % num_sources
        sizes = np.ceil(rng.lognormal(4, 2, len(sources)))
        features = np.log1p(sizes)[:, None] - np.log1p(sizes) @ sizes / sizes.sum()
        features /= math.sqrt(sizes @ features[:, 0] ** 2 / sizes.sum()) + 1e-9
        base_rates = rng.choice([0.01, 0.5, 1, 1.5, 1.9, 1.999], num_sources)
        targets = base_rates * np.bincount(sources, sizes)

        def evaluate(multipliers):
            return reference_sums(sources, sizes, features, multipliers, 2)

        solution = solve_dual(
            evaluate,
            Multipliers(np.log(base_rates), np.zeros(1)),
            targets,
            np.zeros(1),
            200,
        )
        assert evaluate(solution).gradients[:, 0] == pytest.approx(targets, rel=1e-4)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    rows = [(doc_id, text, "a", "old", "mine") for doc_id, text in enumerate(texts)]
    rows += [
        (None, "null id", None, None, None),
        *[(50, "twice here", 'é"', None, None)] * 2,
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, source string, rate string, name string"
    )
    mixed_df = mix_sources(docs_df, (5, 2, 1), volume=1.99)
    result = collect_records(mixed_df, "doc_id")
    assert [row["copies"] for row in result[:3] + result[-4:]] == [0, 0, 0, 2, 2, 2, 2]
    assert result[0]["name"] == "mine"
    assert_sources_near_targets(result)
    assert [
        row["copy"]
        for row in collect_records(explode_copies(mixed_df).where("doc_id in (0, 7)"))
    ] == [0, 1]


def test_handles_empty_input_and_no_balancing_features(spark, corpus):
    assert mix_sources(corpus.limit(0), (1,), size=F.col("tokens")).count() == 0
    mixed_df = mix_sources(corpus, {"web": 1}, 0.3, size=F.col("tokens"), hold=[])
    assert mixed_df.select("source", "rate").distinct().count() == 3
    assert mixed_df.where("copies > 0").select("source").distinct().collect() == [
        ("web",)
    ]


def test_raises_when_source_or_pass_limit_is_exceeded(corpus):
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(corpus, (1,), size=F.col("tokens"), max_sources=2)
    with pytest.raises(ArithmeticError):
        mix_sources(
            corpus, (1,), size=F.col("tokens"), hold=[F.col("english")], max_passes=1
        )
