"""Tests that branch-and-bound top-k search exactly matches brute-force search."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm.search import quantize, top_k_search
from tests.llm.corpus import get_physical_plan, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, rows, k, skip_own_id):
    results = []
    for query_id, query in queries:
        candidates = [row for row in rows if not (skip_own_id and row[0] == query_id)]
        top_k = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def search(spark, queries, rows, *args, **kwargs):
    dfs = (table(spark, records, VECTORS_SCHEMA) for records in (queries, rows))
    return sorted(map(tuple, top_k_search(*dfs, *args, **kwargs).collect()))


@pytest.mark.parametrize(
    ("spread", "dimensions", "skip_own_id"),
    [(100, 70, True), (1, 33, True), (50, 3, False), (3 * 10**8, 40, True)],
    ids=["ordinary", "many ties", "few dimensions", "beyond doubles"],
)
def test_search_matches_brute_force(spark, spread, dimensions, skip_own_id):
    rng = np.random.default_rng(10)
    vectors = rng.integers(-spread, spread + 1, (1500, dimensions))
    vectors[::3] = vectors[0]
    rows = list(zip((rng.permutation(1500) - 700).tolist(), vectors.tolist()))
    actual = search(
        spark, rows[:40], rows, 5, skip_own_id, block_queries=16, block_rows=800
    )
    assert actual == brute_force_search(rows[:40], rows, 5, skip_own_id)


def test_single_task_handles_many_queries_and_large_k(spark):
    rows = list(
        enumerate(np.random.default_rng(11).integers(-9, 9, (300, 20)).tolist())
    )
    assert search(spark, rows, rows, 100, True) == brute_force_search(
        rows, rows, 100, True
    )


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, -2]), (2, [-3]), (3, []), (4, [0, 1, 5])]
    ignored_rows = [(5, None), (6, [1, None]), (None, [9, 9]), valid_rows[0], (2, [7])]
    assert search(
        spark, valid_rows + ignored_rows, valid_rows + ignored_rows, 5, True
    ) == brute_force_search(valid_rows, valid_rows, 5, True)


def test_clamps_scores_to_int64_range(spark):
    rows = [(1, [2**62]), (2, [-(2**62)])]
    assert search(spark, rows[:1], rows, 2) == [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, -(2**63)),
    ]


def test_handles_empty_inputs_and_column_collisions(spark):
    assert search(spark, [], [(1, [1])], 1) == search(spark, [(1, [1])], [], 1) == []
    vectors_df = table(
        spark, [(1, [2], "a", "b")], f"{VECTORS_SCHEMA}, score string, own_block string"
    )
    result_df = top_k_search(vectors_df, vectors_df, 1)
    assert result_df.collect() == [(1, 1, 1, 4)]
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, None, float("nan"), float("-inf")]
    vectors_df = table(spark, [(vector,)], "embedding array<float>")
    assert vectors_df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
