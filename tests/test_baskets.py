"""Tests for product co-occurrence counts and connected product groups."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duebook.operators.baskets import Baskets
from duebook.operators.components import connected_components
from duebook.operators.orders import order_items
from duebook.reports.products import product_groups
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df

LINES_SCHEMA = "order_id bigint, product_id bigint"


@pytest.mark.parametrize(
    ("small", "at_least"), [(1, 3), (6, 1), (6, 3), (6, 5), (1000, 3)]
)
def test_frequent_pairs_match_brute_force_for_any_basket_size_threshold(
    spark, small, at_least
):
    rng = random.Random(small)
    sizes = [1, 2, 3, 5, 6, 7, 7, 20] * 12 + [90]
    baskets = [rng.choices(range(50), k=size) for size in sizes]
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    order_counts = Counter(product for basket in baskets for product in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, order_counts[a], order_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= at_least
    ]

    pairs_df = Baskets.of(
        order_items(make_df(spark, lines, LINES_SCHEMA)), small
    ).frequent_pairs(at_least)
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Expanding these two orders would produce forty billion pairs.
    large_orders_df = spark.range(400_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS product_id"
    )
    lines_df = large_orders_df.union(
        make_df(spark, [(2, 5), (2, 9), (3, 7)], LINES_SCHEMA)
    )
    assert collect_sorted_rows(Baskets.of(lines_df).frequent_pairs(3)) == [
        (5, 9, 3, 3, 3)
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components_df = connected_components(
        make_df(spark, chain + star + cycle, "a bigint, b bigint")
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(summary_df.drop("component")) == [
        (-3, -1, 3),
        (0, 300, 301),
        (1000, 1199, 200),
    ]


def test_pruning_imbalanced_pairs_preserves_remaining_counts(spark):
    rng = random.Random(1)
    lines = [
        (n, product)
        for n in range(90)
        for product in range(40)
        if rng.random() < 0.9**product
    ]
    baskets = Baskets.of(make_df(spark, lines, LINES_SCHEMA), small=8)
    all_pairs = collect_sorted_rows(baskets.frequent_pairs(2))
    balanced_pairs = [pair for pair in all_pairs if 2 * min(pair[3:]) >= max(pair[3:])]
    assert (
        collect_sorted_rows(baskets.frequent_pairs(2, Fraction(1, 2)))
        == balanced_pairs
        != all_pairs
    )


def test_identical_large_baskets_form_one_product_group(spark):
    large_orders_df = spark.range(150_000).selectExpr(
        "id % 3 AS order_id", "id div 3 AS product_id"
    )
    lines_df = large_orders_df.union(
        make_df(spark, [(3, 7), (3, -1), (3, -2)], LINES_SCHEMA)
    )
    groups_df = product_groups(lines_df).groupBy("group_id", "group_size").count()
    assert collect_sorted_rows(groups_df) == [
        (-2, 1, 1),
        (-1, 1, 1),
        (0, 50_000, 50_000),
    ]
