"""Tests that recommendation scores are aggregated without shuffling each contribution."""

from collections import Counter

from duebook.models.recommendations import recommend_new_products
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import make_df
from tests.support.shuffles import measured

PURCHASES = [
    (n, product, 1 + n % 3) for n in range(100) for product in (n % 2, 2, 299 - n % 9)
]
RULES = [
    (antecedent, n, 1 + n * (antecedent + 1) % 300)
    for antecedent in range(3)
    for n in range(300)
]


def collect_recommendations(spark, **limits):
    purchases_df = make_df(
        spark, PURCHASES, "customer_id bigint, product_id bigint, times bigint"
    )
    rules_df = make_df(
        spark, RULES, "given bigint, product_id bigint, per_million bigint"
    )
    return collect_sorted_rows(
        recommend_new_products(purchases_df, rules_df, 3, **limits).drop("offer_rank")
    )


def reference_recommendations(customer):
    purchase_counts = {
        product: count for buyer, product, count in PURCHASES if buyer == customer
    }
    scores = Counter()
    for antecedent, product, weight in RULES:
        if antecedent in purchase_counts and product not in purchase_counts:
            scores[product] += purchase_counts[antecedent] * weight
    top_products = sorted(scores, key=lambda product: (-scores[product], product))[:3]
    return [(customer, product, scores[product]) for product in sorted(top_products)]


def test_scores_are_exact_without_shuffling_each_contribution(spark):
    expected = [
        row for customer in range(100) for row in reference_recommendations(customer)
    ]
    with measured(spark) as metrics:
        assert collect_recommendations(spark) == expected
    assert len(PURCHASES) <= metrics.shuffled_rows < 5 * (len(PURCHASES) + len(RULES))
    assert collect_recommendations(spark, small=2) == expected
