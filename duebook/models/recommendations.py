"""Per-customer product recommendations based on association rules mined from past orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.baskets import Baskets, EquivalentProducts
from duebook.operators.joins import join_skewed
from duebook.operators.lineup import SlicedWindow, running_count
from duebook.operators.orders import join_order_lines, order_items
from duebook.sources.scratch import materialize

_PURCHASE_KEY = ["customer_id", "product_id"]
_RANKS_PER_ROW = 1024
_RULES_PER_ROW = 256
_PURCHASES_PER_TASK = 200_000


def product_recommendations(
    orders: DataFrame,
    lines: DataFrame,
    day: date,
    offers: int = 5,
    fewest_orders: int = 3,
    least_confidence: float = 0.1,
) -> DataFrame:
    """Recommend the top unpurchased products for each customer with a purchase by ``day``.

    Products are scored by how often they co-occur with the customer's purchases in other orders.
    If the rules yield too few, the list is padded with the products that have the most buyers.
    """
    history = orders.where(F.col("order_date") <= day)
    items = materialize(
        join_order_lines(history, order_items(lines)).select("order_id", *_PURCHASE_KEY)
    )
    purchases = materialize(
        items.groupBy(*_PURCHASE_KEY).agg(F.count("*").alias("times"))
    )
    equivalents = EquivalentProducts.of(items, fewest_orders)
    rules = association_rules(equivalents.items, fewest_orders, least_confidence)
    rule_offers = materialize(
        _recommend_with_equivalents(purchases, equivalents.members, rules, offers)
    )
    fallback_offers = recommend_best_sellers(purchases, rule_offers, offers)
    candidates = rule_offers.drop("offer_rank").unionByName(fallback_offers)
    return _select_top_offers(candidates, offers).select(
        "customer_id", "offer_rank", "product_id"
    )


def association_rules(
    items: DataFrame, fewest_orders: int, least_confidence: float
) -> DataFrame:
    """Mine ``given`` -> ``product_id`` rules, with confidence in parts per million.

    Integer weights keep score sums, and therefore the ranking, independent of row order.
    """
    directions = F.array(
        F.struct("product_a", "product_b", "orders_a"),
        F.struct(
            F.col("product_b").alias("product_a"),
            F.col("product_a").alias("product_b"),
            F.col("orders_b").alias("orders_a"),
        ),
    )
    confidence = F.col("shared_orders") / F.col("given_orders")
    return (
        Baskets.of(items)
        .frequent_pairs(fewest_orders)
        .select(
            "shared_orders",
            F.inline(directions).alias("given", "product_id", "given_orders"),
        )
        .where(confidence >= least_confidence)
        .select(
            "given", "product_id", F.ceil(confidence * 1_000_000).alias("per_million")
        )
    )


def _recommend_with_equivalents(
    purchases: DataFrame, equivalents: DataFrame, rules: DataFrame, offers: int
) -> DataFrame:
    """Recommend new products using ``rules`` between representatives of equivalent product groups.

    Equivalent products are always bought together, so a representative's rules are weighted by its
    group size. All members of a recommended group tie on score, so only the lowest ids are needed.
    """
    representatives = equivalents.where(F.col("product_id") == F.col("first_twin"))
    group_sizes = representatives.select(
        F.col("product_id").alias("given"), "twin_count"
    )
    weighted_rules = join_skewed(rules, group_sizes, "given").select(
        "given",
        "product_id",
        (F.col("per_million") * F.col("twin_count")).alias("per_million"),
    )
    recommended_groups = recommend_new_products(
        purchases, weighted_rules, offers
    ).select("customer_id", F.col("product_id").alias("first_twin"), "score")
    member_rank = F.row_number().over(
        Window.partitionBy("first_twin").orderBy("product_id")
    )
    top_members = equivalents.withColumn("place", member_rank).where(
        F.col("place") <= offers
    )
    return _select_top_offers(
        join_skewed(recommended_groups, top_members, "first_twin").select(
            *_PURCHASE_KEY, "score"
        ),
        offers,
    )


def recommend_new_products(
    purchases: DataFrame, rules: DataFrame, offers: int, small: int = 10_000
) -> DataFrame:
    """Apply ``rules`` to each customer's purchases and return the top unpurchased products.

    Purchases are repartitioned by customer with their rules packed in arrays, which are exploded
    only after the shuffle because that multiplies the row count. Customers with more than ``small``
    purchases are spread across all tasks to avoid skew; this threshold does not affect results.
    """
    rule_number = F.row_number().over(Window.partitionBy("given").orderBy("product_id"))
    rule_chunks = materialize(
        rules.withColumn("piece", F.floor(rule_number / _RULES_PER_ROW))
        .groupBy("given", "piece")
        .agg(F.collect_list(F.struct("product_id", "per_million")).alias("rules"))
        .select("given", "rules.product_id", "rules.per_million")
    )
    purchase_counts = purchases.groupBy("customer_id").count()
    skewed_customers = materialize(
        purchase_counts.where(F.col("count") > small).select("customer_id")
    )
    antecedents = purchases.withColumnRenamed("product_id", "given")
    regular_purchases, skewed_purchases = (
        join_skewed(
            join_skewed(antecedents, skewed_customers, "customer_id", how),
            rule_chunks,
            "given",
            "left",
        )
        for how in ("left_anti", "inner")
    )
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, purchases.count() // _PURCHASES_PER_TASK)
    regular_offers = _select_top_offers(
        _score_new_products(
            regular_purchases.repartition(num_partitions, "customer_id")
        ),
        offers,
    )
    return regular_offers.unionByName(
        _select_top_offers(_score_new_products(skewed_purchases), offers)
    )


def _score_new_products(purchases: DataFrame) -> DataFrame:
    """Explode the rule arrays in ``purchases`` and sum scores per customer and unpurchased product."""

    def prepend(element: Column, col_name: str) -> Column:
        return F.coalesce(F.concat(F.array(element), col_name), F.array(element)).alias(
            col_name
        )

    # A sentinel weight of -1 excludes purchased products in the same aggregation, avoiding a large anti join.
    rules = F.arrays_zip(
        prepend(F.col("given"), "product_id"), prepend(F.lit(-1), "per_million")
    )
    contributions = purchases.select(
        "customer_id", "times", F.inline(rules).alias("product_id", "weight")
    )
    score = F.when(F.min("weight") >= 0, F.sum(F.col("times") * F.col("weight")))
    return contributions.groupBy(*_PURCHASE_KEY).agg(score.alias("score")).dropna()


def _select_top_offers(candidates: DataFrame, offers: int) -> DataFrame:
    # Spark also applies this limit before the shuffle, so a customer's full candidate set is not sent to one task.
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = candidates.withColumn("offer_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("offer_rank") <= offers)


def recommend_best_sellers(
    purchases: DataFrame, rule_offers: DataFrame, offers: int
) -> DataFrame:
    """Return fallback offers for customers with too few ``rule_offers``, scored below all of those.

    For a customer who has bought ``n`` products, only the top ``n + offers`` best sellers are needed.
    """
    popularity = purchases.groupBy("product_id").agg(
        (-F.count("*")).alias("most_first")
    )
    ranking = (
        SlicedWindow.of(popularity, ["most_first", "product_id"])
        .measure(rank=running_count())
        .rows
    )
    fallback_customers = (
        purchases.groupBy("customer_id")
        .agg((F.count("*") + offers).alias("depth"))
        .join(
            rule_offers.where(F.col("offer_rank") == offers), "customer_id", "left_anti"
        )
    )
    # Explode in two steps to keep arrays small even if a customer has bought the whole catalogue.
    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW))
    chunk_end = F.least(F.col("first_rank") + _RANKS_PER_ROW - 1, F.col("depth"))
    excluded_keys = purchases.select(*_PURCHASE_KEY).union(
        rule_offers.select(*_PURCHASE_KEY)
    )
    candidate_ranks = fallback_customers.withColumn(
        "first_rank", F.explode(chunk_starts)
    )
    candidate_ranks = candidate_ranks.withColumn(
        "rank", F.explode(F.sequence("first_rank", chunk_end))
    )
    return (
        join_skewed(candidate_ranks, ranking, "rank")
        .join(excluded_keys, _PURCHASE_KEY, "left_anti")
        .select(*_PURCHASE_KEY, (-F.col("rank")).alias("score"))
    )
