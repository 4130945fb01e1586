"""Exact product co-occurrence counts, without exploding large orders into all their pairs.

A small order is stored as one short array, which yields a bounded number of candidates per line.
Large orders go through prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): two products
that share ``t`` orders still share one after each drops its suffix, its ``t - 1`` largest orders.
Candidates come from the prefixes, and suffix orders are then looked up for those candidates only.
So an order far larger than the rest costs one row per product, and no pair is ever missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.joins import join_skewed
from duebook.sources.scratch import materialize
from duebook.sources.sifting import anti_join

PAIR_KEY = ["product_a", "product_b"]

_ITEM_KEY = ["order_id", "product_id"]
_BLOCK_KEY = ["order_id", "band", "block"]


@dataclass(frozen=True)
class EquivalentProducts:
    """Classes of products with identical order sets. Pairing needs one representative per class.

    ``members`` maps each ``product_id`` to the smallest id in its class, ``first_twin``, and the
    class size, ``twin_count``. ``items`` has the order items of those representatives only.
    """

    members: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, items: DataFrame, min_support: int) -> EquivalentProducts:
        """Build equivalence classes from distinct pairs of ``order_id`` and ``product_id``.

        Order sets are compared by their size and a 128-bit checksum. A product in fewer than
        ``min_support`` orders cannot be in a frequent pair, so it is a singleton with no items.
        """
        signature_cols = ["orders", "low_sum", "high_sum"]
        checksums = (
            F.sum(F.xxhash64("order_id", F.lit(salt)).cast("decimal(20,0)"))
            for salt in (0, 1)
        )
        signatures = items.groupBy("product_id").agg(F.count("*"), *checksums)
        products = materialize(signatures.toDF("product_id", *signature_cols))
        classes = (
            products.where(F.col("orders") >= min_support)
            .groupBy(*signature_cols)
            .agg(
                F.min("product_id").alias("first_twin"),
                F.count("*").alias("twin_count"),
            )
        )
        members = join_skewed(products, classes, signature_cols, "left").select(
            "product_id",
            "orders",
            F.coalesce("first_twin", "product_id").alias("first_twin"),
            F.coalesce("twin_count", F.lit(1)).alias("twin_count"),
        )
        members = materialize(members)
        is_representative = F.col("product_id") == F.col("first_twin")
        is_eligible = is_representative & (F.col("orders") >= min_support)
        # Most items are not shuffled, so an order's items are still co-located when aggregated.
        non_null_items = items.select(*_ITEM_KEY).where(F.col("product_id").isNotNull())
        eligible_items = anti_join(
            non_null_items, members.where(~is_eligible), ["product_id"]
        )
        return cls(
            members.drop("orders"), materialize(eligible_items.select(*_ITEM_KEY))
        )


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order.

    ``lists`` has one ``products`` array per small order. ``large_items`` has one row per product
    of each large order, with that order's ``size``.
    """

    lists: DataFrame
    large_items: DataFrame

    @classmethod
    def of(cls, items: DataFrame, small: int = 32) -> Baskets:
        """Build baskets from distinct ``(order_id, product_id)`` pairs, scanning them three times.

        Orders with at most ``small`` products count as small. The threshold only controls how the
        work is divided and has no effect on results.
        """
        large_orders = materialize(
            items.groupBy("order_id").count().where(F.col("count") > small)
        )
        small_baskets = (
            join_skewed(items, large_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(F.collect_list("product_id").alias("products"))
        )
        large_items = join_skewed(items, large_orders, "order_id").select(
            *_ITEM_KEY, F.col("count").alias("size")
        )
        return cls(
            materialize(small_baskets.select("products")), materialize(large_items)
        )

    def order_count(self) -> Column:
        """Return the number of orders as a scalar subquery expression."""
        large_order_count = self.large_items.agg(F.count_distinct("order_id"))
        return self.lists.groupBy().count().scalar() + large_order_count.scalar()

    def popularity(self) -> DataFrame:
        """Return each ``product_id`` with the number of ``orders`` that contain it."""
        small_items = self.lists.select(F.explode("products").alias("product_id"))
        items = small_items.union(self.large_items.select("product_id"))
        return items.groupBy("product_id").agg(F.count("*").alias("orders"))

    def frequent_pairs(
        self, min_support: int, least_balance: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return pairs ``product_a < product_b`` with ``shared_orders >= min_support``.

        ``orders_a`` and ``orders_b`` are each product's total order count. Pairs in which the
        ratio of the smaller count to the larger is below ``least_balance`` are excluded.
        """
        suffixes = materialize(_largest_orders(self.large_items, min_support - 1))
        suffix_items = suffixes.select(
            "product_id", F.explode("held").alias("order_id")
        )
        prefix_items = self.large_items.join(suffix_items, _ITEM_KEY, "left_anti")
        popularity = materialize(self.popularity())
        banded = _with_popularity_bands(prefix_items, popularity, least_balance)
        cooccurrences = _generate_pairs_from_lists(self.lists).union(
            _generate_pairs_from_blocks(banded)
        )
        pairs = _verify(
            cooccurrences.groupBy(*PAIR_KEY).count(),
            suffixes,
            self.large_items,
            min_support,
        )
        for product_col, count_col in zip(PAIR_KEY, ("orders_a", "orders_b")):
            pairs = join_skewed(
                pairs, popularity.toDF(product_col, count_col), product_col
            )
        smaller = F.least("orders_a", "orders_b")
        larger = F.greatest("orders_a", "orders_b")
        is_balanced = (
            smaller * least_balance.denominator >= larger * least_balance.numerator
        )
        return pairs.where(is_balanced).select(
            *PAIR_KEY, "shared_orders", "orders_a", "orders_b"
        )


def _with_popularity_bands(
    items: DataFrame, popularity: DataFrame, least_balance: Fraction
) -> DataFrame:
    """Add each product's log-scale popularity ``band`` and the ``near_bands`` it can pair with."""
    if not least_balance:
        return items.withColumns({"band": F.lit(0), "near_bands": F.lit([0])})
    band = F.floor(F.log(float(1 + 1 / least_balance), "orders"))
    with_counts = join_skewed(items, popularity, "product_id")
    return with_counts.withColumns(
        {"band": band, "near_bands": F.sequence(band - 1, band + 1)}
    )


def _largest_orders(items: DataFrame, top_n: int) -> DataFrame:
    """Collect each product's ``top_n`` largest orders (its suffix) into the ``held`` array."""
    largest_first = Window.partitionBy("product_id").orderBy(F.desc("size"), "order_id")
    return (
        items.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") <= top_n)
        .groupBy("product_id")
        .agg(F.collect_list("order_id").alias("held"))
    )


def _generate_pairs_from_lists(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(F.explode("products").alias("product_a"), "products")
        .select("product_a", F.explode("products").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
    )


def _generate_pairs_from_blocks(items: DataFrame) -> DataFrame:
    """Generate candidate pairs from large orders with a salted self-join.

    One side hashes each product to one block of its order; the other replicates it to all blocks.
    The input is tiny compared with the join output, so Spark is kept from broadcasting it or
    coalescing its partitions, either of which would run the join in a single task.
    """
    num_blocks = F.ceil(F.sqrt("size"))
    replicated = items.withColumn("band", F.explode("near_bands")).select(
        "order_id",
        "band",
        F.col("product_id").alias("product_a"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    salted = items.select(
        "order_id",
        "band",
        F.col("product_id").alias("product_b"),
        F.pmod(F.xxhash64("product_id"), num_blocks).alias("block"),
    )
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = replicated.repartition(num_partitions, *_BLOCK_KEY).join(
        salted.hint("merge"), _BLOCK_KEY
    )
    return joined.where(F.col("product_a") < F.col("product_b")).select(*PAIR_KEY)


def _verify(
    candidates: DataFrame, suffixes: DataFrame, large_items: DataFrame, min_support: int
) -> DataFrame:
    """Add shared suffix orders to each ``count`` and keep the pairs that reach ``min_support``."""
    for product_col, suffix_col in zip(PAIR_KEY, ("held_a", "held_b")):
        candidates = join_skewed(
            candidates, suffixes.toDF(product_col, suffix_col), product_col, "left"
        )
    # Null unless both products are in large orders; only then can they share additional orders.
    suffix_orders = F.array_union("held_a", "held_b")
    min_suffix_size = F.least(F.size("held_a"), F.size("held_b"))
    upper_bound = F.col("count") + F.when(suffix_orders.isNull(), 0).otherwise(
        min_suffix_size
    )
    in_suffix_a = F.array_contains("held_a", F.col("order_id"))
    other_product = F.when(in_suffix_a, F.col("product_b")).otherwise(
        F.col("product_a")
    )
    return (
        candidates.where(upper_bound >= min_support)
        .withColumn("order_id", F.explode_outer(suffix_orders))
        .withColumn("product_id", other_product)
        .join(large_items.withColumn("found", F.lit(True)), _ITEM_KEY, "left")
        .groupBy(*PAIR_KEY)
        .agg((F.max("count") + F.count("found")).alias("shared_orders"))
        .where(F.col("shared_orders") >= min_support)
    )
