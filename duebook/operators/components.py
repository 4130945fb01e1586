"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edge_list`` with its connected ``component``.

    Each iteration merges every node into its neighbour with the lowest hash and drops the
    resulting self-loops. The graph shrinks by a constant factor each time, so even a chain of
    millions of edges takes only a few dozen iterations, and no task has to hold a whole component.
    """
    edges = materialize(edge_list.toDF("a", "b"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        labels = mapping.join(labels.toDF("leader", "later"), "leader", "left").select(
            "node", F.coalesce("later", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(hash_a < hash_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("candidate"),
            F.least(hash_a, hash_b).alias("hash"),
        )
        .groupBy("node")
        .agg(F.min_by("candidate", "hash").alias("leader"))
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``edges`` with its leader, then drop self-loops and duplicate edges."""
    endpoints = ("leader_a", "leader_b")
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .where(F.col("leader_a") != F.col("leader_b"))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )
