"""Link 64-bit fingerprints within a small Hamming distance using pigeonring filtering.

The bits form a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then there
is a segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m``
bits (Qin and Xiao, VLDB 2018). The shortest chains provide the bucket keys for candidate
generation, and the longer ones prune candidates before the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.columns import array_literal
from duebook.operators.joins import join_skewed
from duebook.sources.scratch import materialize

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class Ring:
    """A ring of ``segments`` for finding fingerprints within Hamming distance ``max_distance``."""

    max_distance: int
    segments: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ValueError(
                f"a ring needs more segments than differing bits, and {FINGERPRINT_BITS} at most"
            )

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of ``length`` consecutive segments beginning at ``start``."""
        segment_ids = (
            bit * self.segments // FINGERPRINT_BITS for bit in range(FINGERPRINT_BITS)
        )
        in_chain = (
            (segment - start) % self.segments < length for segment in segment_ids
        )
        return sum(flag << bit for bit, flag in enumerate(in_chain))

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def key_masks(self, start: int) -> list[int]:
        """Return bucket key masks; one must match if the chains from ``start`` are within budget.

        The chain with a budget of zero matches exactly. The segments that extend it to a budget of
        one contain at most one differing bit, so one of their halves also matches exactly.
        """
        budgets = [self.budget(length) for length in range(1, self.segments + 1)]
        exact_len = budgets.count(0)
        one_bit_len = budgets.count(1)
        if one_bit_len < 2:
            return [self.chain(start, exact_len)]
        half = one_bit_len // 2
        second_half = self.chain(start + exact_len + half, one_bit_len - half)
        return [
            self.chain(start, exact_len + half),
            self.chain(start, exact_len) | second_half,
        ]


def link_fingerprints(
    fingerprints_df: DataFrame, ring: Ring, max_bucket_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct, near-duplicate ``fingerprint`` values.

    The connected components are exactly those of the full near-duplicate graph, but most redundant
    edges are omitted. A bucket of up to ``max_bucket_size`` fingerprints is searched in one task.
    Larger buckets use an exact method that avoids pairwise comparison, so the limit affects
    performance but never the components.
    """
    fingerprint = F.col("fingerprint")
    bucket_keys = [
        F.struct(
            F.xxhash64(
                F.lit(_to_signed_long(mask)),
                fingerprint.bitwiseAND(_to_signed_long(mask)),
            ).alias("bucket"),
            F.lit(start).alias("start"),
        )
        for start in range(ring.segments)
        for mask in ring.key_masks(start)
    ]
    keyed_df = fingerprints_df.select(fingerprint, F.inline(F.array(*bucket_keys)))
    bucket_counts_df = keyed_df.groupBy("bucket").count().where(F.col("count") > 1)
    candidates_df = materialize(join_skewed(keyed_df, bucket_counts_df, "bucket"))
    is_oversized = F.col("count") > max_bucket_size

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_buckets(batch, ring) for batch in batches)

    edges_df = (
        candidates_df.where(~is_oversized)
        .groupBy("bucket", "start")
        .agg(F.collect_list(fingerprint).alias("members"))
        .mapInArrow(search_partition, "a long, b long")
    )
    oversized_df = candidates_df.where(is_oversized).select(fingerprint).distinct()
    return edges_df.unionByName(
        _link_by_midpoints(oversized_df, ring.max_distance)
    ).distinct()


def _search_buckets(buckets: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Compare each bucket's members pairwise at increasing offsets and return component edges."""
    sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    chain_starts = np.repeat(buckets["start"].to_numpy(), sizes)
    chain_masks = {
        length: np.array(
            [ring.chain(start, length) for start in range(ring.segments)], np.uint64
        )
        for length in range(1, ring.segments)
        if ring.budget(length)
    }
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = active = active[active + offset < bucket_ends[active]]
        diff_bits = members[left] ^ members[left + offset]
        for length, masks in chain_masks.items():
            within_budget = np.bitwise_count(
                diff_bits & masks[chain_starts[left]]
            ) <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_sets(roots, node_ids[left], node_ids[left + offset])
    non_root = roots != np.arange(len(nodes))
    signed_nodes = nodes.view(np.int64)
    return pa.record_batch(
        {"a": signed_nodes[roots[non_root]], "b": signed_nodes[non_root]}
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``a[i]`` and ``b[i]`` (union-find) and return every node's root."""
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints through a shared midpoint a few bit flips from both.

    Each fingerprint is expanded to all possible midpoints (65 for a distance of two) and linked to
    the fingerprint closest to each. Rows per midpoint never exceed midpoints per fingerprint.
    """
    flip_masks = [
        _to_signed_long(sum(1 << bit for bit in bits))
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    ]
    a, b = F.col("a"), F.col("b")
    exploded_df = fingerprints_df.toDF("b").withColumn(
        "flip", F.explode(array_literal(flip_masks, "array<long>"))
    )
    midpoint_window = Window.partitionBy(b.bitwiseXOR(F.col("flip")))
    closest = F.min_by(b, F.struct(F.bit_count("flip"), b)).over(midpoint_window)
    edges_df = exploded_df.select(closest.alias("a"), b)
    return edges_df.where(F.bit_count(a.bitwiseXOR(b)).between(1, max_distance))


def _to_signed_long(mask: int) -> int:
    return mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
