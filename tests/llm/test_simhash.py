"""Tests that SimHash fingerprints and near-duplicate groups match brute-force references."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from duebook.llm.pigeonring import Ring, link_fingerprints
from duebook.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    collect_records,
    table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(fingerprints, max_distance=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "A b C d", "same " * 70_000, generate_text(1, 70_000)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash(text, 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    "ring", [Ring(1, 3), Ring(2, 3), Ring(2, 5), Ring(2, 8)], ids=str
)
def test_every_difference_at_max_distance_has_viable_chain_and_matching_key(ring):
    lengths = range(1, ring.segments + 1)
    starts = range(ring.segments)
    chains = [
        [(ring.chain(start, length), ring.budget(length)) for length in lengths]
        for start in starts
    ]
    key_masks = [ring.key_masks(start) for start in starts]
    for flipped_bits in combinations(range(64), ring.max_distance):
        difference = sum(1 << bit for bit in flipped_bits)
        assert any(
            all(
                (difference & mask).bit_count() <= budget
                for mask, budget in chains[start]
            )
            and any(not difference & mask for mask in key_masks[start])
            for start in starts
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 6), (2, 1), (3, 12)]
)
def test_components_are_independent_of_max_bucket_size(spark, distance, max_bucket):
    rng = random.Random(4)
    fingerprints = set()
    for _ in range(8):
        centre, mutable_bits = rng.getrandbits(64), rng.sample(range(64), 16)
        for _ in range(40):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randrange(7)))
            )
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(
        fingerprints_df, Ring(distance, 2 * distance + 1), max_bucket
    ).collect()
    assert label_connected_components(fingerprints, edges) == reference_components(
        dict(zip(fingerprints, fingerprints)), distance
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(seed % 6, 500)} {generate_text(seed, seed % 7)}"
        for seed in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, *["the same page"] * 300, "THE  same\npage"]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_components(fingerprints)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    rows = collect_records(near_duplicate_groups(documents(spark, texts)), "doc_id")
    assert [row["component_id"] for row in rows] == list(expected.values())


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    schema = "fingerprint string, doc_id long, text string, leads string"
    expected = [
        ("a", 1, "x y z", "b"),
        ("c", 3, None, None),
        ("d", None, "alone here", "e"),
    ]
    duplicates = [expected[0], expected[2], ("f", 2, "X Y Z", "g"), ("h", 4, "", "i")]
    deduplicated_df = drop_near_duplicates(table(spark, duplicates + expected, schema))
    assert [
        tuple(row.values()) for row in collect_records(deduplicated_df, "doc_id")
    ] == expected


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
