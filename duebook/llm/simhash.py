"""Near-duplicate document detection using SimHash (Charikar, STOC 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so any number of exact duplicates costs no more to search than a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from duebook.llm.batches import map_texts
from duebook.llm.pigeonring import FINGERPRINT_BITS, Ring, link_fingerprints
from duebook.operators.components import connected_components
from duebook.operators.joins import join_skewed
from duebook.sources.scratch import materialize

_SEED = 42

# Shingles per block when counting bits, chosen so that the counts fit in a 16-bit counter.
_BLOCK_SHINGLES = 2**15


def simhash(text: str, shingle_words: int) -> int:
    """Return the signed fingerprint: a strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _BLOCK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the fingerprints of their full ``text`` are within Hamming distance
    ``max_distance``. ``component_id`` is the smallest id in the connected component, including the
    document's own. ``max_bucket_size`` limits comparisons per task and does not affect the result.

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows are
    preserved. A row with a null id can link other rows but never supplies the ``component_id``.
    Other columns are ignored.
    """
    fingerprint = map_texts(docs, partial(simhash, shingle_words=shingle_words), "long")
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint.alias("fingerprint"))
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    ring = Ring(max_distance, segments=2 * max_distance + 1)
    edges = link_fingerprints(
        unique_fingerprints.select("fingerprint"), ring, max_bucket_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(components.join(unique_fingerprints, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    canonical_ids = join_skewed(members, min_ids, "component").select(
        "fingerprint", "smallest_id"
    )
    groups = unique_fingerprints.join(canonical_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return join_skewed(doc_fingerprints, groups, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, with all columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be identified
    individually, so they are dropped only as exact duplicates on id and text.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = (
        groups.groupBy("doc_id")
        .agg(F.bool_or(is_canonical).alias("leads"))
        .where(~F.col("leads"))
    )
    retained_docs = docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    return retained_docs.dropDuplicates(["doc_id", "text"]).select(docs["*"])
