"""Corpus operators wrapped as ``(spark, folder)`` queries with preset configuration.

The folder contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. Each query
processes its full table and returns counts and digests instead of raw text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.licenses import (
    FAMILY_NOTICES,
    license_confidence,
    license_labels,
    scan_licenses,
)
from duebook.llm.mixing import mix_sources
from duebook.llm.packing import PackingConfig, pack_documents, explode_pieces
from duebook.llm.pii import STANDARD_PARSERS, find_personal_data
from duebook.llm.quality import evaluate_quality
from duebook.llm.search import quantize, top_k_search
from duebook.llm.simhash import near_duplicate_groups
from duebook.llm.toxicity import REJECTION_THRESHOLD, score_toxicity, train_toxicity

SIMHASH = {"shingle_words": 3, "max_distance": 2}
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
PACKING = PackingConfig(end_id=1, capacity=2048)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the default tokenizer's path in ``folder``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, training_labels(spark, folder))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    base_rules = F.lit(["too_short", "repeated_phrases"])
    return evaluate_quality(
        read_table(spark, folder, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_rejected",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), **SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, folder, "documents")
    return explode_pieces(pack_documents(docs, tokenizer_path(), PACKING)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the default source mix."""
    mixed = mix_sources(read_table(spark, folder, "documents"), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses. Base columns cover exact matches of the four families."""
    notices = F.col("notices")
    base_notices = F.col("base")
    family_phrases = [notice.phrase for notice in FAMILY_NOTICES]
    exact_matches = F.filter(
        notices, lambda notice: notice.phrase.isin(family_phrases) & (notice.edits == 0)
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", exact_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(license_labels(base_notices), ",").alias("base_labels"),
        F.array_join(license_labels(notices), ",").alias("labels"),
        license_confidence(notices).alias("score"),
        _listed(notices, "label", "start", "end", "edits").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches, excluding itself, for each embedding id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return top_k_search(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the standard kinds."""
    standard_kinds = [parser.kind for parser in STANDARD_PARSERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in standard_kinds
        ),
        F.sha2(
            _listed(filter_spans(*standard_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _listed(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def _listed(records: Column, *fields: str) -> Column:
    entries = F.transform(
        records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
    )
    return F.array_join(entries, ",")
