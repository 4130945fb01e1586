"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` Parquet tables. Every stage returns empty output for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.columns import temp_column_name
from duebook.llm.mixing import mix_sources, explode_copies
from duebook.llm.packing import pack_documents
from duebook.llm.pii import redact_personal_data
from duebook.llm.queries import (
    MIX,
    PACKING,
    SIMHASH,
    read_table,
    tokenizer_path,
    training_labels,
)
from duebook.llm.simhash import drop_near_duplicates
from duebook.llm.toxicity import drop_toxic, train_toxicity
from duebook.session import build_session
from duebook.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the lowest id per near-duplicate group.

    Null and empty texts belong to the same group.
    """
    return drop_near_duplicates(docs, **SIMHASH)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for the changed rows.

    All rows are preserved, and null text stays null.
    """
    original_col = temp_column_name(docs)
    redacted = redact_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words.

    Copies keep their id. A null source is its own group, and documents without words are dropped.
    """
    nested_docs = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    return explode_copies(mix_sources(nested_docs, **MIX)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into one row per training sequence, with its token ids and document pieces.

    Every copy of a document is packed. Null text produces only the end token id.
    """
    return pack_documents(docs, tokenizer_path(), PACKING)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Intermediate results are materialized in the shared checkpoint directory, so losing an
    executor never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
