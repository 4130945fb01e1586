"""End-to-end tests for the corpus pipeline. All toxic terms and addresses are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from duebook.sources.scratch import materialize
from tests.llm.corpus import generate_text, collect_records, table

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, copies string, document string"
)


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = table(spark, rows, DOCS_SCHEMA)
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs_df


def test_applies_each_stage_to_edge_case_rows(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 60) + " grobnik" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    texts |= {200: texts[1].upper(), 201: None, 202: "", 203: "ask jo@example.org now"}
    texts |= {204: generate_text(204, 30_000, vocabulary=5), None: "no id"}
    rows = [
        (doc_id, text, None, (None, "a", "b")[len(text or "") % 3], 0, "x", "y", "z")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    docs_df = write_corpus(spark, tmp_path, [*rows, rows[2]], labels)

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, [], DOCS_SCHEMA).dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(collect_records(docs_df))
    non_toxic, deduplicated, redacted, mixed, sequences = stage_outputs

    def count_doc_ids(records):
        return Counter(row["doc_id"] for row in records)

    assert count_doc_ids(non_toxic).keys() == texts.keys() - set(range(0, 200, 4))
    assert (
        count_doc_ids(deduplicated)
        == count_doc_ids(redacted)
        == Counter(count_doc_ids(non_toxic).keys() - {200, 202})
    )
    changed = [
        (row["text"], row["n_chars"])
        for row in redacted
        if row["text"] != texts[row["doc_id"]]
    ]
    assert changed == [("ask [EMAIL] now", 15)]
    assert max(count_doc_ids(mixed).values()) == 2 and all(
        row in redacted for row in mixed
    )
    assert {(row["score"], row["copies"], row["document"]) for row in mixed} == {
        ("x", "y", "z")
    }
    pieces = [piece for sequence in sequences for piece in sequence["pieces"]]
    assert count_doc_ids(
        piece for piece in pieces if piece["start"] == 0
    ) == count_doc_ids(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "only this", None, None, None)]], ids=len)
def test_runs_on_empty_or_single_row_corpus_without_labels(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert spark.read.parquet(f"{tmp_path}/sequences").count() == len(rows)
