"""Tests that the predefined corpus queries match reference implementations on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from duebook.llm import queries
from duebook.llm.statements import NEAREST_VECTORS_SQL
from duebook.llm.tokens import ids_to_bytes
from tests.llm.corpus import WORD_PATTERN, collect_records
from tests.llm.test_licenses import find_exact_matches, reference_tokenize
from tests.llm.test_mixing import assert_sources_near_targets
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.support.compare import assert_same_table


def column_by_id(data_dir, table_name, column_name):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.fixture(scope="module")
def texts(sample_folder):
    return column_by_id(sample_folder, "documents", "text")


def with_texts(result_df, texts):
    rows = collect_records(result_df, "doc_id")
    assert [row["doc_id"] for row in rows] == sorted(texts)
    return [(row, texts[row["doc_id"]]) for row in rows]


def test_toxicity_on_held_out_labels(spark, large_sample_folder):
    labels = column_by_id(large_sample_folder, "labels", "toxic")
    rows = collect_records(queries.toxicity_scores(spark, large_sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_host_quality(spark, sample_folder, texts):
    labels = column_by_id(sample_folder, "labels", "quality")
    confusion_matrix = Counter()
    for row, text in with_texts(queries.host_quality(spark, sample_folder), texts):
        assert reference_metrics(text).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
        if not row["base_failed"]:
            confusion_matrix[labels.get(row["doc_id"]), row["kept"]] += 1
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]


def test_simhash_components(spark, sample_folder, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    components = reference_components(fingerprints)
    assert sorted(queries.simhash_components(spark, sample_folder).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(texts)
    ]


def test_packed_pieces(spark, sample_folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for row in collect_records(
        queries.packed_pieces(spark, sample_folder), "sequence_id", "offset"
    ):
        token_ids = tokens_by_doc[row["doc_id"]]
        assert (row["offset"], row["doc_tokens"]) == (
            sequence_lengths[row["sequence_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            ids_to_bytes(token_ids[row["start"] :][: row["length"]])
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
        doc_lengths[row["doc_id"]] += row["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_source_mix(spark, sample_folder, texts):
    sources = column_by_id(sample_folder, "documents", "source")
    rows = []
    for row, text in with_texts(queries.source_mix(spark, sample_folder), texts):
        size = len(WORD_PATTERN.findall(text))
        assert row["size"] == size and row["taken"] in (0, size, 2 * size)
        rows.append(row | {"source": sources[row["doc_id"]]})
    assert_sources_near_targets(rows)
    plan = sorted({(row["source"], row["source_size"], row["target"]) for row in rows})
    weight_scale = max(
        target / (5, 2, 1)[i % 3] for i, (_, _, target) in enumerate(plan)
    )
    for i, (_, size, target) in enumerate(plan):
        assert target == pytest.approx(min(2 * size, weight_scale * (5, 2, 1)[i % 3]))
    assert sum(entry[2] for entry in plan) == pytest.approx(
        1.5 * sum(entry[1] for entry in plan)
    )


def test_license_notices(spark, sample_folder, texts):
    for row, text in with_texts(queries.license_notices(spark, sample_folder), texts):
        matches = find_exact_matches(text)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (
            len(reference_tokenize(text)),
            len(matches),
        )
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(sorted(labels))
        assert (
            labels <= set(row["labels"].split(","))
            and bool(matches) <= row["score"] <= 1
        )


def test_nearest_vectors(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, sample_folder).toArrow(), expected)


def test_personal_data(spark, sample_folder, texts):
    for row, text in with_texts(queries.personal_data(spark, sample_folder), texts):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized_spans.encode()).hexdigest()
        assert row["spans"].startswith(serialized_spans)
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
