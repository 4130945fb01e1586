"""Tests that sequence packing preserves every token exactly once, with bounded padding."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebook.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    pack_documents,
    explode_pieces,
)
from duebook.llm.queries import tokenizer_path
from duebook.llm.tokens import ids_to_bytes, build_text_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    table,
)


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def piece(doc_id, length):
    return Piece(doc_id, 0, length, memoryview(ids_to_bytes(range(length))))


def piece_lengths(windows):
    return [[p.length for p in window.pieces] for window in windows]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.path.dirname(tokenizer_path()), name)
    )
    encode = build_text_encoder(tokenizer.to_str(), cache_bits=8)
    rng = random.Random(5)
    fragments = [
        *map(chr, range(0x180)),
        *EDGE_CASE_TEXTS[1:],
        *["It", "'s", "'LL", " ", "word", "̈"] * 30,
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "≮", "K", "ǅ"] * 5
    fragments += ["T\u0308", "J\u030c", "a.", "b,", "!.", "..."] * 10
    for _ in range(400):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(10)
        ]
        texts += [f"abcdefghijklm{rng.choice(fragments)}" for _ in range(3)]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert list(map(ids_of, encode([text.encode() for text in texts]))) == expected


def test_best_fit_selects_tightest_window_and_emits_fullest():
    packer = BestFitPacker(
        PackingConfig(end_id=1, capacity=10, open_windows=2, max_padding=10)
    )
    emitted = [
        piece_lengths(packer.place(piece(0, length))) for length in (5, 7, 2, 6, 4, 23)
    ]
    assert emitted == [[], [], [], [[7, 2]], [[6, 4]], [[10], [10]]]
    assert piece_lengths(packer.close()) == [[5, 3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 8))
def test_packer_bounds_open_windows_and_padding_and_preserves_tokens(
    sizes, open_windows, max_padding
):
    packer = BestFitPacker(
        PackingConfig(
            1, capacity=32, open_windows=open_windows, max_padding=max_padding
        )
    )
    windows = []
    for doc_id, size in enumerate(sizes):
        windows += packer.place(piece(doc_id, size))
        assert len(packer.windows) <= open_windows
    windows += packer.close()
    assert all(
        32 - max_padding <= sum(window) <= 32 for window in piece_lengths(windows)[:-1]
    )
    pieces = [p for window in windows for p in window.pieces]
    assert all(ids_of(p.ids)[0] == p.start for p in pieces)
    packed_tokens = sorted((p.doc_id, token) for p in pieces for token in ids_of(p.ids))
    assert packed_tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]


def test_documents_round_trip_across_partitions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, seed % 90) for seed in range(400)),
    ]
    config = PackingConfig(
        end_id=1, pad_id=9, capacity=256, open_windows=8, max_padding=4
    )
    sequences_df = pack_documents(
        documents(spark, texts).repartition(5), tokenizer_path(), config
    )
    restored = defaultdict(list)
    for row in collect_records(explode_pieces(sequences_df), "doc_id", "start"):
        assert row["start"] == len(restored[row["doc_id"]])
        restored[row["doc_id"]] += ids_of(row["token_ids"])
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(restored.values()) == [[*encoding.ids, 1] for encoding in encodings]

    rows = collect_records(sequences_df)
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    assert sum(row["n_tokens"] < 252 for row in rows) <= 1
    for row in rows:
        padding = 0 if row["n_tokens"].bit_count() == 1 else 256 - row["n_tokens"]
        assert ids_of(row["token_ids"])[row["n_tokens"] :] == [9] * padding


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [(7, "cat sat", "x"), (7, "cat sat", "x"), (None, None, "y"), (8, "", None)]
    docs_df = table(spark, rows, "doc_id long, text string, pieces string")
    [sequence] = collect_records(
        pack_documents(docs_df, tokenizer_path(), PackingConfig(end_id=1))
    )
    piece_counts = Counter((p["doc_id"], p["doc_tokens"]) for p in sequence["pieces"])
    assert piece_counts == {(7, 3): 2, (None, 1): 1, (8, 1): 1}
    assert len(ids_of(sequence["token_ids"])) == sequence["n_tokens"] == 8
    assert (
        pack_documents(
            documents(spark, []), tokenizer_path(), PackingConfig(end_id=1)
        ).count()
        == 0
    )
