"""Tests for exact and fuzzy matching of license notices. Misspellings are synthetic test data."""

import random
import re
import string

import pytest

from duebook.llm.licenses import (
    FAMILY_NOTICES,
    NOTICES,
    Notice,
    NoticeFinder,
    license_confidence,
    license_labels,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    collect_records,
    table,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def find_exact_matches(text):
    words = reference_tokenize(text)
    phrases = [(notice.label, notice.phrase.split()) for notice in FAMILY_NOTICES]
    return [
        (i, label)
        for i, word in enumerate(words)
        for label, phrase in phrases
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_span_offsets_refer_to_original_text():
    text = "É😀: the GNU  Genral\nPublic-Licence, or (CC BY-NC)."
    word_count, matches = NoticeFinder(NOTICES).find(text)
    assert word_count == 10
    actual = [
        (label, word_idx, text[start:end], edits)
        for label, _, word_idx, start, end, edits in matches
    ]
    assert actual == [
        ("gpl", 2, "GNU  Genral\nPublic-Licence", 2),
        ("cc-by", 7, "CC BY", 0),
        ("cc-by-nc", 7, "CC BY-NC", 0),
    ]


def test_finds_all_exact_matches():
    finder = NoticeFinder(FAMILY_NOTICES)
    rng = random.Random(8)
    fragments = [
        "cc",
        "CC BY",
        "by",
        "mit",
        "License",
        "apache",
        "gnu general",
        "public",
        "é",
        "s",
        "1",
    ]
    for _ in range(2000):
        words = rng.choices(fragments, k=rng.randrange(14))
        text = "".join(word + rng.choice(["", " ", " ", "_", "-\n"]) for word in words)
        word_count, matches = finder.find(text)
        assert word_count == len(reference_tokenize(text))
        assert [
            (match[2], match[0]) for match in matches if match[5] == 0
        ] == find_exact_matches(text)


@pytest.mark.parametrize("notice", FAMILY_NOTICES, ids=lambda notice: notice.label)
def test_reports_minimum_edit_distance_over_word_spans(notice):
    finder = NoticeFinder([notice])
    rng = random.Random(9)
    for _ in range(250):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(notice.max_edits + 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "e", " "])
        words = reference_tokenize(
            f"{rng.choice(['', 'under a'])} {''.join(chars)} {rng.choice(['', 'v'])}"
        )
        spans = [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]
        min_edits = min(
            (edit_distance(" ".join(span), notice.phrase) for span in spans), default=99
        )
        _, matches = finder.find(" ".join(words))
        assert [match[5] for match in matches] == [min_edits] * (
            min_edits <= notice.max_edits
        ), words


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "MIT license. " * 30_000 + "All rigths reserved"]
    scanned_df = scan_licenses(documents(spark, texts))
    *edge_case_rows, long_row = collect_records(scanned_df, "doc_id")
    assert [(row["n_words"], row["notices"]) for row in edge_case_rows] == [
        (len(reference_tokenize(text)), []) for text in EDGE_CASE_TEXTS
    ]
    assert len(long_row["notices"]) == 30_001 and long_row["notices"][-1]["end"] == len(
        texts[-1]
    )
    assert get_physical_plan(scanned_df).count("over_batch(") == 1


def test_summaries_with_duplicates_column_name_collisions_and_empty_input(spark):
    rows = [(1, "mit licence, apache licence, mit licence", "x")] * 2 + [
        (None, None, "y")
    ]
    scanned_df = scan_licenses(
        table(spark, rows, "doc_id long, text string, notices string")
    )
    notices = scanned_df["notices"]
    assert scanned_df.select(
        license_labels(notices), license_confidence(notices)
    ).collect() == [
        (["apache", "mit"], 1 - 1 / 14),
        (["apache", "mit"], 1 - 1 / 14),
        ([], 0.0),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_notice_that_would_match_any_text():
    with pytest.raises(ValueError):
        NoticeFinder([Notice("any", "gpl", 3)])
