"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from duebook.llm.pii import (
    PARSERS,
    STANDARD_PARSERS,
    PiiFinder,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_records, table

CARD_NUMBER = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_anchor_expansion_matches_regex_scan():
    standard_finder = PiiFinder(STANDARD_PARSERS)
    extended_finder = PiiFinder(PARSERS)
    rng = random.Random(12)
    fragments = [
        "a",
        "B.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "0",
        "25",
        "256",
        "1.2.3",
    ]
    fragments += [
        "5550123",
        CARD_NUMBER,
        "4111 1111-",
        "11111111",
        "é",
        "😀",
        "İ",
        "٣",
        "\n",
        "_",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        expected = reference_spans(text)
        assert (
            standard_finder.find(text)
            == expected
            == extended_finder.find(text)[: len(expected)]
        ), text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == PATTERNS.keys()


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Write to a.b@mail.example.com.", "Write to [EMAIL]."),
        ("jo [at] example [dot] org, ok", "[SPELLED_EMAIL], ok"),
        ("from 192.0.2.1 and 2001:DB8::8a2e:7334.", "from [IP] and [IPV6]."),
        ("nic 00:00:5E:00:53:af up", "nic [MAC] up"),
        ("at 12b Old Mill Road, left", "at [STREET], left"),
        ("ftp://jo:pw@intranet/x", "ftp://[URL_LOGIN]@intranet/x"),
        ("ftp://jo:pw@example.org/x", "ftp://[URL_LOGIN]/x"),
        ("Tel: (202) 555-0143.", "Tel: [LOCAL_PHONE]."),
        ("IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN [IBAN] please"),
        ("Account no. 12-345678", "Account no. [ACCOUNT]"),
        ("social security number: 123-45-6789", "social security number: [SSN]"),
        ("Username: jo_92.", "Username: [USERNAME]."),
        (f"{CARD_NUMBER} {CARD_NUMBER}", "[RUN_ON_CARD] [RUN_ON_CARD]"),
        ("+1 (202) 555-0143 192.0.2.100", "[RUN_ON_PHONE] [IP]"),
        (f"+1 (202) 555-0143 or {CARD_NUMBER}", "[PHONE] or [CARD]"),
    ],
)
def test_redacts_exact_span_of_each_pii_kind(text, redacted):
    assert PiiFinder(PARSERS).redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "a@b, @you, 1.2.3, 1.2.3.256, +1 234, 4111111111111112",
        "std::vector, Face::add, x[1::2], at 12:30:45",
        "hotel: 1234 5678, the road ahead, https://example.org/@jo",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, account not found",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert PiiFinder(PARSERS).find(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", ":", "://", "a:", " road"]
)
def test_long_runs_of_anchors_take_linear_time(unit):
    text = unit * 50_000 + " jo@example.org"
    assert PiiFinder(PARSERS).redact(text).endswith(" [EMAIL]")


def test_handles_edge_case_rows_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, *["😀 " * 200_000 + "jo@example.org"] * 2]
    docs_df = table(
        spark,
        [(None, text, "x") for text in texts],
        "doc_id long, text string, spans string",
    )
    expected_span = {"kind": "email", "start": 400_000, "end": 400_014}
    actual_spans = [
        row["spans"] for row in collect_records(find_personal_data(docs_df))
    ]
    assert actual_spans == [[]] * len(EDGE_CASE_TEXTS) + [[expected_span]] * 2
    redacted = [
        tuple(row.values()) for row in collect_records(redact_personal_data(docs_df))
    ]
    assert redacted == [
        (None, text, "x")
        for text in [*EDGE_CASE_TEXTS, *["😀 " * 200_000 + "[EMAIL]"] * 2]
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        collect_records(find_personal_data(empty_df))
        == collect_records(redact_personal_data(empty_df))
        == []
    )
