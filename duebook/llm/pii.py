"""PII detection and redaction using anchor-based matching.

A single Aho-Corasick pass finds anchors: at signs, URL schemes, digits and context keywords. A
small parser expands each anchor left and right to the boundaries of the address or number, then
validates the match. Text without anchors costs only that one pass, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from ipaddress import IPv6Address
from string import digits, hexdigits
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import map_texts


class Span(NamedTuple):
    """A PII match, located by code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Parser(NamedTuple):
    r"""Patterns for matching one kind of PII around its lowercase ``anchors``.

    ``before`` is matched backward from the start of the anchor, and ``after`` forward from the same
    position. Use ``\K`` in ``after`` to exclude a keyword from the span. Matched text is not
    rescanned for the same kind, even if it fails the ``valid`` check.
    """

    kind: str
    anchors: Sequence[str]
    after: str
    before: str | None = None
    valid: Callable[[str], bool] = bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character in digits]


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        return not IPv6Address(found).is_reserved and bool(_extract_digits(found))
    except ValueError:
        return False


def _is_card(found: str) -> bool:
    card_digits = _extract_digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    return (
        16 <= len(card_digits) <= 19
        and (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


_MAILBOX = "[A-Za-z0-9._%+-]++"
_LABEL = "[A-Za-z0-9-]++"
_KEYWORD_PREFIX_PATTERN = (
    r"(?<!\w)[A-Za-z]++(?i: security)?(?i: number| no\.?)?[\s:#=]{1,3}\K"
)
_IPV6_ANCHORS = [f":{char}" for char in hexdigits[:16] + ":"]

# The four kinds of PII that are recognised by format alone.
STANDARD_PARSERS = (
    Parser("email", ["@"], rf"@{_LABEL}(?:\.{_LABEL})++", _MAILBOX),
    Parser(
        "ip",
        [f".{digit}" for digit in digits],
        r"(?:\.[0-9]++){3}",
        "[0-9]++",
        _is_ipv4,
    ),
    Parser("card", digits, "[0-9](?:[ -]?[0-9])++", valid=_is_card),
    Parser("phone", ["+"], r"\+[0-9][ ().0-9-]+[0-9]", valid=_is_phone),
)

# The full set adds numbers adjacent to other numbers, more address formats, and identifiers that
# follow a keyword.
PARSERS = (
    *STANDARD_PARSERS,
    Parser(
        "run_on_card",
        digits,
        r"(?<![\w.])(?:[0-9]{16,19}|[0-9]{4}(?:-[0-9]{4}){3})(?!\w)",
        valid=_is_card,
    ),
    Parser(
        "run_on_phone",
        ["+"],
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])",
        valid=_is_phone,
    ),
    Parser(
        "spelled_email",
        ["[at]", " [at]", "(at)", " (at)"],
        rf"(?i) ?[\[(]at[\])] ?{_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL})++",
        _MAILBOX,
    ),
    Parser("ipv6", _IPV6_ANCHORS, "[0-9A-Fa-f:]++", r"\w*+", _is_ipv6),
    Parser(
        "mac",
        _IPV6_ANCHORS,
        r"(?::[0-9A-Fa-f]{2}){5}(?!:?\w)",
        r"(?<![\w:])[0-9A-Fa-f]{2}",
    ),
    Parser(
        "street",
        [" street", " avenue", " road", " lane", " boulevard", " drive"],
        r" (?:Street|Avenue|Road|Lane|Boulevard|Drive)\b",
        r"(?<!\w)[0-9]{1,5}[A-Za-z]?(?: \p{Lu}\p{L}{1,20}){1,3}",
    ),
    Parser("url_login", ["://"], r"://\K[^\s/@?#]++(?=@)"),
    Parser(
        "local_phone",
        ["tel:", "phone:", "telephone:", "phone number", "mobile:", "fax:"],
        _KEYWORD_PREFIX_PATTERN + r"\(?[0-9][ ().0-9-]+[0-9]",
        valid=_is_phone,
    ),
    Parser(
        "iban",
        ["iban"],
        _KEYWORD_PREFIX_PATTERN
        + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        valid=_is_iban,
    ),
    Parser(
        "account",
        ["account n", "account:", "acct"],
        _KEYWORD_PREFIX_PATTERN + r"[0-9](?:-?[0-9]){5,19}\b",
    ),
    Parser(
        "ssn",
        ["ssn", "social security"],
        _KEYWORD_PREFIX_PATTERN
        + r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
    ),
    Parser(
        "username",
        ["username:", "login:"],
        _KEYWORD_PREFIX_PATTERN + r"@?\w[\w.-]{1,30}\w(?![\w@])",
    ),
)


class PiiFinder:
    """Finds and redacts PII using an anchor automaton and the parsers' compiled patterns."""

    def __init__(self, parsers: Sequence[Parser]) -> None:
        if not parsers:
            raise ValueError("at least one parser is needed")
        self._parsers = parsers
        self._after = [regex.compile(parser.after) for parser in parsers]
        self._before = [
            parser.before and regex.compile(parser.before, regex.REVERSE)
            for parser in parsers
        ]
        self._anchors = ahocorasick.Automaton()
        for anchor in sorted(
            {anchor for parser in parsers for anchor in parser.anchors}
        ):
            parser_indices = [
                i for i, parser in enumerate(parsers) if anchor in list(parser.anchors)
            ]
            self._anchors.add_word(anchor, (len(anchor), parser_indices))
        self._anchors.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return spans in parser order, then by start. Duplicate spans keep the first kind."""
        scan_offsets = [0] * len(self._parsers)
        matches = []
        for last_pos, (length, parser_indices) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            anchor_start = last_pos + 1 - length
            for index in parser_indices:
                min_start = scan_offsets[index]
                if anchor_start >= min_start and (
                    span := self._expand(text, index, min_start, anchor_start)
                ):
                    scan_offsets[index] = span[1]
                    if self._parsers[index].valid(text[span[0] : span[1]]):
                        matches.append((index, span))
        kind_by_span = {}
        for index, span in sorted(matches):
            kind_by_span.setdefault(span, self._parsers[index].kind)
        return [Span(kind, *span) for span, kind in kind_by_span.items()]

    def redact(self, text: str) -> str:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.find(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _expand(
        self, text: str, index: int, min_start: int, anchor_start: int
    ) -> tuple[int, int] | None:
        after_match = self._after[index].match(text, anchor_start)
        before_pattern = self._before[index]
        if after_match and before_pattern:
            before_match = before_pattern.match(text, min_start, anchor_start)
            return before_match and (before_match.start(), after_match.end())
        return after_match and after_match.span()


def find_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Return ``docs`` with a ``spans`` column listing every ``Span`` found in the full ``text``.

    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has
    no spans. Rows are scanned independently, so duplicates are kept and other columns pass through.
    """
    spans_schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "spans", map_texts(docs, PiiFinder(parsers).find, spans_schema)
    )


def redact_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Replace PII in the ``text`` column with placeholder tags.

    Null text and text without PII are left unchanged. All rows and other columns are preserved.
    """
    finder = PiiFinder(parsers)

    def redact_or_none(text: str) -> str | None:
        redacted = finder.redact(text)
        return None if redacted == text else redacted

    return docs.withColumn(
        "text", F.coalesce(map_texts(docs, redact_or_none, "string"), "text")
    )
