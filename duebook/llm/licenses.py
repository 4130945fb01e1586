"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly. A single Aho-Corasick pass finds all seeds, and bounded edit-distance matching runs only on
the few characters around each one. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import map_texts


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# The names of the four most common license families. A short name must match exactly.
FAMILY_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)

# The families above, plus other names, restricted variants and the openings of standard notices.
NOTICES = (
    *FAMILY_NOTICES,
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("public-domain", "cc0 1.0", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_RESULT_SCHEMA = (
    "struct<n_words: long, notices: array<struct<"
    "label: string, phrase: string, word: long, start: long, end: long, edits: int>>>"
)

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_WORD_PATTERN = regex.compile("[^ ]+")


class _Match(NamedTuple):
    notice: int
    start: int
    end: int
    edits: int


class NoticeFinder:
    """Finds whole-word notice matches in normalized text with collapsed whitespace."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("at least one notice is needed")
        self._notices = notices
        self._phrases = [
            b" ".join(_normalize_text(notice.phrase).split()).decode()
            for notice in notices
        ]
        self._patterns = []
        self._seeds = ahocorasick.Automaton()
        for index, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            if not 0 <= notice.max_edits < len(phrase):
                raise ValueError(f"{notice} needs more characters than edits")
            fuzzy_pattern = f" (?:{regex.escape(phrase)}){{e<={notice.max_edits}}} "
            self._patterns.append(regex.compile(fuzzy_pattern, regex.BESTMATCH))
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (index, end)])
        self._seeds.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and a (label, phrase, word, start, end, edits) tuple per match."""
        normalized = _normalize_text(text)
        words = normalized.split()
        line = b" ".join([b"", *words, b""]).decode()
        candidates = {
            (index, last_char + 1 - end)
            for last_char, entries in self._seeds.iter(line)
            for index, end in entries
        }
        matches = _resolve_overlaps(
            filter(None, (self._verify(line, *candidate) for candidate in candidates))
        )
        if not matches:
            return len(words), []
        spans = [word.span() for word in _WORD_PATTERN.finditer(normalized.decode())]
        word_offsets = list(
            accumulate((end - start + 1 for start, end in spans), initial=1)
        )
        results = []
        for index, start, end, edits in sorted(
            matches, key=lambda m: (m.start, m.notice)
        ):
            first_word, last_word = (
                bisect_right(word_offsets, pos) - 1 for pos in (start, end)
            )
            label, phrase, _ = self._notices[index]
            results.append(
                (
                    label,
                    phrase,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                    edits,
                )
            )
        return len(words), results

    def _verify(self, line: str, index: int, start: int) -> _Match | None:
        """Return the best match for a notice near the candidate offset ``start``, if any."""
        phrase = self._phrases[index]
        margin = self._notices[index].max_edits + 1
        if start > 0 and line.startswith(f" {phrase} ", start - 1):
            return _Match(index, start, start + len(phrase), 0)
        match = self._patterns[index].search(
            line, max(start - margin, 0), start + len(phrase) + margin
        )
        return match and _Match(
            index, match.start() + 1, match.end() - 1, sum(match.fuzzy_counts)
        )


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE)


def _resolve_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    """Deduplicate overlapping matches of a notice by fewest edits, keeping all exact matches."""
    resolved = []
    for match in sorted(set(matches)):
        overlaps = (
            resolved
            and resolved[-1].notice == match.notice
            and match.start < resolved[-1].end
        )
        if not overlaps or match.edits == resolved[-1].edits == 0:
            resolved.append(match)
        elif match.edits < resolved[-1].edits:
            resolved[-1] = match
    return resolved


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each document's full ``text`` and add the ``n_words`` and ``notices`` columns.

    Each match has its ``label`` and ``phrase``, the zero-based index of its first ``word``, its
    ``start`` and exclusive ``end`` as code point offsets, and its number of ``edits``. Differences
    in ASCII case, or in ASCII punctuation and whitespace between words, do not count as edits.
    Different notices may overlap; matches are sorted by position, then by order in ``notices``.

    A null or empty text has no words and no notices. Rows are scanned independently, so duplicate
    rows are preserved, and other columns pass through.
    """
    scanned_df = docs.withColumn(
        "notices", map_texts(docs, NoticeFinder(notices).find, _RESULT_SCHEMA)
    )
    return scanned_df.withColumns(
        {name: F.col("notices")[name] for name in ("n_words", "notices")}
    )


def license_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels of the matched notices."""
    return F.array_sort(F.array_distinct(notices["label"]))


def license_confidence(notices: Column) -> Column:
    """Return the highest match similarity (1 - edits / phrase length), or 0 if nothing matched."""
    scores = F.transform(
        notices, lambda notice: 1 - notice.edits / F.length(notice.phrase)
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))
