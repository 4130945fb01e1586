"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression inside an array lambda would otherwise be evaluated once per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal from numbers or records, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type, {"mode": "FAILFAST"})


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
