"""Helpers for building and inspecting small test corpora."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from duebook.llm.batches import arrow_schema

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Edge cases: null, empty, whitespace-only, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "no break em\x1cfile\x85next\x00nul",
    "İstanbul ÉCOLE Straße ΟΔΟΣ é ́x 漢字 😀😀",
]


def table(spark, rows, ddl_schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = arrow_schema(ddl_schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl_schema)


def documents(spark, texts):
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_records(df, *order_by):
    """Collect ``df`` as dictionaries, optionally sorted by ``order_by`` with nulls last."""
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in order_by])
        if order_by
        else arrow_table
    ).to_pylist()


def generate_text(seed, num_words, vocabulary=2000):
    """Generate a text of ``num_words`` random alphabetic words."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(num_words)
    )


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    """Return whether computing ``df`` requires Python workers."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
