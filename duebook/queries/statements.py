"""Reference DuckDB SQL for the queries, written for clarity rather than speed."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the reference SQL for ``name``, which runs against views of the extracts.

    Each ``{other}`` placeholder is expanded recursively into a subquery from ``other.sql``.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", template
    )
