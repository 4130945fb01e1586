"""String length expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units, as column limits do. Surrogate pairs count as two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
