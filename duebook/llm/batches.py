"""Helpers for operators that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duebook.llm.columns import text_or_empty

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already configures a limit.

    Each text batch has several off-heap copies, so Spark's 64 MB default would use a few hundred
    megabytes per task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(ddl)))


def map_texts(docs: DataFrame, func: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``func`` to each full ``text`` value in ``docs``, treating null as an empty string.

    Values are read in Arrow batches and converted to Python strings one at a time.
    """
    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(map_batch, result_type)(text_or_empty("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing roughly ``target_bytes`` of ``text_col`` data each."""
    for batch in batches:
        lengths = pc.binary_length(batch[text_col]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(lengths) - lengths) // target_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def to_batches(
    rows: Iterable[dict], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of up to ``batch_size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices
