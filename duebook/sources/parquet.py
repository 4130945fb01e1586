"""Parquet writer for stored tables and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new folder. Zstandard compresses IDs and amounts better than Snappy."""
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
