"""Repartitioning of scanned data into smaller partitions before a high-cardinality aggregation.

Spark runs a partial aggregation in the scan task. When duplicates are rare, that task ends up
holding its entire input split in memory, decompressed to many times its size on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_TASKS_PER_SPLIT = 8


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that scales with ``df``, so each task gets a fraction of an input split.

    Intended for scans: for other plans, getting the partition count makes Spark run their shuffles.
    """
    return max(1, _TASKS_PER_SPLIT * df.rdd.getNumPartitions())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``estimate_task_count(df)`` partitions.

    Grouping by the same keys afterwards needs no additional shuffle.
    """
    return df.repartition(estimate_task_count(df), *keys)
