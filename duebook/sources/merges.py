"""Key-based merges into stored tables. Each is one commit and touches only affected partitions.

Input DataFrames are evaluated more than once, so materialize them first if they are expensive.
If an input is derived from the target table, pin the table before reading from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.sifting import anti_join
from duebook.sources.tables import StoredTable


def read_pruned(table: StoredTable, df: DataFrame) -> DataFrame:
    """Read the subset of ``table`` that may contain the keys in ``df``.

    Prunes to the partitions of ``df`` and skips files outside its min/max ID range.
    """
    key = F.col(table.key[0])
    key_ranges = df.groupBy(table.partition_by).agg(F.min(key), F.max(key)).collect()
    key_bounds = [
        bound for _, *bounds in key_ranges for bound in bounds if bound is not None
    ]
    in_range = (
        key.between(min(key_bounds), max(key_bounds)) if key_bounds else F.lit(False)
    )
    return table.read([partition for partition, *_ in key_ranges]).where(
        in_range | key.isNull()
    )


def insert_new(table: StoredTable, df: DataFrame) -> None:
    """Append the rows of ``df`` whose key is not in the table, using null-safe equality.

    ``df`` must already be deduplicated.
    """
    table = table.pinned()
    if table.partitions():
        existing_df = read_pruned(table, df)
        existing_keys = existing_df.select(
            *(F.col(name).alias(f"_{name}") for name in table.key)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in table.key
        ]
        df = df.join(existing_keys, join_condition, "left_anti")
    table.append(df)


def replace_rows(table: StoredTable, old: DataFrame, new: DataFrame) -> None:
    """Delete the stored rows that match ``old`` on key and partition, and insert ``new``.

    Only the partitions of ``old`` are rewritten; new rows in other partitions are appended.
    """
    table = table.pinned()
    partitions = table.partitions_of(old)
    unchanged_df = anti_join(table.read(partitions), old, table.key)
    table.replace_partitions(unchanged_df.unionByName(new), partitions)


def upsert(table: StoredTable, df: DataFrame) -> None:
    """Upsert ``df`` into the table by key. An update must not change a row's partition."""
    replace_rows(table, df, df)


def append_aggregates(
    table: StoredTable, df: DataFrame, progress: str | None = None
) -> None:
    """Reduce ``df`` to one row per key with the table's aggregator and append the result."""
    table.append(table.fold(df), progress)
