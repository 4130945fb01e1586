"""Table-level jobs: concurrent writes, full scans and listing unused directories."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.warehouse import Warehouse


def for_each_table(
    spark: SparkSession, names: Iterable[str], write: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Call ``write`` for each table concurrently, so small tables do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group, tags and scratch scope.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(write), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def publish_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    distinct: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite each of the named tables and return them as stored.

    Tables listed in ``distinct`` are deduplicated on write.
    """

    def publish(name: str) -> DataFrame:
        return warehouse.publish(name, tables[name], distinct=name in distinct)

    return for_each_table(warehouse.spark, tables, publish)


def scan_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table in full, preserving the row order of sorted reports."""
    return warehouse.read_in_order(name)


def list_unused(warehouse: Warehouse, name: str) -> list[str]:
    """List the directories a table no longer references, for a retention job to delete.

    Do not delete them until all jobs started before the table's last change have finished.
    """
    return warehouse.table(name).unused_paths()
