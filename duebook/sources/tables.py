"""Parquet tables with atomic commits, so readers never see a partial write.

Overwriting Parquet in place loses data if the job fails midway, and a job cannot read the data it
is overwriting. Each write therefore goes to a new folder, followed by a small commit file listing
the folders that make up the table. A write based on a stale snapshot is rejected (optimistic
concurrency control). This module never deletes data.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.folders import Folder
from duebook.sources.parquet import write_parquet
from duebook.sources.spreading import estimate_task_count

# A partition that appends have spread over this many folders is compacted on the next write.
MOST_PIECES = 16

_PARTITION_COLUMN = "part"
_WRITE_ID_COLUMN = "write"
_LOG = logging.getLogger(__name__)


class ConcurrentChangeError(RuntimeError):
    """Another job committed to a table after this job read it. It is safe to retry the job."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``progress`` is a writer-defined marker of how much input was processed."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    progress: str | None = None

    def folders_of(self, partitions: Collection) -> list[str]:
        """Return the folders that hold the given partitions."""
        requested = set(map(str, partitions))
        return [folder for folder in self.folders if _partition_of(folder) in requested]

    def keeps_nothing_of(self, version: int) -> bool:
        """Return whether all data in this snapshot was written after ``version``."""
        return all(_version_of(folder) > version for folder in self.folders)

    def fragmented_partitions(self) -> set[str]:
        """Return the partitions that span enough folders to need compaction."""
        folder_counts = Counter(map(_partition_of, self.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= MOST_PIECES
        }


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A versioned Parquet table under ``path``, optionally partitioned by ``partition_by``.

    ``partition_by`` must be a non-null date or integer expression with bounded cardinality.
    Without a ``schema``, the table has the columns it was last written with. An unpartitioned
    table is sorted across its files by ``cluster_by`` to enable data skipping. In a partitioned
    table, ``cluster_by`` sorts within each file instead, and each task writes its own rows.
    This avoids shuffling a large table, at the cost of more files.

    A table with a ``fold`` is merge-on-read: updates are appended as partial rows, which that
    function aggregates to one row per key whenever they are read or compacted.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    partition_by: Column | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    cluster_by: Sequence[str] = ()
    pinned_at: Commit | None = None

    def pinned(self) -> StoredTable:
        """Return the table pinned to its current snapshot, for repeated reads and then one write.

        The write raises ``ConcurrentChangeError`` if another was committed in the meantime.
        """
        return replace(self, pinned_at=self.latest())

    def latest(self) -> Commit:
        """Return the pinned commit, or else the latest; version 0 if nothing was ever written."""
        if self.pinned_at:
            return self.pinned_at
        commit_log = self._folder("_commits")
        name = commit_log.last_name()
        return Commit(**json.loads(commit_log.read_text(name))) if name else Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest().version > 0

    def create_if_missing(self) -> StoredTable:
        """Create the table as empty if it does not exist, and return it."""
        if not self.exists():
            self._publish(Commit(version=1))
        return self

    def read(
        self, partitions: Collection | None = None, written_after: int = 0
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result.

        Only folders in the given ``partitions`` that were written after version
        ``written_after`` are scanned.
        """
        commit = self.latest()
        if not commit.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        folders = (
            commit.folders if partitions is None else commit.folders_of(partitions)
        )
        paths = [
            f"{self.path}/{name}"
            for name in folders
            if _version_of(name) > written_after
        ]
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            df = reader.parquet(*paths)
        else:
            df = self.spark.createDataFrame([], self.schema).where(F.lit(False))
        return self.fold(df) if self.fold else df

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(map(_partition_of, self.latest().folders))

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``; the list is small at any row count."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def replace(
        self, df: DataFrame, progress: str | None = None, distinct: bool = False
    ) -> None:
        """Overwrite the table with ``df``, deduplicating it if ``distinct`` is set."""
        self._commit(self.latest(), [], self._arrange(df, distinct), progress)

    def append(self, df: DataFrame, progress: str | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, [], progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, progress: str | None = None
    ) -> None:
        """Drop the given partitions and append ``df``, whose rows may belong to any partition.

        Other partitions are not rewritten unless they are fragmented enough to need compaction.
        """
        base = self.latest()
        fragmented = base.fragmented_partitions().difference(map(str, partitions))
        if fragmented:
            df = df.unionByName(
                self.read(fragmented), allowMissingColumns=bool(self.fold)
            )
        retained = set(base.folders).difference(
            base.folders_of([*partitions, *fragmented])
        )
        self._commit(base, retained, self._arrange(df), progress)

    def unused_paths(self) -> list[str]:
        """Return the paths of unreferenced folders: replaced, orphaned or still being written."""
        used = set(self.latest().folders)
        partly_used = {folder.partition("/")[0] for folder in used} - used
        candidates = [
            name for name in self._folder("").names() if name not in partly_used
        ]
        for write_folder in partly_used:
            candidates += [
                f"{write_folder}/{name}" for name in self._folder(write_folder).names()
            ]
        return sorted(
            f"{self.path}/{folder}" for folder in candidates if folder not in used
        )

    def _commit(
        self,
        base: Commit,
        retained: Collection[str],
        df: DataFrame,
        progress: str | None,
    ) -> None:
        new_folders = self._write(
            df, f"{_WRITE_ID_COLUMN}={base.version + 1}_{uuid4().hex}"
        )
        folders = sorted([*retained, *new_folders])
        if not base.version or (folders, progress) != (base.folders, base.progress):
            self._publish(Commit(base.version + 1, folders, progress))

    def _arrange(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        if self.partition_by is None and self.cluster_by:
            if distinct:
                # Duplicates share a range partition, so one shuffle both sorts and deduplicates.
                clustered_df = df.repartitionByRange(
                    estimate_task_count(df), *self.cluster_by
                ).distinct()
            else:
                clustered_df = df.repartitionByRange(*self.cluster_by)
            return clustered_df.sortWithinPartitions(*self.cluster_by)
        df = df.distinct() if distinct else df
        if self.partition_by is None:
            return df
        df = df.withColumn(_PARTITION_COLUMN, self.partition_by)
        if self.cluster_by:
            return df.sortWithinPartitions(_PARTITION_COLUMN, *self.cluster_by)
        # Rebalancing merges small partitions into one file and splits large ones across tasks.
        return df.hint("rebalance", _PARTITION_COLUMN)

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        if self.partition_by is None:
            write_parquet(df, f"{self.path}/{folder}")
            return [folder]
        write_parquet(df, f"{self.path}/{folder}", _PARTITION_COLUMN)
        return [f"{folder}/{name}" for name in self._folder(folder).names()]

    def _publish(self, commit: Commit) -> None:
        name = f"{commit.version:012d}.json"
        try:
            self._folder("_commits").create_text(name, json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.path} has changed since it was read"
            ) from error
        _LOG.info("committed version %d of %s", commit.version, self.path)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


def _partition_of(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _version_of(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE_ID_COLUMN}=").partition("_")[0])
