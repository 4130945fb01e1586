"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system the session can access: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        folder = self._to_path(self.path)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._to_path(self.path, "[^_.]*"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._to_path(self.path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._to_path(self.path, f"_{uuid4().hex}")
        target_path = self._to_path(self.path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was made by another writer")

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._create_unique(prefix)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._create_unique(prefix)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)

    def _create_unique(self, prefix: str) -> JavaObject:
        path = self._to_path(self.path, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(path)
        return path
