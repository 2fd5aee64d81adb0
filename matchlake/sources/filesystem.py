"""Directory operations on any Hadoop-compatible file system. No table data is read or written."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        statuses = self._hadoop.globStatus(self._path(f"{directory}/{pattern}")) or []
        return sorted(status.getPath().getName() for status in statuses)

    def data_files(self, path: str) -> Iterator[str]:
        """Lazily list file names at or below a path or glob, skipping hidden and marker files."""
        for status in self._hadoop.globStatus(self._path(path)) or []:
            yield from self._files_below(status.getPath())

    def _files_below(self, path) -> Iterator[str]:
        for status in self._hadoop.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._files_below(status.getPath())
            else:
                yield name

    def touch(self, path: str) -> None:
        """Write an empty marker file, refreshing its modification time if it already exists."""
        self._hadoop.create(self._path(path), True).close()

    def modified_at(self, directory: str, pattern: str) -> dict[str, float]:
        """Map each matching path to its modification time in epoch seconds (file system clock)."""
        statuses = self._hadoop.globStatus(self._path(f"{directory}/{pattern}")) or []
        return {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in statuses
        }

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a directory, returning False if another writer created the target first."""
        if not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            # If the target was created after the check above, Hadoop moves the source inside it.
            nested_path = f"{target}/{source.rpartition('/')[2]}"
            if not self.exists(nested_path):
                return True
            self._hadoop.rename(self._path(nested_path), self._path(source))
        if not self.exists(target):
            raise OSError(f"Could not rename {source} to {target}.")
        return False

    @contextmanager
    def work_folder(
        self, parent: str, prefix: str, keep_on_error: bool = False
    ) -> Iterator[str]:
        """Yield a new directory under ``parent``, hidden from Spark readers and deleted on exit."""
        temp_dir = f"{parent}/_{prefix}-{uuid.uuid4().hex}"
        self._hadoop.mkdirs(self._path(temp_dir))
        succeeded = False
        try:
            yield temp_dir
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._hadoop.delete(self._path(temp_dir), True)
