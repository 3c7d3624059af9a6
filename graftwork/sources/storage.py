"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrameReader, SparkSession


class StoragePath:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def summary(self) -> tuple[int, int, int]:
        """Return this path's modification time, file count and total size in bytes."""
        content_summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return modified_at, content_summary.getFileCount(), content_summary.getLength()

    def names(self, glob: str) -> Iterator[str]:
        """Yield matching entry names in descending order, or nothing if the directory is missing."""
        pattern = self._hadoop_path(f"{escape_glob(self.qualified())}/{glob}")
        for entry in reversed(self._system.globStatus(pattern) or []):
            yield entry.getPath().getName()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file with UTF-8 text; see ``create``."""
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            return self._take_name_from(temp_path)
        finally:
            self._system.delete(temp_path, False)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename_to(self, target: StoragePath) -> bool:
        """Rename this path to ``target``. Return False if the target already exists."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete this path recursively and cancel any pending delete-on-exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)

    def _take_name_from(self, temp_path) -> bool:
        if self._system.getScheme() == "file":
            # Use a hard link because a local rename would overwrite a concurrently created file.
            local_paths = (
                self._system.makeQualified(p).toUri().getPath()
                for p in (temp_path, self._path)
            )
            with suppress(OSError):
                os.link(*local_paths)
                return True
        return not self.exists() and self._system.rename(temp_path, self._path)


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, regardless of session defaults."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
