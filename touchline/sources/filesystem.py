"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


class FileSystem:
    """Wrapper around the Hadoop file system (local, HDFS or object store) that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of a path that may be relative or end in a slash."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def names(self, directory: str) -> list[str]:
        """List a directory's entries in sorted order, skipping hidden ones as Spark does."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, f"{directory}/{name}")

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")
