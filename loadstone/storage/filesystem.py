"""Helpers for small control files and folder listings on any Hadoop file system available to the session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from loadstone.errors import MissingInputError


def join(folder: str | PathLike, *segments: str) -> str:
    """Join path segments, preserving a URI scheme such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str | PathLike) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def path_of_uri(uri: str) -> str:
    """Normalize a percent-encoded file URI, as reported by Spark, so that paths can be compared."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}".rstrip("/")


def is_within(path: str, folder: str) -> bool:
    return path == folder or path.startswith(folder + "/")


class FileSystem:
    """A wrapper around the session's Hadoop file systems that accepts plain path strings."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def qualify(self, path: str | PathLike) -> str:
        """Return the fully qualified path, including its scheme, normalized by ``path_of_uri``."""
        fs, hadoop_path = self._locate(path)
        return path_of_uri(fs.makeQualified(hadoop_path).toUri().toString())

    def exists(self, path: str | PathLike) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths under ``folder`` that match ``pattern``."""
        return sorted(
            path_of_uri(status.getPath().toUri().toString())
            for status in self._matches(folder, pattern)
        )

    def count(self, folder: str, pattern: str) -> int:
        """Count the paths that ``glob`` would return, without fetching them from the JVM."""
        return len(self._matches(folder, pattern))

    def read_text(self, path: str | PathLike) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise MissingInputError(f"{path} does not exist")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder to ``new_path``, which must not already exist."""
        fs, destination = self._locate(new_path)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(self._path(path), destination):
            raise FileExistsError(new_path)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        fs, folder_path = self._new_folder(parent, prefix)
        fs.deleteOnExit(folder_path)
        return self.qualify(folder_path.toString())

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new, uniquely named folder that is deleted on success and kept for debugging on failure."""
        fs, folder_path = self._new_folder(parent, prefix)
        yield self.qualify(folder_path.toString())
        fs.delete(folder_path, True)

    def _matches(self, folder: str, pattern: str):
        fs, hadoop_path = self._locate(join(escape_glob(folder), pattern))
        return fs.globStatus(hadoop_path) or []

    def _new_folder(self, parent: str, prefix: str):
        fs, folder_path = self._locate(join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        fs.mkdirs(folder_path)
        return fs, folder_path

    def _locate(self, path: str | PathLike):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path
