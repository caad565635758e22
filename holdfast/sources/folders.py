"""File and folder operations using the Hadoop FileSystem API, to support any shared storage."""

import hashlib
import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_MAX_NAME_LENGTH = 100


def child(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([str(folder).rstrip("/"), *names])


def sanitize_name(text: str) -> str:
    """Convert text to a safe folder name, preventing path traversal, hidden names and globbing.

    If the text has to be changed, a hash suffix is appended to avoid collisions.
    """
    sanitized = re.sub(r"[^a-z0-9_.-]+", "_", text.lower()).lstrip("_.")[
        :_MAX_NAME_LENGTH
    ]
    if sanitized and sanitized == text:
        return sanitized
    return f"{sanitized}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside ``folder``, or return an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig", "replace")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


class FolderRegistry:
    """Tracks the folders created by this run. The library never deletes any others."""

    def __init__(self) -> None:
        self._sessions: dict[str, SparkSession] = {}

    def claim(self, spark: SparkSession, location: str) -> str:
        """Register ``location`` for cleanup before it is written, unless it already exists."""
        if not exists(spark, location):
            self._sessions[location] = spark
        return location

    def remove_all_but(self, retained: Iterable[str]) -> None:
        """Delete all registered folders except those in ``retained``."""
        for location in self._sessions.keys() - set(retained):
            file_system, path = _resolve_hadoop_path(
                self._sessions.pop(location), location
            )
            file_system.delete(path, True)
