"""File utilities built on Hadoop's FileSystem API, which resolves paths exactly as Spark does."""

import posixpath
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, adding the file system's scheme if needed."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, path: str) -> list[str]:
        """Return a directory's sorted non-hidden entry names, or ``[]`` if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def file_count(self, path: str) -> int:
        """Count the files in a directory recursively."""
        return self._hadoop.getContentSummary(self._path(path)).getFileCount()

    def total_bytes(self, path: str) -> int:
        """Return the total size in bytes of all files in a directory and its subdirectories."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def make_own_folder(self, path: str) -> None:
        """Create a directory and track it for :meth:`remove_own`. Raise if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._own_folders.add(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Raise if it already exists."""
        self.make_own_folder(path)
        self._hadoop.deleteOnExit(self._path(path))

    def remove_own(self, paths: Iterable[str]) -> None:
        """Recursively delete only the directories in ``paths`` that this instance owns."""
        for path in self._own_folders.intersection(paths):
            self._hadoop.delete(self._path(path), True)
            self._own_folders.remove(path)

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raise if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream: JavaObject = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        stream: JavaObject = self._hadoop.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
