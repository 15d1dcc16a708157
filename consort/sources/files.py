"""Utilities for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import copy
import ctypes
import sys
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Linux renameat2 constants: resolve relative to the working directory, and swap the two paths.
_AT_FDCWD, _RENAME_EXCHANGE = -100, 2


class Folder:
    """A folder of small text files, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        child = copy.copy(self)
        child.path, child._root = f"{self.path}/{name}", self._path_class(
            self._root, name
        )
        return child

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self, pattern: str = "[^_.]*") -> Iterator[str]:
        """Yield matching names in descending order, or nothing if the folder does not exist.

        The default pattern excludes hidden and temporary files.
        """
        if self.exists():
            # Glob results are sorted, so finding the highest name fetches only that entry.
            statuses = self._files.globStatus(self._path_class(self._root, pattern))
            for index in reversed(range(len(statuses))):
                yield statuses[index].getPath().getName()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._path_class(self._root, name))

    def is_empty(self) -> bool:
        """Return whether the folder has no entries, including hidden files. It must exist."""
        return not self._files.listStatusIterator(self._root).hasNext()

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._path_class(path)
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise OSError(f"cannot move {self.path} to {path}")

    def exchange_with(self, other: Folder) -> bool:
        """Atomically swap two folders. Return False if the swap is unsupported or fails."""
        uris = [
            folder._files.makeQualified(folder._root).toUri()
            for folder in (self, other)
        ]
        if sys.platform != "linux" or any(uri.getScheme() != "file" for uri in uris):
            return False
        src, dst = (uri.getPath().encode() for uri in uris)
        renameat2 = getattr(ctypes.CDLL(None), "renameat2", None)
        return (
            bool(renameat2)
            and renameat2(_AT_FDCWD, src, _AT_FDCWD, dst, _RENAME_EXCHANGE) == 0
        )

    def remove(self) -> None:
        """Recursively delete the folder. Only use this on folders created by the current run."""
        self._files.delete(self._root, True)

    def read(self, name: str) -> str:
        """Read a file's contents as text."""
        stream = self._files.open(self._path_class(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._path_class(self._root, name))

    def create(self, name: str, text: str) -> None:
        """Atomically create a text file by writing a temporary file and renaming it.

        Raises:
            FileExistsError: if the file already exists.
        """
        temp_path = self._path_class(self._root, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path_class(self._root, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another run")
