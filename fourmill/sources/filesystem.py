"""Lightweight metadata operations on any Hadoop file system (local, HDFS, object store)."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._new_array = spark.sparkContext._gateway.new_array
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or locally mounted file system (``file`` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> str:
        """Resolve a path on a mounted file system to an absolute OS path."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def can_concatenate(self, path: str) -> bool:
        """Return whether files under ``path`` can be concatenated without being read."""
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, paths: Sequence[str]) -> None:
        """Concatenate files by moving the other files' blocks to the end of the first."""
        source_paths = self._new_array(self._path, len(paths) - 1)
        for i, path in enumerate(paths[1:]):
            source_paths[i] = self._path(path)
        self._fs.concat(self._path(paths[0]), source_paths)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding hidden entries such as markers and checksums."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a path recursively."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
