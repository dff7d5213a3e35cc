"""Utilities for small metadata files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str = "") -> list[str]:
        """Return the sorted non-hidden entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        names = (status.getPath().getName() for status in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_folder(self) -> bool:
        """Return whether the root is a directory. The root must exist."""
        return self._system.getFileStatus(self._path("")).isDirectory()

    def stamp(self) -> list[int]:
        """Return the root's size and modification time. The root must exist."""
        status = self._system.getFileStatus(self._path(""))
        return [status.getLen(), status.getModificationTime()]

    def count(self) -> int:
        """Count the entries in the root without fetching their names."""
        return len(self._system.listStatus(self._path("")))

    def depth(self) -> int:
        """Return the number of components in the root's absolute path."""
        return self._system.makeQualified(self._path("")).depth()

    def read(self, path: str) -> bytes:
        """Read a file's contents."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
        target_exists = self._system.exists(self._path(target))
        if target_exists or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{self._root}/{target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def remove_at_exit(self, directory: str) -> None:
        """Register a directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(directory))

    def remove_early(self, directory: str) -> None:
        """Delete a directory immediately, but only if it was registered with ``remove_at_exit``."""
        if self._system.cancelDeleteOnExit(self._path(directory)):
            self._system.delete(self._path(directory), True)

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")
