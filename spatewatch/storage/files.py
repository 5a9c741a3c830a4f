"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on local disk, HDFS or an object store, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def parent(self) -> HadoopPath:
        return HadoopPath(self._spark, self._qualified().getParent().toString())

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._qualified().toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or authority."""
        return self._qualified().toUri().getPath()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file at or under this path, keyed by relative path.

        Subfolders starting with an underscore or a dot hold staging data and are skipped.
        """
        sizes = {}
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            if status.isFile():
                sizes[name] = status.getLen()
            elif not name.startswith(("_", ".")):
                sizes |= {
                    f"{name}/{child}": size
                    for child, size in (self / name).file_sizes().items()
                }
        return sizes

    def copy(self, target: HadoopPath) -> None:
        """Copy this file to ``target``, which must not exist."""
        source = self._system.open(self._path)
        sink = target._system.create(target._path, False)
        try:
            source.transferTo(sink)
        finally:
            source.close()
            sink.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: HadoopPath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}: the name is taken")

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def _qualified(self) -> JavaObject:
        return self._system.makeQualified(self._path)


class OwnedFolder(HadoopPath):
    """A folder created by this run. A run may delete only the folders it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(f"Cannot create a new folder at {path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
