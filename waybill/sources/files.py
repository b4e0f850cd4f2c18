"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, name: str) -> None:
        """Rename this path within its parent directory. The new name must not already exist."""
        self.move_to(
            StoragePath(self._spark, f"{self._path.getParent().toString()}/{name}")
        )

    def move_to(self, destination: StoragePath) -> None:
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return sorted paths under this directory that match ``pattern``. ``last`` keeps only the last N."""
        matches = self._fs.globStatus((self / pattern)._path) or ()
        indexes = range(len(matches))[-last:] if last else range(len(matches))
        return [matches[index].getPath().toString() for index in indexes]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid4().hex}.unfinished")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self._path.getName())
