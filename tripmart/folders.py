"""Folder listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for audit timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def unique_timestamped_name(timestamp: datetime | None = None) -> str:
    """Generate a folder name that sorts chronologically and is unique across runs."""
    return f"{timestamp or utc_now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


class Folder:
    """A fully qualified path; ``folder / name`` is a child path and ``str(folder)`` is the URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def partition_values(self, column: str) -> set[int]:
        """Return the integer partition values of the ``column=value`` subfolders."""
        prefix = f"{column}="
        return {
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write UTF-8 text using :meth:`write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._path, f".{name}.{uuid.uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self}/{name}")

    def new_subfolder(self, timestamp: datetime | None = None) -> RunOwnedFolder:
        """Create an empty, timestamped subfolder."""
        return RunOwnedFolder(self, timestamp)


class RunOwnedFolder(Folder):
    """A uniquely named folder created by this run. Only these folders can be deleted."""

    def __init__(self, parent: Folder, timestamp: datetime | None = None):
        self.name = unique_timestamped_name(timestamp)
        super().__init__(parent._spark, f"{parent}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._path, True)
