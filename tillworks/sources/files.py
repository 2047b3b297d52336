"""Utilities for small metadata files on any file system Spark supports: local, HDFS or an object store."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str, filesystem: Any = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = (
            self._path.getFileSystem(spark._jsc.hadoopConfiguration())
            if filesystem is None
            else filesystem
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._system)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def has(self, pattern: str) -> bool:
        return len(self._system.globStatus((self / pattern)._path) or []) > 0

    def beside(self, folder: str) -> "Location":
        """Return the location with the same base name under the sibling directory ``folder``."""
        qualified_path = self._system.makeQualified(self._path)
        return Location(
            self.spark,
            f"{qualified_path.getParent().toString().rstrip('/')}/{folder}/{qualified_path.getName()}",
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. Idempotent: does nothing if the source is missing or the target exists."""
        if (
            self.exists()
            and not target.exists()
            and not self._system.rename(self._path, target._path)
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def stamp(self, mtime_ms: int) -> None:
        self._system.setTimes(self._path, mtime_ms, -1)

    def mark(self, name: str) -> None:
        """Create an empty subdirectory as a marker."""
        self._system.mkdirs((self / name)._path)

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_json(self, name: str, value: Any) -> None:
        """Atomically write a JSON file to this directory. An existing file is never overwritten."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            raise FileExistsError(
                f"{target.path} exists; is another job writing to the same place?"
            )


class UniqueFolder(Location):
    """A randomly named directory. It cannot hold unrelated data, so it is the only location that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


class CommitLog:
    """An append-only log of JSON files, versioned consecutively from 1. The latest version holds the current state."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._seen = 0

    def _length(self) -> int:
        """Find the latest version by exponential search; listing the directory would slow with every micro-batch."""
        step = 1
        while step:
            if (self._folder / self._name(self._seen + step)).exists():
                self._seen, step = self._seen + step, step * 2
            else:
                step //= 2
        return self._seen

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest(self) -> dict | None:
        version = self._length()
        return (self._folder / self._name(version)).read_json() if version else None

    def add(self, entry: dict) -> None:
        self._folder.add_json(self._name(self._length() + 1), entry)
