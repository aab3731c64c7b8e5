"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession | SparkContext, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for consistent use across nodes."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"could not create {self}")


class TemporaryFolder(SharedPath):
    """A temporary directory under `parent`, deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/staycast-{uuid4().hex}")
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"could not create {self}")
        self._fs.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
