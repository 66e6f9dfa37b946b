"""Folder utilities for any Hadoop-compatible file system accessible to the cluster."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path with file system operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of the files under the path."""
        return self._files.getContentSummary(self._location).getLength()

    def file_count(self) -> int:
        """Count the files under the path recursively."""
        return self._files.getContentSummary(self._location).getFileCount()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def temporary_child(self) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        return TemporaryFolder(self)

    def read_json(self, name: str) -> dict[str, Any]:
        """Read and parse a small JSON file in the folder."""
        stream = self._files.open(self._path_class(self._location, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON file with the same guarantees as ``write_bytes``."""
        self.write_bytes(name, json.dumps(content, indent=2).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._location, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._path_class(self._location, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} already exists")

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus(self._path_class(self._location, pattern)) or []


class TemporaryFolder(Folder):
    """A temporary folder created by this run. No other folder type supports deletion."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/shelfcast-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
