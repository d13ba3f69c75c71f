"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem directory. Names are relative; an empty name is the directory itself."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        ]

    def files_named(self, pattern: str) -> list[str]:
        """Recursively list the full paths of files whose names match a glob pattern."""
        paths, glob_prefix = [], ""
        while self._files.globStatus(self._resolve(f"{glob_prefix}*")):
            matches = self._files.globStatus(self._resolve(glob_prefix + pattern))
            paths += [match.getPath().toString() for match in matches if match.isFile()]
            glob_prefix += "*/"
        return paths

    def first_bytes(self, path: str, max_bytes: int) -> bytes:
        """Read up to `max_bytes` from the start of a file, given its full path."""
        stream = self._files.open(self._hadoop_path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.first_bytes(f"{self.path}/{name}", 2**31 - 1).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file, failing if it already exists."""
        self._create(name, text.encode())

    def add_file(self, suffix: str, content: bytes) -> None:
        """Write a uniquely named file, hidden from Spark readers until it is complete."""
        name = f"part-{uuid.uuid4().hex}{suffix}"
        self._create(f".{name}", content)
        if not self._files.rename(self._resolve(f".{name}"), self._resolve(name)):
            raise OSError(f"cannot create {self.path}/{name}")

    def _create(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def discard_at_exit(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self.exists() or not self._files.mkdirs(self._resolve("")):
            raise FileExistsError(self.path)
        self._files.deleteOnExit(self._resolve(""))
