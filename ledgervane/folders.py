"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(self._new_path(path)).toString()

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        if not self.has():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(""))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._child(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not publish {self.path}/{name}.")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder, yield its path and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
