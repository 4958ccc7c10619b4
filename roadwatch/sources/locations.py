"""Path operations for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        ]

    def create_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def draft(self) -> HadoopPath:
        """Return a unique staging path in this directory, ignored by Spark's readers until it is renamed."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def move_to(self, target: HadoopPath) -> None:
        """Atomically rename this path to ``target``. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def put_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file to this directory, unless it already exists."""
        if (self / name).exists():
            return
        staging_file = self.draft()
        stream = self._system.create(staging_file._handle, False)
        try:
            stream.write(f"{json.dumps(content)}\n".encode())
        finally:
            stream.close()
        staging_file.move_to(self / name)

    def get_json(self, name: str) -> Any:
        """Read a JSON file written by ``put_json``."""
        stream = self._system.open((self / name)._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _handle(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
