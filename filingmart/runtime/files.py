"""Helpers for small control files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, supporting local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._system.exists(self._location):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._system.exists(self._to_path(self._location, name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._location)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._to_path(self._location, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._to_path(self._location, temp_name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Rename an entry to the path ``target``, which must not exist."""
        destination = self._to_path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._to_path(self._location, name), destination):
            raise OSError(f"could not rename {self.path}/{name} to {target}")


class ManagedFolder(HadoopFolder):
    """A new, uniquely named folder under ``parent``. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A :class:`ManagedFolder` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "staged")
        self._system.deleteOnExit(self._location)
