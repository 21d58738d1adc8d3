"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(sc: SparkContext) -> tuple:
    """Return Hadoop's `Path` class and configuration. Cached, as a class lookup costs a JVM call per name segment."""
    return sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration()


class SharedPath:
    """A file or folder on shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._spark = spark
        self._path = path_class(location)
        self._fs = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def full_name(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, location: str) -> None:
        """Move this file or folder to `location`, which must not already exist."""
        target = SharedPath(self._spark, location)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path.toString()} to {location}")

    def remove(self) -> None:
        """Delete this folder recursively.

        Jobs should use `scratch.delete_owned_folder`, which only deletes folders created by the current run.
        """
        self._fs.delete(self._path, True)
