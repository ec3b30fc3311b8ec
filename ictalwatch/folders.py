"""Directory operations using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri_path(self) -> str:
        """The URI-encoded path, without scheme and host."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory doesn't exist."""
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )

    def create(self) -> Folder:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._system.create(self._path).close()

    def move_to(self, target: Folder) -> None:
        """Rename the directory. The target must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"can't move {self} to {target}")
