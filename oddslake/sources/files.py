"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        base_path = self._hadoop_path(str(path))
        self._fs = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = (
            base_path if base_path.isAbsolute() else self._fs.makeQualified(base_path)
        ).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List entry names, excluding hidden and marker files. Return an empty list if the directory is missing."""
        if not self._fs.exists(dir_path := self._at(relative_path)) or not len(
            statuses := self._fs.listStatus(dir_path)
        ):
            return []
        # Fetch all paths as a single string, "{first,second}", to avoid Py4J round trips for each entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        names = f",{joined_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
        return [name for name in names if not name.startswith(("_", "."))]

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file, raising an error if it already exists."""
        target_path = self._at(relative_path)
        write_path = (
            self._hadoop_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
            if text
            else target_path
        )
        stream = self._fs.create(write_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if text and (
            self._fs.exists(target_path) or not self._fs.rename(write_path, target_path)
        ):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))


class TempFolder(Folder):
    """A temporary directory created by this process and deleted on application exit unless `keep` is called."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def keep(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._fs.cancelDeleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self.keep()
        self._fs.delete(self._at(""), True)
