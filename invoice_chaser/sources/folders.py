"""Hadoop FileSystem helpers for file operations that Spark does not expose."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def names(self, pattern: str) -> list[str]:
        """List the names of entries matching a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(self._child(pattern)) or []
        ]

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def remove(self, name: str) -> None:
        """Delete an entry recursively."""
        self._file_system.delete(self._child(name), True)

    def move(self, name: str, new_path: str) -> None:
        """Move an entry within the same file system. The destination must not exist."""
        target = self._hadoop_path(new_path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"can't move {name} to {new_path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(f"another writer has created {target.toString()}")
