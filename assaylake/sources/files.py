"""Hadoop FileSystem wrappers for file operations that PySpark does not expose."""

import uuid

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on local disk, HDFS or an object store. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._to_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._to_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of entries under this directory that match `pattern`."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
