"""File operations that Spark's readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._at()).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._at())

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._at())

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self._files.exists(self._at(subfolder)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._at())

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._files.getFileStatus(self._at()).isDirectory()

    def size(self, subfolder: str) -> int:
        """Return the total size in bytes of the files under a subfolder."""
        return self._files.getContentSummary(self._at(subfolder)).getLength()

    def fingerprint(self) -> str:
        """Return a change-detection fingerprint of the path's file count, total size and modification time."""
        if not self.exists():
            return "absent"
        summary = self._files.getContentSummary(self._at())
        modified_at = self._files.getFileStatus(self._at()).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._at(name)) or not self._files.rename(
            temp_path, self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, subfolder: str) -> None:
        """Recursively delete a subfolder that the caller created earlier in this run."""
        self._files.delete(self._at(subfolder), True)

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
