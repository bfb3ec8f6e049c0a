"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which may not exist yet. ``path`` is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(raw_path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def exists(self) -> bool:
        return self.has("")

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders, non-recursively."""
        statuses = self._fs.listStatus(self._entry("")) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def create(self) -> None:
        self._fs.mkdirs(self._entry(""))

    def last_number(self, file_name_fn: Callable[[int], str], start: int = 0) -> int:
        """Return the highest file number in the contiguous sequence following ``start``.

        Uses exponential search to avoid listing the folder.
        """
        number, step = start, 1
        while step:
            if self.has(file_name_fn(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def claim(self, name: str) -> bool:
        """Atomically create an empty file. Return True only for the caller that created it."""
        file_path = self._entry(name)
        if self.path.startswith("file:"):
            # Hadoop's local file system checks for existence and then creates, which is not atomic.
            self.create()
            return getattr(self.spark._jvm, "java.io.File")(
                file_path.toUri()
            ).createNewFile()
        try:
            self._fs.create(file_path, False).close()
        except Py4JJavaError:
            if not self.has(name):
                raise
            return False
        return True

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. Never overwrites an existing file."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(
                f"{self.path}/{name} exists already; is another job writing?"
            )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder owned by this run. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._entry(""), True)
        self._fs.cancelDeleteOnExit(self._entry(""))

    def discard_at_exit(self) -> None:
        self.create()
        self._fs.deleteOnExit(self._entry(""))
