"""Basic file operations on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a DataFrame input file, given its URI."""
    sc = spark.sparkContext
    java_uri = getattr(sc._jvm, "java.net.URI")(uri)
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(java_uri)
    return (
        path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    )


class Folder:
    """A directory accessed through the Hadoop FileSystem API, for which PySpark has no wrapper."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_of = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the given path exists, relative to this directory."""
        return self._files.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, name: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._path, f".pending-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")

    def new_temporary_child(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted when the application exits."""
        return self.new_removable_child(prefix)[0]

    def new_removable_child(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Like ``new_temporary_child``, but also return a callback that deletes it early."""
        child_path = self._path_of(self._path, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(child_path)
        self._files.deleteOnExit(child_path)

        def cleanup() -> None:
            self._files.cancelDeleteOnExit(child_path)
            self._files.delete(child_path, True)

        return child_path.toString(), cleanup

    @contextmanager
    def borrowed_child(self, prefix: str) -> Iterator[str]:
        """Yield a new, empty subdirectory that is deleted when the context exits."""
        child_path, cleanup = self.new_removable_child(prefix)
        try:
            yield child_path
        finally:
            cleanup()
