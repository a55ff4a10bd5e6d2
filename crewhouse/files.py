"""Directory listings and small control files on any storage Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import SparkSession

VISIBLE_FILE_GLOB = "[^_.]*"

_SEPARATOR = "\0"


class HadoopDirectory:
    """A directory accessed through the session's Hadoop FileSystem. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._entry()).toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._entry())

    def create(self) -> None:
        self._system.mkdirs(self._entry())

    def has_content(self) -> bool:
        """Return whether the directory has entries visible to Spark, which ignores names starting with `_` or `.`."""
        return bool(self._system.globStatus(self._entry(VISIBLE_FILE_GLOB)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._entry(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several calls per path.
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(_SEPARATOR)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_first_line(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return _get_java_class(self.spark, "java.util.Scanner")(
                stream, "UTF-8"
            ).nextLine()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> Callable[[], object]:
        """Create a small file by writing a hidden temp file and renaming it, so readers never see a partial write.

        Returns a callback that deletes the file.
        """
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
        return lambda: self._system.delete(target_path, False)

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._entry())

    @contextmanager
    def work_folder(self) -> Iterator[HadoopDirectory]:
        """Yield a unique subdirectory that is deleted on success and kept for recovery on failure."""
        work_dir = self / f"work-{uuid.uuid4().hex}"
        yield work_dir
        self._system.delete(work_dir._entry(), True)

    def _entry(self, name: str = ""):
        return _get_java_class(self.spark, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @cached_property
    def _system(self):
        return self._entry().getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
