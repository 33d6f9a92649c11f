"""Directory listings, small-file I/O and temporary Parquet storage via the Hadoop FileSystem Spark uses for a path."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattline.runtime import get_checkpoint_dir


class FileMetadata(NamedTuple):
    """A file's size in bytes and last modification time."""

    size: int
    modified_at: datetime


class Folder:
    """A directory on local disk, HDFS or an object store. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(jvm, "scala.Predef").genericWrapArray
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def pattern(self, name: str = "") -> str:
        """Return the full path of ``name`` with glob characters escaped, so Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.uri}/{name}")

    def names(self, pattern: str) -> list[str]:
        """List the entries matching a glob pattern, in sorted order."""
        return self._relative(
            self._files.globStatus(self._hadoop_path(self.pattern() + pattern))
        )

    def entries(self, name: str) -> list[str]:
        """List the contents of a subdirectory, non-recursively."""
        return self._relative(self._files.listStatus(self._path(name)))

    def subfolders(self) -> list[str]:
        """List the immediate subdirectories."""
        statuses = self._files.listStatus(self._path(""))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._path(name))

    def facts(self, name: str) -> FileMetadata | None:
        """Return a file's metadata, or None for a directory."""
        status = self._files.getFileStatus(self._path(name))
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        return FileMetadata(status.getLen(), modified_at) if status.isFile() else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path(""))

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.uri}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. This is a no-op if it has already been moved."""
        source_path = self._path(name)
        target_path = self._path(new_name)
        if self._files.exists(source_path):
            self._files.mkdirs(target_path.getParent())
            if not self._files.rename(source_path, target_path) and self._files.exists(
                source_path
            ):
                raise OSError(f"Cannot move {self.uri}/{name} to {new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete a file or directory. Use only for paths created by the current run."""
        self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _relative(self, statuses) -> list[str]:
        # Concatenate the paths in the JVM so a listing takes three Py4J calls in total rather than three per entry.
        paths = (
            self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0")
            if statuses
            else []
        )
        return [path.removeprefix(f"{self.uri}/") for path in paths]


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary Parquet directory that is deleted when the context exits.

    Unlike a checkpoint, which is serialized row by row, Parquet is compressed and supports column pruning on read.
    """
    spark = rows.sparkSession
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    spool_name = f"spool-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(f"{checkpoint_dir.uri}/{spool_name}")
        yield spark.read.schema(rows.schema).parquet(checkpoint_dir.pattern(spool_name))
    finally:
        checkpoint_dir.discard(spool_name)
