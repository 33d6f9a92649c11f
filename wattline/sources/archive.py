"""Readers for the raw archive: daily folders of zipped or plain report files, stored on a file system or in a table."""

import calendar
import re
from collections.abc import Callable, Collection, Iterator
from datetime import date
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.paths import folder_date, is_report, top_level_folder
from wattline.runtime import ensure_min_partitions
from wattline.schemas import REPORT_FILES, create_small_df, create_empty_df
from wattline.sources.datasets import create_file_stream_reader
from wattline.sources.storage import Folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class Archive(Protocol):
    """A source of ``(path, modified_at, content)`` rows, with paths relative to the archive root."""

    def listing(self, start: date, end: date) -> DataFrame:
        """List the ``path`` of each file in folders in this date range, and possibly others. No content is read."""

    def reports(self, folders: Collection[str]) -> DataFrame:
        """Return the report files directly under the given folders."""


class TableArchive:
    """An archive stored as a table with one row per file."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def listing(self, start: date, end: date) -> DataFrame:
        return self._files.select("path")

    def reports(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._files.limit(0)
        # Parquet can prune row groups by path range, but not by folder name. "0" is the character after "/".
        in_path_range = F.col("path").between(
            min(f"{name}/" for name in folders), max(f"{name}0" for name in folders)
        )
        return ensure_min_partitions(
            _filter_reports_in_folders(self._files.filter(in_path_range), folders),
            "path",
        )


class FolderArchive:
    """An archive stored on a file system.

    Spark's file scans skip empty files and names that start with ``_`` or a dot, so these are added from a directory
    listing. Executors read them through PyArrow, which must therefore also support the file system.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def folders(self, start: date, end: date) -> list[str]:
        """Return the names of the folders in this date range."""
        folders_df = create_small_df(
            self._spark, [(name,) for name in self._root.subfolders()], "folder string"
        )
        return [
            name
            for (name,) in folders_df.filter(
                folder_date("folder").between(start, end)
            ).collect()
        ]

    def listing(self, start: date, end: date) -> DataFrame:
        return self.reports(self.folders(start, end)).select("path")

    def reports(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders).union(self.overlooked(folders))

    def overlooked(self, folders: Collection[str]) -> DataFrame:
        """Return the report files in these folders that batch scans and ``stream`` skip."""
        paths = [(path,) for name in folders for path in self._root.entries(name)]
        listed_df = create_small_df(self._spark, paths, "path string").filter(
            is_report("path")
        )
        skipped_df = listed_df.join(
            self._scan(folders).select("path"), "path", "left_anti"
        )
        file_rows = [
            (path, *metadata)
            for (path,) in skipped_df.collect()
            if (metadata := self._root.facts(path))
        ]
        if not file_rows:
            return create_empty_df(self._spark, REPORT_FILES)
        files_df = create_small_df(
            self._spark, file_rows, "path string, size long, modified_at timestamp"
        )
        content = _make_content_reader(self._root.uri)(
            F.when(F.col("size") > 0, F.col("path"))
        )
        return files_df.select("path", "modified_at", content.alias("content"))

    def stream(self, start: date, end: date) -> DataFrame:
        """Stream files as they arrive in the folders in this date range. Other folders are not listed."""
        reader = (
            create_file_stream_reader(self._spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return self._relative(
            reader.load(
                f"{self._root.pattern()}*_{{{','.join(_date_glob_patterns(start, end))}}}"
            )
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, REPORT_FILES)
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return _filter_reports_in_folders(
            self._relative(reader.load([self._root.pattern(name) for name in folders])),
            folders,
        )

    def _relative(self, files_df: DataFrame) -> DataFrame:
        return files_df.select(
            F.substr("path", F.lit(len(self._root.uri) + 2)).alias("path"),
            F.col("modificationTime").alias("modified_at"),
            "content",
        )


def _make_content_reader(root: str) -> Callable[[Column], Column]:
    """Build a UDF that reads the content of files by path relative to ``root``. A null path returns empty bytes."""
    uri = quote(re.sub(r"^s3[an]:", "s3:", root), safe="/:@")

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        def read_file(path: str) -> bytes:
            fs, root_path = FileSystem.from_uri(uri)
            with fs.open_input_file(f"{root_path}/{path}") as file:
                return file.read()

        return pa.array(
            [read_file(path) if path else b"" for path in paths.to_pylist()],
            pa.binary(),
        )

    return read_files


def _date_glob_patterns(start: date, end: date) -> Iterator[str]:
    """Yield YYYYMMDD glob patterns covering a date range: one per full year, full month and remaining day."""
    ordinal = start.toordinal()
    while ordinal <= end.toordinal():
        current = date.fromordinal(ordinal)
        month_end = current.replace(
            day=calendar.monthrange(current.year, current.month)[1]
        )
        spans = [
            (4, date(current.year, 1, 1), date(current.year, 12, 31)),
            (6, current.replace(day=1), month_end),
        ]
        prefix_len, span_end = next(
            ((n, last) for n, first, last in spans if first == current and last <= end),
            (8, current),
        )
        yield current.isoformat().replace("-", "")[:prefix_len].ljust(8, "?")
        ordinal = span_end.toordinal() + 1


def _filter_reports_in_folders(
    files_df: DataFrame, folders: Collection[str]
) -> DataFrame:
    return files_df.filter(
        top_level_folder("path").isin(list(folders)) & is_report("path")
    )
