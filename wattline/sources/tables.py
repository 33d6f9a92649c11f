"""Keyed tables stored as plain Parquet, partitioned by ``market_month`` or ``market_date`` and readable by any tool.

Spark's writer can't update multiple partitions atomically. Instead, new rows are written to a staging directory, a
commit marker lists the files to add and remove, and the files are then renamed into place. A write that fails before
creating its marker changes nothing; one that fails afterwards is rolled forward the next time the table is accessed.
Concurrent writers are not supported.

A replaced file is deleted only if the current run wrote it. Files from earlier runs are retained in ``_replaced``,
which readers ignore.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from wattline.functions.market_time import market_day, month_label
from wattline.operators.joins import subtract_keys, prefilter_by_keys
from wattline.runtime import cached, build_count_pushdown_session
from wattline.schemas import (
    DATE,
    LONG,
    STRING,
    conform_to_schema,
    extend_schema,
    create_empty_df,
)
from wattline.sources.storage import Folder

MARKER = "_pending.json"
STAGING = "_staging"
REPLACED = "_replaced"
REGION_BUCKET = "region_bucket"

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique key, and the time column used to partition it by market month or day.

    With ``region_buckets``, each month or day is subpartitioned by a hash of the region.
    """

    schema: StructType
    keys: tuple[str, ...]
    time: str
    partition: Literal["market_month", "market_date"] = "market_month"
    region_buckets: int | None = None

    @property
    def is_dated(self) -> bool:
        """Whether the time column is a date rather than a timestamp."""
        return self.schema[self.time].dataType == DATE

    @property
    def order(self) -> list[str]:
        """The sort columns for each day's rows within a file."""
        return [*(key for key in self.keys if key != self.time), self.time]

    @property
    def folder_columns(self) -> list[str]:
        """The partition column names."""
        return (
            [self.partition, REGION_BUCKET] if self.region_buckets else [self.partition]
        )

    @property
    def parquet_options(self) -> dict[str, bool]:
        """Writer options that disable dictionary encoding for numeric columns, whose values rarely repeat."""
        numeric_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, NumericType)
        )
        return {f"parquet.enable.dictionary#{name}": False for name in numeric_columns}

    def day(self) -> Column:
        """Return an expression for a row's market day."""
        return F.col(self.time) if self.is_dated else market_day(self.time)

    def folder_values(self, day: Column) -> list[Column]:
        """Return expressions for a row's partition values (``folder_columns``) on the given market day."""
        period = (
            month_label(day) if self.partition == "market_month" else day.cast("string")
        )
        return (
            [period, F.pmod(F.xxhash64("region"), self.region_buckets)]
            if self.region_buckets
            else [period]
        )

    def partition_of(self, day: Column | None = None) -> Column:
        """Return a row's partition path after the first ``=``, for ``day`` or by default the row's own market day."""
        return F.concat_ws(
            f"/{REGION_BUCKET}=",
            *self.folder_values(self.day() if day is None else day),
        )

    def file_pattern(self, partition: str | None = None) -> str:
        """Return a glob for the data files of one partition, or of all partitions by default."""
        return f"{self.partition}={partition or '/'.join('*' * len(self.folder_columns))}/*.parquet"


class Table:
    """A partitioned Parquet table. It reads as empty until the first write creates it."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.root = Folder(spark, path)

    def files(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the data files in the given partitions (default: all), completing any pending commit first."""
        entries = self.root.names("*")
        if any(
            not entry.startswith((f"{self.layout.partition}=", "_", "."))
            for entry in entries
        ):
            raise ValueError(
                f"{self.root.uri} holds other files; migrate them into a new folder first"
            )
        if MARKER in entries:
            self._finish(**json.loads(self.root.read_text(MARKER)))
        patterns = (
            [self.layout.file_pattern()]
            if partitions is None
            else map(self.layout.file_pattern, partitions)
        )
        return [name for pattern in patterns for name in self.root.names(pattern)]

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.files()

    def count(self) -> int:
        """Return the row count, which the executors read from the Parquet footers."""
        if self.is_empty():
            return 0
        return (
            Table(build_count_pushdown_session(self.spark), self.root.uri, self.layout)
            .read()
            .count()
        )

    def until_changed[T](self, compute: Callable[["Table"], T]) -> Callable[[], T]:
        """Return a function that memoizes ``compute(self)`` until the table changes.

        Data files are immutable and their names are never reused, so the set of file names is a safe cache key.
        """
        cached_compute = lru_cache(maxsize=1)(lambda files: compute(self))
        return lambda: cached_compute(frozenset(self.files()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all), with the partition columns last."""
        return self._scan(
            "",
            {
                "" if partitions is None else _get_parent_dir(name)
                for name in self.files(partitions)
            },
        )

    def read_covering(self, start: date, end: date) -> DataFrame:
        """Read all rows of the partitions covering market days ``start`` to ``end``. Other partitions are pruned."""
        first_period, last_period = (
            self.layout.folder_values(F.lit(day))[0] for day in (start, end)
        )
        return self.read().filter(
            F.col(self.layout.partition).between(first_period, last_period)
        )

    def read_added_since(self, previous_files: Iterable[str]) -> DataFrame:
        """Read the rows appended since ``files()`` returned ``previous_files``."""
        return self._scan("", set(self.files()) - set(previous_files))

    def partitions_of(self, df: DataFrame, day: Column | None = None) -> set[str]:
        """Collect the distinct partitions of ``df``. The result size is bounded by its date range."""
        return {
            name
            for (name,) in df.select(self.layout.partition_of(day)).distinct().collect()
        }

    def stored_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match ``df`` on their shared key columns. Cache ``df`` first.

        Other partitions are pruned, other time ranges are skipped using Parquet statistics, and if ``df`` is small,
        other keys are filtered in the scan. A small batch therefore never shuffles a large table, and a large batch
        shuffles only its own time range.
        """
        if self.is_empty():
            return self.read()
        layout = self.layout
        time_col = F.col(self.layout.time)
        # Collect times as epoch offsets to avoid time zone conversion on the driver.
        to_epoch = F.unix_date if layout.is_dated else F.unix_micros
        from_epoch = F.date_from_unix_date if layout.is_dated else F.timestamp_micros
        stats_df = df.groupBy(layout.partition_of()).agg(
            to_epoch(F.min(time_col)), to_epoch(F.max(time_col)), F.count("*")
        )
        if not (partition_stats := stats_df.collect()):
            return self.read(partitions=())
        partitions, min_times, max_times, row_counts = zip(*partition_stats)
        stored_df = self.read(partitions).filter(
            time_col.between(
                from_epoch(F.lit(min(min_times))), from_epoch(F.lit(max(max_times)))
            )
        )
        return prefilter_by_keys(
            stored_df,
            df,
            [key for key in layout.keys if key in df.columns],
            sum(row_counts),
            layout.time,
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Cache or checkpoint ``df`` first."""
        if self.is_empty():
            return df
        return df.join(
            self.stored_near(df).hint("merge"), list(self.layout.keys), "left_anti"
        )

    @contextmanager
    def staged(self, df: DataFrame, part: Column | None = None) -> Iterator[str]:
        """Write ``df`` to a staging directory hidden from readers, and delete it on exit unless a commit is pending.

        ``part`` numbers groups of rows to be published separately; each is written to a ``part=<n>`` subdirectory.
        """
        layout = self.layout
        staging_dir = f"{STAGING}/{uuid.uuid4().hex}"
        part_columns = {} if part is None else {"part": part}
        try:
            (
                conform_to_schema(
                    df.withColumns(part_columns),
                    extend_schema(layout.schema, **dict.fromkeys(part_columns, LONG)),
                )
                .withColumn("_day", layout.day())
                .withColumns(
                    dict(
                        zip(
                            layout.folder_columns[1:],
                            layout.folder_values(F.col("_day"))[1:],
                        )
                    )
                )
                # Unlike a repartition, a rebalance lets Spark split a skewed day across tasks and coalesce small ones.
                .hint("rebalance", *part_columns, "_day", *layout.folder_columns[1:])
                .withColumn(layout.partition, layout.folder_values(F.col("_day"))[0])
                # Sort so that Parquet statistics allow data skipping by day, and by region within a day.
                .sortWithinPartitions(
                    *part_columns, *layout.folder_columns, "_day", *layout.order
                )
                .drop("_day")
                .write.partitionBy(*part_columns, *layout.folder_columns)
                .options(**layout.parquet_options)
                .parquet(f"{self.root.uri}/{staging_dir}")
            )
            yield staging_dir
        finally:
            if not self.root.exists(MARKER):
                self.root.discard(staging_dir)

    def read_staged(self, folder: str) -> DataFrame:
        """Read the unpublished rows in a staging directory."""
        return self._scan(folder, [folder])

    def publish(
        self, *staging_dirs: str, replacing: Collection[str] | None = ()
    ) -> None:
        """Publish staged files in a single commit, overwriting the partitions in ``replacing`` (all if None)."""
        replaced = self.files(replacing)
        added = {
            f"{staging_dir}/{name}": f"{_get_parent_dir(name)}/{uuid.uuid4().hex}.parquet"
            for staging_dir in staging_dirs
            for name in self._staged_files(staging_dir)
        }
        if not added and not replaced:
            return
        commit = {
            "added": added,
            "replaced": replaced,
            "aside": f"{REPLACED}/{uuid.uuid4().hex}",
        }
        self.root.create_text(MARKER, json.dumps(commit))
        self._finish(**commit)
        deletable_files = [
            name for name in replaced if self.root.pattern(name) in _written_in_this_run
        ]
        for name in deletable_files if deletable_files != replaced else [""]:
            self.root.discard(f"{commit['aside']}/{name}")
        _written_in_this_run.difference_update(map(self.root.pattern, deletable_files))
        _written_in_this_run.update(map(self.root.pattern, added.values()))

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        with self.staged(df) as staging_dir:
            self.publish(staging_dir)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        with self.staged(df) as staging_dir:
            self.publish(staging_dir, replacing=None)

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must have one row per key."""
        if self.is_empty():
            self.append(df)
            return
        with cached(df):
            self.append(self.absent(df))

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have one row per key, and delete existing rows whose key is in ``remove``.

        Only the affected partitions are rewritten. The rows to retain are identified from the key columns alone, and
        full rows are read only from partitions that retain some.
        """
        keys = list(self.layout.keys)
        with self.staged(df) as staging_dir:
            affected_partitions = {
                _get_parent_dir(name).partition("=")[2]
                for name in self._staged_files(staging_dir)
            }
            if remove is not None and not self.is_empty():
                affected_partitions |= self.partitions_of(remove)
            if not self.files(affected_partitions):
                self.publish(staging_dir)
                return
            replaced_keys_df = self.read_staged(staging_dir).select(keys)
            replaced_keys_df = (
                replaced_keys_df
                if remove is None
                else replaced_keys_df.union(remove.select(keys))
            )
            stored_keys_df = self.read(affected_partitions).select(self.layout.order)
            if self.layout.time in keys and not self.layout.is_dated:
                retained_keys_df = subtract_keys(
                    stored_keys_df, replaced_keys_df, self.layout.time
                )
            else:
                retained_keys_df = stored_keys_df.join(
                    replaced_keys_df.hint("merge"), keys, "left_anti"
                )
            with (
                cached(retained_keys_df),
                self.staged(
                    self.stored_near(retained_keys_df).join(
                        retained_keys_df.hint("merge"), keys, "left_semi"
                    )
                ) as retained_dir,
            ):
                self.publish(staging_dir, retained_dir, replacing=affected_partitions)

    def _finish(self, added: dict[str, str], replaced: list[str], aside: str) -> None:
        """Apply the commit recorded in the marker. File names are unique, so every step is idempotent."""
        for name in replaced:
            self.root.move(name, f"{aside}/{name}")
        for staged_name, name in added.items():
            self.root.move(staged_name, name)
        self.root.move(MARKER, f"{aside}/{MARKER}")

    def _staged_files(self, folder: str) -> list[str]:
        return [
            name.removeprefix(f"{folder}/")
            for name in self.root.names(f"{folder}/{self.layout.file_pattern()}")
        ]

    def _scan(self, base_dir: str, relative_paths: Collection[str]) -> DataFrame:
        schema = extend_schema(
            self.layout.schema, **dict.fromkeys(self.layout.folder_columns, STRING)
        )
        if not relative_paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root.uri}/{base_dir}"
        )
        return reader.parquet(*map(self.root.pattern, sorted(relative_paths))).select(
            schema.names
        )


def _get_parent_dir(file_path: str) -> str:
    return file_path.rpartition("/")[0]
