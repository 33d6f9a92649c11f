"""Plain Parquet exports for downstream tools. Output folders must not already exist."""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import batched
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.reports import (
    profile_columns,
    compute_file_statuses,
    header_position,
    extract_price_records,
)
from wattline.operators.series import to_model_input, to_price_series
from wattline.runtime import reliable_checkpoint, run_concurrently
from wattline.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from wattline.sources.reports import decode_sections

SERIES_BUCKETS = 16
SOURCE_COLUMNS = ("source_path", "source_record")

_SERIES_SCHEMA = build_schema(
    region=STRING, ds=TIMESTAMP_NTZ, y=DOUBLE, row_no=LONG, region_bucket=LONG
)
_MAX_CONCURRENT_WRITES = 4
_MAX_PLAIN_NAME_LENGTH = 100


def export_series(prices: DataFrame, path: str, buckets: int = SERIES_BUCKETS) -> None:
    """Write each region's training series in a layout optimized for single-region reads.

    Partitioning by region would create millions of small files, so regions are hashed into ``buckets`` partitions.
    Each file holds one range of regions and timestamps, which lets Parquet statistics skip the bucket's other files.
    A very long series spans several ranges and is therefore split across tasks.
    """
    (
        to_model_input(to_price_series(prices))
        .withColumn("region_bucket", _bucket(F.col("region"), buckets))
        .repartitionByRange("region_bucket", "region", "ds")
        .sortWithinPartitions("region_bucket", "region", "ds")
        .write.partitionBy("region_bucket")
        .parquet(path)
    )


def read_series(
    spark: SparkSession,
    path: str,
    region: str | None = None,
    buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Read one region's exported series sorted by time, or all rows unsorted if ``region`` is None."""
    series_df = spark.read.schema(_SERIES_SCHEMA).parquet(path)
    if region is not None:
        region_filter = (F.col("region_bucket") == _bucket(F.lit(region), buckets)) & (
            F.col("region") == region
        )
        series_df = series_df.filter(region_filter).orderBy("ds")
    return series_df.drop("region_bucket")


def validate_report_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate reports without loading them, write failures to ``quarantine_path``, and return all file statuses."""
    statuses = reliable_checkpoint(
        compute_file_statuses(extract_price_records(decode_sections(files)))
    )
    statuses.filter("status != 'ok'").select("path", "status", "error").hint(
        "rebalance"
    ).write.parquet(quarantine_path)
    return statuses


def split_tables(files: DataFrame, path: str) -> DataFrame:
    """Write each logical table in the reports to its ``table_folder`` under ``path`` and return the column profile.

    Each table's schema is ``SOURCE_COLUMNS`` followed by a string column for every name in any of its headers.
    """
    spark = files.sparkSession
    sections = reliable_checkpoint(decode_sections(files).filter("size(records) > 0"))
    profile = reliable_checkpoint(profile_columns(sections))
    schemas = profile.groupBy("table_name").agg(
        F.sort_array(F.collect_list("column_name"))
    )
    for batch in batched(schemas.toLocalIterator(), _MAX_CONCURRENT_WRITES):
        run_concurrently(
            spark,
            *(
                partial(_write_table, sections, table, columns, path)
                for table, columns in batch
            ),
        )
    return profile


def table_folder(table: str) -> str:
    """Return a table's folder name. Names come from input files, so all but short upper-case ones are sanitized."""
    if (
        table.isascii()
        and table.replace("_", "").isalnum()
        and table.isupper()
        and len(table) <= _MAX_PLAIN_NAME_LENGTH
    ):
        return f"table={table}"
    return f"table={quote(table[:16], safe='')}-{hashlib.sha256(table.encode()).hexdigest()[:16]}"


def sanitize_column_names(columns: Iterable[str]) -> list[str]:
    """Append underscores to make column names non-empty and case-insensitively unique, so Spark can write them."""
    seen, sanitized = set(SOURCE_COLUMNS), []
    for name in columns:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        sanitized.append(name)
    return sanitized


def _write_table(
    sections: DataFrame, table: str, columns: list[str], path: str
) -> None:
    positions = F.transform(F.lit(columns), header_position).alias("positions")
    (
        sections.filter(F.col("table_name") == table)
        .select("path", positions, "records")
        .select("path", "positions", F.inline("records"))
        .selectExpr(
            "path",
            "record_no",
            *(f"get(fields, positions[{index}])" for index in range(len(columns))),
        )
        .toDF(*SOURCE_COLUMNS, *sanitize_column_names(columns))
        .write.parquet(f"{path}/{table_folder(table)}")
    )


def _bucket(region: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(region), buckets)
