"""Migrate a legacy price table into a warehouse, with the current schema, validated keys and monthly partitions."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.feed import find_duplicate_keys
from wattline.schemas import PRICE_ROW, TIMESTAMP
from wattline.sources.warehouse import Warehouse

OPTIONAL_COLUMNS = {"available_gen"}


class MigrationError(ValueError):
    """Raised when the legacy table violates the price table's schema or key constraints."""


def read_old_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with schema merging. Columns missing from a file are read as null."""
    return spark.read.option("mergeSchema", True).parquet(path)


def migrate(legacy_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the price table with ``legacy_df``, and create the analytics and forecast tables if they don't exist.

    Raises ``MigrationError`` before writing if a required column is missing or a key is null or duplicated.
    """
    if missing_cols := set(PRICE_ROW.names) - OPTIONAL_COLUMNS - set(legacy_df.columns):
        raise MigrationError(f"The table has no {', '.join(sorted(missing_cols))}")
    if legacy_df.schema["ts"].dataType != TIMESTAMP:
        raise MigrationError(
            f"ts must be an instant, not {legacy_df.schema['ts'].dataType.simpleString()}"
        )
    if not legacy_df.filter("ts IS NULL OR region IS NULL").isEmpty():
        raise MigrationError("A row lacks its ts or region")
    if duplicate := find_duplicate_keys(legacy_df).first():
        raise MigrationError(
            f"Region {duplicate.region!r} has {duplicate.row_count} rows at {duplicate.ts}"
        )
    warehouse["spot_prices"].overwrite(legacy_df)
    warehouse["price_analytics"].root.create()
    warehouse["price_forecast"].root.create()
