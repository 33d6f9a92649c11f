"""Shared dates, input readers and scratch warehouse setup for the predefined queries."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.ingest import BackfillConfig
from wattline.runtime import run_concurrently, new_scratch_path
from wattline.sources.archive import TableArchive
from wattline.sources.datasets import read_dataset
from wattline.sources.warehouse import Warehouse

BACKFILL_DATE_RANGE = (date(2026, 5, 1), date(2026, 5, 31))
RUN_TS = datetime(2026, 5, 30, 6, tzinfo=UTC)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored price history."""
    return read_dataset(spark, data_dir, "spot_prices")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the live feed."""
    return read_dataset(spark, data_dir, "price_feed")


def backfill(spark: SparkSession, data_dir: str) -> BackfillConfig:
    """Build the config for backfilling ``BACKFILL_DATE_RANGE`` from the raw report archive."""
    archive = TableArchive(read_dataset(spark, data_dir, "report_files"))
    return BackfillConfig(archive, *BACKFILL_DATE_RANGE, region_count(spark, data_dir))


def region_count(spark: SparkSession, data_dir: str) -> int:
    """Return the number of regions expected in a fully loaded day."""
    return read_dataset(spark, data_dir, "market_regions").count()


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the named input tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if seed_tables:
        copy_tasks = (
            partial(warehouse[name].append, read_dataset(spark, data_dir, name))
            for name in seed_tables
        )
        run_concurrently(spark, *copy_tasks)
    return warehouse
