"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wattline import schemas

SCHEMAS = {
    "report_files": schemas.REPORT_FILES,
    "price_feed": schemas.PRICE_FEED,
    "spot_prices": schemas.SPOT_PRICES,
    "market_regions": schemas.MARKET_REGIONS,
    "price_forecast": schemas.PRICE_FORECAST,
    "forecast_runs": schemas.FORECAST_RUNS,
}

# These datasets are deduplicated by permanently keeping the first row by path or ``seq``. Spark splits a backlog into
# micro-batches by file modification time, which would override that ordering.
KEEP_FIRST_DATASETS = ("report_files", "price_feed")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table in place: existing files, oldest first, followed by any that arrive later.

    ``files_per_batch`` is ignored for ``KEEP_FIRST_DATASETS``, whose backlog is always a single micro-batch.
    """
    reader = create_file_stream_reader(
        spark, None if name in KEEP_FIRST_DATASETS else files_per_batch
    )
    # The file source requires a directory unless the path is a glob. Braces make it a glob matching a file or directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts old files. By default Spark skips any a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
