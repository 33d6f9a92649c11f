"""Queries that list, parse, validate and ingest the raw report archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs import exports
from wattline.jobs.ingest import dry_run, ingest
from wattline.operators import reports
from wattline.plans import inputs
from wattline.plans.sql_parts import LOCAL_PRICES_CTE
from wattline.runtime import new_scratch_path, ensure_min_partitions
from wattline.schemas import PRICE_ROW
from wattline.sources.datasets import read_dataset
from wattline.sources.reports import decode_records, decode_sections

_INVENTORY_CTE = r"""
paths AS (
    SELECT path, if(len(parts) = 2, parts[1], NULL) AS folder, parts[-1] AS file_name,
           try_strptime(regexp_extract(folder, '_([0-9]{8})$', 1), '%Y%m%d')::DATE AS folder_date,
           octet_length(content) AS size_bytes
    FROM (SELECT *, string_split(path, '/') AS parts FROM report_files)
), inventory AS (
    SELECT path, folder, file_name, folder_date,
           CASE WHEN folder IS NULL THEN 'wrong_depth'
                WHEN lower(right(file_name, 4)) NOT IN ('.zip', '.csv') THEN 'other_type'
                WHEN folder_date IS NULL THEN 'undated'
                WHEN folder_date NOT BETWEEN '2026-05-01' AND '2026-05-31' THEN 'out_of_range'
                ELSE 'in_range' END AS status,
           size_bytes
    FROM paths
)"""


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive file with a status showing whether it is eligible for the backfill and, if not, why."""
    classified = reports.classify_paths(
        read_dataset(spark, data_dir, "report_files"), *inputs.BACKFILL_DATE_RANGE
    )
    size_bytes = F.length("content").cast("long").alias("size_bytes")
    return classified.select(
        "path", "folder", "file_name", "folder_date", "status", size_bytes
    )


ARCHIVE_INVENTORY_SQL = f"WITH {_INVENTORY_CTE} SELECT * FROM inventory"


def pending_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily folders that the backfill still has to read because their day isn't fully loaded."""
    files = read_dataset(spark, data_dir, "report_files")
    prices = inputs.prices(spark, data_dir)
    return reports.find_pending_folders(
        files, prices, inputs.region_count(spark, data_dir), *inputs.BACKFILL_DATE_RANGE
    )


PENDING_FOLDERS_SQL = f"""
WITH {_INVENTORY_CTE}, {LOCAL_PRICES_CTE}, days AS (
    SELECT market_day, sum(n)::BIGINT AS stored_rows,
           count(*) = (SELECT count(*) FROM market_regions) AND min(n) >= 288 AS loaded
    FROM (SELECT market_day, region, count(*) AS n FROM local_prices GROUP BY ALL) GROUP BY market_day
)
SELECT folder, folder_date, count(*) AS files, coalesce(any_value(stored_rows), 0) AS stored_rows
FROM inventory LEFT JOIN days ON market_day = folder_date
WHERE status = 'in_range' AND NOT coalesce(loaded, false)
GROUP BY folder, folder_date
"""


def decode_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unzip every report and parse it into numbered CSV records, preserving each record's field count."""
    return decode_records(_files(spark, data_dir))


def extract_region_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every report's regional price records as unvalidated strings, resolving columns by header name."""
    return reports.extract_table(decode_sections(_files(spark, data_dir)))


def split_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logical table in the reports to its own folder and profile the columns."""
    return exports.split_tables(
        _files(spark, data_dir), new_scratch_path(spark, "report-tables")
    )


def report_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show schema drift in the archive by listing each logical table's distinct headers and where they are used."""
    return reports.summarise_header_layouts(decode_sections(_files(spark, data_dir)))


def report_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report would be accepted, be rejected entirely or abort the load; quarantine invalid files."""
    validation_results = exports.validate_report_files(
        _files(spark, data_dir), new_scratch_path(spark, "file-quarantine")
    )
    return validation_results.select("path", "status", "kept_rows")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill and count files read and rejected and rows parsed and inserted, per folder and in total."""
    return dry_run(inputs.backfill(spark, data_dir), inputs.prices(spark, data_dir))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the price table from the archive and return the table."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, "spot_prices")
    prices_table = warehouse["spot_prices"]
    rejected_table = warehouse["rejected_files"]
    ingest(inputs.backfill(spark, data_dir), prices_table, rejected_table)
    return prices_table.read().select(PRICE_ROW.names)


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals that appear in a valid report but would still be missing after the backfill, with the reason."""
    prices = inputs.prices(spark, data_dir)
    sections = decode_sections(_files(spark, data_dir))
    pending = inputs.backfill(spark, data_dir).pending(prices)
    return reports.find_unloaded_intervals(
        sections, prices, pending, *inputs.BACKFILL_DATE_RANGE
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_dataset(spark, data_dir, "report_files"), "path")
