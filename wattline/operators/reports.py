"""Select report files from the archive, extract price rows from their decoded sections and reject invalid files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.paths import file_name, folder_date, is_report, top_level_folder
from wattline.operators.feed import (
    RAW_FIELDS,
    validate_rows,
    first_per_key,
    filter_new_keys,
    get_invalid_value,
)
from wattline.operators.joins import LookupTable
from wattline.operators.ordering import add_running_total
from wattline.operators.quality import compute_day_coverage
from wattline.runtime import reliable_checkpoint
from wattline.schemas import PRICE_KEY, PRICE_ROW
from wattline.sources.reports import FIRST_DATA_COLUMN_INDEX
from wattline.sources.storage import spooled

PRICE_TABLE = "REGIONSOLUTION"
PRICE_FIELDS = ("intervention", *RAW_FIELDS.values())
# The only columns that ``extract_price_records`` needs from ``decode_sections``.
PRICE_COLUMNS = {PRICE_TABLE: frozenset(map(str.upper, PRICE_FIELDS))}

# In order of precedence. The first two reject only the affected file; a blocking file aborts the load.
FAULT_TYPES = ("unreadable", "malformed", "blocking")

# Records reference their file by 96 bits of path hash, which unlike the path have a small fixed width.
_FILE_HASHES = {"path_xxhash": F.xxhash64, "path_murmur": F.hash}
_FILE_KEY_COLUMNS = tuple(_FILE_HASHES)


def classify_paths(files: DataFrame, start: date, end: date) -> DataFrame:
    """Add ``folder``, ``file_name``, ``folder_date`` and the ``status`` of each file for a backfill of this range."""
    with_path_parts = files.withColumns(
        {"folder": top_level_folder("path"), "file_name": file_name("path")}
    )
    return with_path_parts.withColumn("folder_date", folder_date("folder")).withColumn(
        "status",
        F.when(F.isnull("folder"), "wrong_depth")
        .when(~is_report("path"), "other_type")
        .when(F.isnull("folder_date"), "undated")
        .when(F.col("folder_date").between(start, end), "in_range")
        .otherwise("out_of_range"),
    )


def filter_reports_in_range(files: DataFrame, start: date, end: date) -> DataFrame:
    """Return the report files located directly in a folder dated from ``start`` to ``end`` inclusive."""
    return classify_paths(files, start, end).filter("status = 'in_range'")


def find_pending_folders(
    files: DataFrame, prices: DataFrame, region_count: int, start: date, end: date
) -> DataFrame:
    """Return the in-range folders whose day isn't fully loaded, with their file count and stored row count."""
    folders = (
        filter_reports_in_range(files, start, end)
        .groupBy("folder", "folder_date")
        .agg(F.count("*").alias("files"))
    )
    coverage = compute_day_coverage(
        prices, region_count, between=(start, end)
    ).withColumnRenamed("market_day", "folder_date")
    return (
        folders.join(coverage, "folder_date", "left")
        .filter("is_loaded IS NOT TRUE")
        .selectExpr(
            "folder", "folder_date", "files", "coalesce(total_rows, 0) AS stored_rows"
        )
    )


def extract_table(
    sections: DataFrame, table: str = PRICE_TABLE, fields: Sequence[str] = PRICE_FIELDS
) -> DataFrame:
    """Extract one logical table's data records, looking up each of ``fields`` by its upper-case name in the header.

    A field is null if the header lacks it or the record is too short. Duplicate names resolve to the last occurrence.
    """
    return _extract_fields(
        sections.filter(F.col("table_name") == table), fields, F.inline
    ).drop("error")


def summarise_header_layouts(sections: DataFrame) -> DataFrame:
    """List the distinct headers of each logical table, with the number of files and records that use each."""
    layout = F.array_join(
        F.slice("header", FIRST_DATA_COLUMN_INDEX + 1, F.size("header")), ","
    ).alias("layout")
    return (
        sections.filter("table_name IS NOT NULL")
        .groupBy("table_name", layout, "path")
        .agg(F.sum(F.size("records")).alias("data_records"))
        .groupBy("table_name", "layout")
        .agg(
            F.count("*").alias("files"),
            F.sum("data_records").alias("data_records"),
            F.min("path").alias("first_path"),
        )
    )


def profile_columns(sections: DataFrame) -> DataFrame:
    """Return the record count, non-empty count and min/max string value for each column of each logical table."""
    columns = (
        sections.filter("size(records) > 0")
        .select(
            "table_name",
            "header",
            "records",
            F.posexplode("header").alias("position", "column_name"),
        )
        .filter(
            (F.col("position") >= FIRST_DATA_COLUMN_INDEX)
            & (F.col("position") == header_position(F.col("column_name")))
        )
    )
    # Pre-aggregate each section with array functions, so the groupBy sees one row per column rather than per field.
    non_empty_values = F.expr(
        "filter(transform(records, record -> get(record.fields, position)), text -> text != '')"
    )
    return (
        columns.select(
            "table_name",
            "column_name",
            F.size("records").alias("records"),
            non_empty_values.alias("texts"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.size("texts")).alias("filled"),
            F.min(F.array_min("texts")).alias("min_value"),
            F.max(F.array_max("texts")).alias("max_value"),
        )
    )


def header_position(name: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in ``header``, or null if it is absent."""
    position_from_end = F.array_position(F.reverse("header"), name)
    return F.when(position_from_end > 0, F.size("header") - position_from_end).cast(
        "int"
    )


def extract_price_records(sections: DataFrame) -> DataFrame:
    """Extract typed, non-intervention price records, with ``fault`` and ``error`` set on invalid ones.

    Every file also has one file-level row with a null ``record_no``, which carries the fault of an unreadable zip.
    """
    price_sections = sections.filter(
        F.isnull("table_name") | (F.col("table_name") == PRICE_TABLE)
    )
    # Drop intervention runs before validation, so that their errors can't invalidate the file.
    raw_records = _extract_fields(price_sections, PRICE_FIELDS, F.inline_outer).filter(
        "intervention IS NULL OR intervention = '0'"
    )
    missing_field_cases = " ".join(
        f"WHEN {field} IS NULL THEN 'no {field.upper()}'" for field in PRICE_FIELDS
    )
    validated = validate_rows(raw_records).withColumns(
        {
            "absent": F.expr(f"CASE {missing_field_cases} END"),
            "bad_value": get_invalid_value(),
        }
    )
    return validated.selectExpr(
        "path",
        "record_no",
        *PRICE_ROW.names,
        """CASE WHEN record_no IS NULL THEN if(error IS NULL, NULL, 'unreadable')
                WHEN absent IS NOT NULL OR violation = 'ts' THEN 'malformed'
                WHEN violation IS NOT NULL THEN 'blocking'
           END AS fault""",
        """coalesce(
               error, concat('record ', record_no, ': ', coalesce(absent, concat('bad ', violation, ': ', bad_value)))
           ) AS error""",
    )


def compute_file_statuses(
    records: DataFrame, file_key: Sequence[str] = ("path",)
) -> DataFrame:
    """Return each file's ``status`` (highest-precedence fault or ``ok``), first such ``error`` and ``kept_rows``."""
    severity = F.array_position(F.lit(list(FAULT_TYPES)), F.col("fault"))
    fault_details = F.when(
        F.isnotnull("fault"),
        F.struct(severity.alias("severity"), "record_no", "fault", "error"),
    )
    return (
        # Hash-aggregate valid records into one row per file first, so only the remainder is sorted to rank faults.
        records.groupBy(
            *file_key, F.col("path").alias("name"), fault_details.alias("problem")
        )
        .agg(F.count("record_no").alias("kept_rows"))
        .groupBy(*file_key)
        .agg(
            F.max("name").alias("name"),
            F.min("problem").alias("worst"),
            F.sum("kept_rows").alias("kept_rows"),
        )
        .selectExpr(
            "name AS path",
            "coalesce(worst.fault, 'ok') AS status",
            "if(worst.fault IN ('unreadable', 'malformed'), 0, kept_rows) AS kept_rows",
            "worst.error AS error",
        )
    )


class BlockedLoadError(ValueError):
    """Raised when a well-formed report contains a value that violates the price table's constraints."""


@dataclass(frozen=True)
class ParsedReports:
    """The file statuses and candidate rows of a set of reports, read once and ready to load."""

    verdicts: DataFrame
    candidates: DataFrame

    def folder_counts(self, inserted: DataFrame) -> DataFrame:
        """Count ``files``, ``rejected_files``, ``parsed`` records and ``inserted`` rows per folder."""
        files = self.verdicts.select(
            top_level_folder("path").alias("folder"), "status", "kept_rows"
        )
        return (
            files.unionByName(
                inserted.select(top_level_folder("path").alias("folder")),
                allowMissingColumns=True,
            )
            .groupBy("folder")
            .agg(
                F.count("status").alias("files"),
                F.count_if(F.col("status") != "ok").alias("rejected_files"),
                F.sum("kept_rows").alias("parsed"),
                F.count_if(F.isnull("status")).alias("inserted"),
            )
        )


def parse_reports(sections: DataFrame) -> ParsedReports:
    """Validate every file and deduplicate the records of valid files to one candidate row per ``(ts, region)``.

    An unreadable or malformed file is rejected entirely, including its valid records. Deduplication keeps the first
    record by folder name, file name and position in the file. Raises ``BlockedLoadError`` if an otherwise valid file
    contains a value that violates the price table's constraints.
    """
    with _validate_reports(sections) as (records, file_statuses):
        if (
            blocking_file := file_statuses.filter("status = 'blocking'")
            .orderBy("path")
            .first()
        ):
            raise BlockedLoadError(f"{blocking_file.path}, {blocking_file.error}")
        files = _number_files(
            file_statuses.filter("status = 'ok'").select("path"),
            F.substring_index("path", "/", 1),
        )
        deduplicated = first_per_key(
            _add_record_order(records, files).select(
                *PRICE_ROW.names, *_FILE_KEY_COLUMNS, "place"
            ),
            "place",
        )
        return ParsedReports(
            file_statuses,
            reliable_checkpoint(
                files.attach_to(deduplicated).select(*PRICE_ROW.names, "path")
            ),
        )


def find_unloaded_intervals(
    sections: DataFrame,
    prices: DataFrame,
    pending_folders: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Find intervals in valid reports that are neither stored nor present in a valid report in ``pending_folders``.

    Each row has the values and ``path`` of the interval's first record by path, the ``reason`` a backfill from
    ``start`` to ``end`` skips that file, and the number of ``files`` that contain the interval.
    """
    with _validate_reports(sections) as (records, file_statuses):
        classified_files = classify_paths(
            file_statuses.filter("status = 'ok'").select("path"), start, end
        ).select(
            "path",
            F.expr("if(status = 'in_range', 'day_skipped', status) AS reason"),
            F.col("folder")
            .isin(list(pending_folders))
            .eqNullSafe(True)
            .alias("is_pending"),
        )
        files = _number_files(classified_files, F.regexp_extract("path", "^[^/]*/?", 0))
        unloaded = filter_new_keys(
            reliable_checkpoint(
                _find_skipped_intervals(_add_record_order(records, files))
            ),
            prices,
        )
        source_files = LookupTable(
            files.rows.select("file_no", "path", "reason"), ["file_no"]
        )
        return source_files.attach_to(unloaded).select(
            *PRICE_ROW.names, "path", "reason", "files"
        )


def _file_key_exprs() -> dict[str, Column]:
    return {name: hash_fn("path") for name, hash_fn in _FILE_HASHES.items()}


@contextmanager
def _validate_reports(sections: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the price records, keyed by file and with ``path`` set only on file-level rows, and the file statuses.

    The records are only available inside the ``with`` block.
    """
    keyed_records = extract_price_records(sections).withColumns(_file_key_exprs())
    with spooled(
        keyed_records.withColumn("path", F.when(F.isnull("record_no"), F.col("path")))
    ) as records:
        yield records, reliable_checkpoint(
            compute_file_statuses(records, _FILE_KEY_COLUMNS)
        )


def _number_files(files: DataFrame, bucket: Column) -> LookupTable:
    """Build a lookup table on the file key, with a sequential ``file_no`` ordered by ``bucket`` and then by path."""
    numbered = add_running_total(
        files.withColumn("archive", F.lit(0)), ["archive"], ["path"], bucket, F.lit(1)
    )
    return LookupTable(
        numbered.selectExpr(*files.columns, "running AS file_no").withColumns(
            _file_key_exprs()
        ),
        _FILE_KEY_COLUMNS,
    )


def _add_record_order(records: DataFrame, files: LookupTable) -> DataFrame:
    """Join records to the numbered files and add ``place``, a numeric ordering key for sort-free deduplication."""
    joined = files.attach_to(
        records.filter("record_no IS NOT NULL").drop("path"), salt_by="record_no"
    )
    return joined.withColumn("place", F.shiftleft("file_no", 32) + F.col("record_no"))


def _find_skipped_intervals(records: DataFrame) -> DataFrame:
    """Return the first record, its ``file_no`` and the ``files`` count for each interval that is in no pending file.

    A distinct count shuffles one row per key and file, then one per key, carrying every other aggregate through both
    shuffles. Files are therefore counted on the keys alone, with pending files collapsed into one group, and the
    values are selected in a separate aggregation.
    """
    is_skipped = ~F.col("is_pending")
    key_stats = records.groupBy(*PRICE_KEY).agg(
        F.count_distinct(F.when(is_skipped, F.col("file_no"))).alias("files"),
        F.bool_or("is_pending").alias("will_load"),
    )
    file_counts = key_stats.filter(~F.col("will_load")).drop("will_load")
    columns = [*PRICE_ROW.names, "file_no"]
    first_values = (
        F.min_by(name, "place").alias(name) for name in columns if name not in PRICE_KEY
    )
    return (
        records.filter(is_skipped)
        .select(*columns, "place")
        # Union the counts into the same aggregation to avoid the two sorts of a sort-merge join.
        .unionByName(file_counts, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(*first_values, F.max("files").alias("files"))
        .filter("files IS NOT NULL")
    )


def _extract_fields(
    sections: DataFrame, fields: Sequence[str], explode_fn
) -> DataFrame:
    """Resolve each field's header position once per section, then explode the records and select the fields."""
    positions = [header_position(F.lit(field.upper())).alias(field) for field in fields]
    with_positions = sections.select("path", "error", "records", *positions)
    records = with_positions.select("path", "error", *fields, explode_fn("records"))
    return records.select(
        "path",
        "record_no",
        "error",
        *(F.get("fields", field).alias(field) for field in fields),
    )
