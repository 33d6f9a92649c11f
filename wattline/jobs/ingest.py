"""Backfill the price table from the raw archive.

The job is stateless and idempotent. Pending folders are derived from the stored prices, existing rows are never
updated and each folder is committed atomically, so the job can be interrupted at any point and rerun.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.paths import folder_date, top_level_folder
from wattline.operators.feed import filter_new_keys
from wattline.operators.reports import (
    PRICE_COLUMNS,
    ParsedReports,
    parse_reports,
    find_pending_folders,
)
from wattline.runtime import reliable_checkpoint, run_concurrently
from wattline.sources.archive import Archive
from wattline.sources.reports import decode_sections
from wattline.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillConfig:
    """Backfill scope: folders dated ``start`` to ``end`` whose day is not yet complete in ``region_count`` regions."""

    archive: Archive
    start: date
    end: date
    region_count: int

    def pending(self, prices: DataFrame) -> list[str]:
        """Return the sorted pending folder names. Safe to collect: there are a few per day, whatever the data volume."""
        files = self.archive.listing(self.start, self.end)
        folders = find_pending_folders(
            files, prices, self.region_count, self.start, self.end
        )
        return sorted(name for (name,) in folders.select("folder").collect())

    def parse(self, folders: Sequence[str]) -> ParsedReports:
        """Read and parse only the reports in the given folders."""
        return parse_reports(
            decode_sections(self.archive.reports(folders), PRICE_COLUMNS)
        )


class FolderLoadResult(NamedTuple):
    """Load metrics for one folder: total files, rejected files, valid records parsed and rows inserted."""

    folder: str
    files: int
    rejected_files: int
    parsed: int
    inserted: int


def ingest(
    config: BackfillConfig, price_table: Table, rejected_table: Table
) -> list[FolderLoadResult]:
    """Load all pending folders and return the load metrics for each.

    Corrupt files are recorded in ``rejected_table`` and skipped. A value that doesn't fit the price table's schema
    raises ``BlockedLoadError`` before anything is written.
    """
    pending_folders = config.pending(
        price_table.read_covering(config.start, config.end)
    )
    results = list(load_folders(config, pending_folders, price_table, rejected_table))
    log.info(
        "Loaded %d folders with %d new rows",
        len(results),
        sum(result.inserted for result in results),
    )
    return results


def load_folders(
    config: BackfillConfig,
    folders: Sequence[str],
    price_table: Table,
    rejected_table: Table,
) -> Iterator[FolderLoadResult]:
    """Commit folders one at a time, yielding each result after its commit.

    All folders are parsed, validated and staged together before the first commit. Commits are lazy, so folders the
    caller has not iterated to add no rows to the price table.
    """
    if not folders:
        return
    parsed = config.parse(folders)
    folder_index = F.array_position(F.lit(list(folders)), top_level_folder("path"))
    with price_table.staged(
        price_table.absent(parsed.candidates), part=folder_index
    ) as staging_path:
        collect_counts = parsed.folder_counts(
            price_table.read_staged(staging_path)
        ).collect
        counts, _ = run_concurrently(
            price_table.spark,
            collect_counts,
            lambda: update_rejected_files(parsed, rejected_table),
        )
        results = {row.folder: FolderLoadResult(*row) for row in counts}
        for part, folder in enumerate(folders, start=1):
            if results[folder].inserted:
                price_table.publish(f"{staging_path}/part={part}")
            log.info(
                "%s: %d files, %d rejected, %d rows parsed, %d inserted",
                *results[folder],
            )
            yield results[folder]


def dry_run(config: BackfillConfig, prices: DataFrame) -> DataFrame:
    """Preview the ``ingest`` metrics per folder, with folder dates and a ``TOTAL`` row, without modifying any table."""
    parsed = config.parse(config.pending(prices))
    counts = reliable_checkpoint(
        parsed.folder_counts(filter_new_keys(parsed.candidates, prices))
    )
    metric_cols = FolderLoadResult._fields[1:]
    total = counts.selectExpr(
        "'TOTAL' AS folder",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols),
    )
    return counts.unionByName(total).select(
        "folder", folder_date("folder").alias("folder_date"), *metric_cols
    )


def update_rejected_files(parsed: ParsedReports, rejected_table: Table) -> None:
    """Upsert rejected files with their errors, and delete the entries of files that are now valid."""
    statuses = parsed.verdicts.withColumn(
        "folder_date", folder_date(top_level_folder("path"))
    )
    rejected_table.upsert(statuses.filter("status != 'ok'"), remove=statuses)
