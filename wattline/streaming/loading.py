"""Streaming jobs that load the price table and track daily completeness."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.market_time import market_day, to_market_micros, to_micros
from wattline.jobs.ingest import update_rejected_files
from wattline.market import DAY, SLOT, SLOTS_PER_DAY
from wattline.operators import feed as feed_rows
from wattline.operators.reports import (
    PRICE_COLUMNS,
    parse_reports,
    filter_reports_in_range,
)
from wattline.runtime import (
    cached,
    reliable_checkpoint,
    run_concurrently,
    ensure_min_partitions,
)
from wattline.sources.archive import FolderArchive
from wattline.sources.reports import decode_sections
from wattline.sources.tables import Table
from wattline.sources.warehouse import SEEN_FILES
from wattline.streaming.runner import StreamConfig


def ingest_reports(
    files: DataFrame,
    prices: Table,
    rejected: Table,
    start: date,
    end: date,
    run: StreamConfig,
) -> StreamingQuery:
    """Ingest report files as they arrive, using the batch load rules except that complete folders are not skipped."""
    return run.start(
        _filter_files_in_range(files, start, end),
        lambda batch_df, _: _load_reports(batch_df, prices, rejected),
    )


def stream_archive_reports(
    archive: FolderArchive,
    prices: Table,
    rejected: Table,
    start: date,
    end: date,
    run: StreamConfig,
) -> None:
    """Ingest reports from a directory tree like ``ingest_reports``, blocking until the stream terminates.

    Files that Spark's file source ignores don't trigger a micro-batch. They are loaded with the next one, or after
    the stream terminates.
    """
    seen_files = Table(prices.spark, run.memory("overlooked"), SEEN_FILES)

    def process_batch(batch_df: DataFrame | None = None, _: str = "") -> None:
        ignored_files_df = filter_reports_in_range(
            archive.overlooked(archive.folders(start, end)), start, end
        )
        unprocessed_df = reliable_checkpoint(seen_files.absent(ignored_files_df))
        files_df = unprocessed_df.select("path", "content")
        if batch_df is not None or not files_df.isEmpty():
            _load_reports(
                files_df if batch_df is None else batch_df.union(files_df),
                prices,
                rejected,
            )
            seen_files.append(unprocessed_df)

    run.start(
        _filter_files_in_range(archive.stream(start, end), start, end), process_batch
    ).awaitTermination()
    process_batch()


def insert_prices(
    feed: DataFrame, prices: Table, quarantine: Table, run: StreamConfig
) -> StreamingQuery:
    """Insert the first valid row for each new interval, however late it arrives, and quarantine rejected rows."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            feed_rows.deduplicate_validated_feed(feed_rows.validate_feed(batch_df))
        ) as validated_df:
            prices.insert_absent(feed_rows.filter_valid_rows(validated_df))
            quarantine.insert_absent(feed_rows.filter_rejected_rows(validated_df))

    return run.start(feed, process_batch)


def track_completeness(
    feed: DataFrame, counts: Table, run: StreamConfig, slots: int = SLOTS_PER_DAY
) -> StreamingQuery:
    """Maintain the distinct interval count per region and market day.

    The output table is the stream's only state: each row stores the intervals it has counted, and a micro-batch merges
    only the affected days. The merge is idempotent.
    """
    keys = list(counts.layout.keys)
    state_columns = ["slots", "off_grid"]

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            _build_daily_slot_bitmaps(feed_rows.parse_valid_rows(batch_df))
        ) as bitmaps_df:
            stored_df = counts.stored_near(bitmaps_df).select(
                *keys, F.struct(*state_columns).alias("stored")
            )
            merged_df = bitmaps_df.join(
                stored_df.hint("merge"), keys, "left"
            ).selectExpr(
                *keys,
                "coalesce(zip_with(slots, stored.slots, (ours, theirs) -> ours | theirs), slots) AS slots",
                "coalesce(array_union(off_grid, stored.off_grid), off_grid) AS off_grid",
            )
            interval_count = F.expr(
                "aggregate(slots, bigint(size(off_grid)), (count, word) -> count + bit_count(word))"
            )
            metric_columns = {
                "intervals": interval_count,
                "missing": slots - interval_count,
                "is_complete": interval_count >= slots,
            }
            counts.upsert(merged_df.withColumns(metric_columns))

    return run.start(feed, process_batch)


def _filter_files_in_range(files: DataFrame, start: date, end: date) -> DataFrame:
    return filter_reports_in_range(files, start, end).select("path", "content")


def _load_reports(files: DataFrame, prices: Table, rejected: Table) -> None:
    parsed = parse_reports(
        decode_sections(ensure_min_partitions(files, "path"), PRICE_COLUMNS)
    )
    run_concurrently(
        files.sparkSession,
        lambda: update_rejected_files(parsed, rejected),
        lambda: prices.insert_absent(parsed.candidates),
    )


def _build_daily_slot_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate each day and region into a bitmap of observed ``slots`` and a set of ``off_grid`` times of day."""
    slot_micros = to_micros(SLOT)
    word_indices = range(math.ceil(SLOTS_PER_DAY / 64))
    slot_bits_df = df.withColumn(
        "at", F.pmod(to_market_micros("ts"), to_micros(DAY))
    ).selectExpr(
        "ts",
        "region",
        f"at div {64 * slot_micros} AS word",
        f"if(at % {slot_micros} = 0, shiftleft(1L, int(at div {slot_micros} % 64)), 0) AS bit",
        f"if(at % {slot_micros} = 0, NULL, at) AS off_grid",
    )
    return slot_bits_df.groupBy(market_day("ts").alias("market_day"), "region").agg(
        F.array(
            *(
                F.expr(f"bit_or(if(word = {word_index}, bit, 0))")
                for word_index in word_indices
            )
        ).alias("slots"),
        F.collect_set("off_grid").alias("off_grid"),
    )
