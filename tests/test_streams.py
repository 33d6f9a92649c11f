"""Streaming tests: incremental runs with restarts and crashes must produce the same result as a single batch."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import support
from tests.events import recorded
from tests.support import (
    MONDAY,
    assert_tables_equal,
    report,
    collect_sorted_rows,
    run_sql,
    series,
    make_solution_record,
)
from wattline.market import DAY, SLOT
from wattline.plans import feed as feed_plans
from wattline.plans import streams as plans
from wattline.plans.inputs import BACKFILL_DATE_RANGE
from wattline.schemas import PRICE_FEED, REPORT_FILES, SPOT_PRICES
from wattline.sources.archive import FolderArchive
from wattline.sources.datasets import SCHEMAS, read_dataset, stream_dataset
from wattline.sources.tables import Table
from wattline.streaming import forecasts, loading, monitoring
from wattline.streaming.runner import StreamConfig


class LandingZone:
    """A landing directory for input files, plus the checkpoint location of the stream that reads it."""

    def __init__(self, spark, root: Path, monkeypatch):
        self.spark = spark
        self.root = root
        self.monkeypatch = monkeypatch
        self.deliveries = 0
        self.run = StreamConfig(str(root / "checkpoint"))
        for name in SCHEMAS:
            (root / f"{name}.parquet").mkdir()

    def stream(self, name: str):
        return stream_dataset(self.spark, str(self.root), name, files_per_batch=1)

    def deliver(self, name: str, rows: pa.Table) -> None:
        self.deliveries += 1
        pq.write_table(
            rows, self.root / f"{name}.parquet" / f"{self.deliveries}.parquet"
        )

    def crash(self, start: Callable, after_commits: int) -> None:
        """Run a stream and fail it after ``after_commits`` table commits, before it can checkpoint its progress."""
        original_publish, commits = Table.publish, []

        def publish_then_fail(*args, **kwargs):
            commits.append(original_publish(*args, **kwargs))
            if len(commits) >= after_commits:
                raise RuntimeError("made-up crash")
            return commits[-1]

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "publish", publish_then_fail)
            start().awaitTermination()

    def replay(
        self, start: Callable, commits_per_batch: int = 1, **tables: pa.Table
    ) -> None:
        """Stream the tables in chunks, crashing and restarting at each commit point in turn after the first chunk."""
        num_chunks = max(3, commits_per_batch + 1)
        for chunk_index in range(num_chunks):
            for name, rows in tables.items():
                self.deliver(
                    name,
                    rows.take(
                        np.array_split(np.arange(rows.num_rows), num_chunks)[
                            chunk_index
                        ]
                    ),
                )
            if 0 < chunk_index <= commits_per_batch:
                self.crash(start, after_commits=chunk_index)
            start().awaitTermination()


@pytest.fixture
def landing(spark, tmp_path, monkeypatch) -> LandingZone:
    return LandingZone(spark, tmp_path, monkeypatch)


@pytest.fixture
def live_feed(tiny_dir) -> pa.Table:
    return pq.read_table(f"{tiny_dir}/price_feed.parquet").sort_by("seq")


@pytest.fixture
def history(spark, tiny_dir):
    return read_dataset(spark, tiny_dir, "spot_prices")


def read_shuffled_table(data_dir: str, name: str) -> pa.Table:
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    return rows.take(np.random.default_rng(0).permutation(rows.num_rows))


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_tables_equal(df.select(expected.column_names), expected)


def test_prices_and_quarantine(landing, warehouse, tiny_dir, live_feed, history):
    prices = warehouse["spot_prices"]
    quarantine = warehouse["feed_quarantine"]
    prices.append(history)
    start = partial(
        loading.insert_prices,
        landing.stream("price_feed"),
        prices,
        quarantine,
        landing.run,
    )
    landing.replay(start, commits_per_batch=2, price_feed=live_feed)
    assert_matches_sql(
        prices.read().filter("seq IS NOT NULL"),
        tiny_dir,
        plans.STREAM_INSERT_PRICES_SQL,
    )
    assert_tables_equal(
        prices.read().filter("seq IS NULL").select(history.columns), history
    )
    quarantine_sql = f"SELECT DISTINCT * FROM price_feed JOIN ({feed_plans.FEED_VIOLATIONS_SQL}) USING (seq)"
    assert_matches_sql(quarantine.read(), tiny_dir, quarantine_sql)


def test_completeness(landing, warehouse, tiny_dir):
    counts = warehouse["daily_completeness"]
    rows = read_shuffled_table(tiny_dir, "price_feed")
    start = partial(
        loading.track_completeness, landing.stream("price_feed"), counts, landing.run
    )
    landing.replay(start, price_feed=rows)
    assert_matches_sql(counts.read(), tiny_dir, plans.STREAM_DAILY_COMPLETENESS_SQL)
    assert not list(landing.root.rglob("state"))


def test_completeness_counts_each_on_grid_and_off_grid_timestamp_once(
    landing, warehouse
):
    counts = warehouse["daily_completeness"]
    grid = [MONDAY + slot * SLOT for slot in range(289)]
    for timestamps in (
        grid[:200] + [MONDAY + SLOT / 5],
        grid[100:] + [MONDAY + SLOT / 5, MONDAY + SLOT / 300],
    ):
        rows = [
            support.make_feed_row(seq, f"{ts:%Y/%m/%d %H:%M:%S}")
            for seq, ts in enumerate(timestamps)
        ]
        landing.deliver("price_feed", support.make_arrow_table(PRICE_FEED, rows))
        loading.track_completeness(
            landing.stream("price_feed"), counts, landing.run
        ).awaitTermination()
    assert collect_sorted_rows(
        counts.read(), "intervals", "missing", "is_complete"
    ) == [(1, 287, False), (290, -2, True)]


def test_rolling_metrics(landing, warehouse, tiny_dir):
    metrics = warehouse["rolling_metrics"]
    rows = read_shuffled_table(tiny_dir, "spot_prices")
    start = partial(
        monitoring.maintain_rolling_metrics,
        landing.stream("spot_prices"),
        metrics,
        landing.run,
    )
    landing.replay(start, spot_prices=rows)
    assert_matches_sql(metrics.read(), tiny_dir, plans.STREAM_ROLLING_METRICS_SQL)


def test_late_price_rewrites_only_affected_partitions(landing, warehouse):
    metrics = warehouse["rolling_metrics"]
    rows = series("A", [0] * 10 + [70] + [0] * 19, step=DAY)
    other_rows = [
        row
        for i in range(160)
        for row in series(f"R{i}", [1] * 8, MONDAY + 10 * DAY, DAY)
    ]
    for batch in (rows[:10] + rows[11:] + other_rows, rows[9:11]):
        files_before = metrics.files()
        landing.deliver("spot_prices", support.make_arrow_table(SPOT_PRICES, batch))
        monitoring.maintain_rolling_metrics(
            landing.stream("spot_prices"), metrics, landing.run
        ).awaitTermination()
    means = collect_sorted_rows(
        metrics.read().filter("region = 'A'"), "ts", "rolling_7d_avg"
    )
    assert [mean for _, mean in means] == [0] * 10 + [10] * 7 + [0] * 13
    assert metrics.read().count() == len(rows + other_rows)
    rewritten = collect_sorted_rows(
        metrics.read_added_since(files_before), "region_bucket", "market_date"
    )
    assert (
        len(dict(rewritten)) == 1
        and len(set(rewritten)) == 8
        and len(rewritten) < len(other_rows) / 8
    )


def test_spike_alerts(landing, warehouse, tiny_dir, live_feed, history):
    alerts = warehouse["spike_alerts"]
    start = partial(
        monitoring.raise_spike_alerts,
        landing.stream("price_feed"),
        history,
        alerts,
        landing.run,
    )
    landing.replay(start, commits_per_batch=2, price_feed=live_feed)
    assert_matches_sql(alerts.read(), tiny_dir, plans.STREAM_SPIKE_ALERTS_SQL)


def test_negative_spells(landing, warehouse, sample_dir):
    spells = warehouse["negative_spells"]
    rows = read_shuffled_table(sample_dir, "spot_prices")
    start = partial(
        monitoring.track_negative_spells,
        landing.stream("spot_prices"),
        spells,
        landing.run,
    )
    landing.replay(start, spot_prices=rows)
    assert_matches_sql(spells.read(), sample_dir, plans.STREAM_NEGATIVE_SPELLS_SQL)


def test_reads_new_file_with_old_modification_time(landing, warehouse):
    spells = warehouse["negative_spells"]
    for file_number, (region, age) in enumerate(
        [("A", 0 * DAY), ("B", 90 * DAY)], start=1
    ):
        landing.deliver(
            "spot_prices", support.make_arrow_table(SPOT_PRICES, series(region, [-1]))
        )
        path = landing.root / "spot_prices.parquet" / f"{file_number}.parquet"
        os.utime(path, (0, path.stat().st_mtime - age.total_seconds()))
        monitoring.track_negative_spells(
            landing.stream("spot_prices"), spells, landing.run
        ).awaitTermination()
    assert collect_sorted_rows(spells.read(), "region") == [("A",), ("B",)]


def test_late_row_merges_spells_across_month_boundary(landing, warehouse):
    spells = warehouse["negative_spells"]
    start_ts = support.at("2026-04-30 23:50")
    rows = series("A", [-1, -2, -9, -3, -4], start_ts)
    for batch, expected_count in [
        (rows[:2] + rows[3:], 2),
        (series("A", [5], MONDAY), 2),
        (rows[2:3], 1),
    ]:
        landing.deliver("spot_prices", support.make_arrow_table(SPOT_PRICES, batch))
        with recorded(landing.spark) as execution:
            monitoring.track_negative_spells(
                landing.stream("spot_prices"), spells, landing.run
            ).awaitTermination()
        assert spells.read().count() == expected_count
    assert collect_sorted_rows(spells.read().drop("batch")) == [
        ("A", start_ts, start_ts + 4 * SLOT, 5, -9, "2026-04")
    ]
    assert execution.ran("GreaterThanOrEqual(end_ts,2026-04-30")


def test_anomaly_scoring_fails_without_history_and_recovers_on_restart(
    landing, warehouse, live_feed, history
):
    scores = warehouse["live_scores"]
    landing.deliver("price_feed", live_feed)
    start = partial(
        monitoring.score_anomalies,
        landing.stream("price_feed"),
        scores=scores,
        run=landing.run,
    )
    with pytest.raises(
        StreamingQueryException, match="no row with both price and demand"
    ):
        start(history.limit(0)).awaitTermination()
    start(history).awaitTermination()
    assert (
        scores.read().filter("anomaly_score IS NOT NULL").count()
        == scores.read().count()
        > 0
    )


def test_latest_forecasts(landing, warehouse, tiny_dir):
    latest = warehouse["price_forecast"]
    rows = read_shuffled_table(tiny_dir, "forecast_runs")
    start = partial(
        forecasts.upsert_forecasts, landing.stream("forecast_runs"), latest, landing.run
    )
    landing.replay(start, forecast_runs=rows)
    assert_matches_sql(latest.read(), tiny_dir, plans.STREAM_FORECAST_UPSERT_SQL)


def test_forecast_errors(landing, warehouse, tiny_dir):
    errors = warehouse["forecast_errors"]
    names = ("forecast_runs", "spot_prices")
    tables = {name: read_shuffled_table(tiny_dir, name) for name in names}
    start = partial(
        forecasts.track_forecast_error, *map(landing.stream, names), errors, landing.run
    )
    landing.replay(start, commits_per_batch=3, **tables)
    assert_matches_sql(errors.read(), tiny_dir, plans.STREAM_FORECAST_ERROR_SQL)


def test_ingests_reports_from_file_table(spark, landing, warehouse, tiny_dir, history):
    tables = warehouse["spot_prices"], warehouse["rejected_files"]
    tables[0].append(history)
    files = pq.read_table(f"{tiny_dir}/report_files.parquet").sort_by("path")
    start = partial(
        loading.ingest_reports,
        landing.stream("report_files"),
        *tables,
        *BACKFILL_DATE_RANGE,
        landing.run,
    )
    landing.replay(start, commits_per_batch=2, report_files=files)
    expected_df = plans.stream_ingest_reports(spark, tiny_dir)
    assert_tables_equal(
        tables[0].read().filter("path IS NOT NULL").select(expected_df.columns),
        expected_df,
    )


def test_ingests_reports_from_directory_tree(spark, landing, warehouse, tmp_path):
    prices = warehouse["spot_prices"]
    rejected = warehouse["rejected_files"]
    # The second batch includes a synthetic corrupt file.
    batches = [
        {
            "X_20260511/b (2).csv": report(make_solution_record(rrp="1")),
            "X_20260601/a.csv": report(make_solution_record(region="JUNE")),
        },
        {
            "X_20260511/a.csv": report(
                make_solution_record(rrp="2"), make_solution_record(region="B")
            ),
            "X_20260512/a.zip": b"no zip",
        },
        {
            "X_20260513/.a.csv": report(make_solution_record(region="C", rrp="3")),
            "X_20260513/b.csv": report(make_solution_record(region="C")),
        },
        {"X_20260513/_d.csv": report(make_solution_record(region="D"))},
        {"X_20260513/empty.zip": b""},
    ]
    for batch in batches:
        archive = FolderArchive(spark, support.write_tree(tmp_path / "raw", batch))
        loading.stream_archive_reports(
            archive, prices, rejected, *BACKFILL_DATE_RANGE, landing.run
        )
    assert collect_sorted_rows(prices.read(), "region", "price", "path") == [
        ("A", 1, "X_20260511/b (2).csv"),
        ("B", 10, "X_20260511/a.csv"),
        ("C", 3, "X_20260513/.a.csv"),
        ("D", 10, "X_20260513/_d.csv"),
    ]
    assert collect_sorted_rows(rejected.read(), "path", "status") == [
        ("X_20260512/a.zip", "unreadable"),
        ("X_20260513/empty.zip", "unreadable"),
    ]


@pytest.mark.parametrize("stream", ["reports", "prices", "alerts", "scores"])
def test_backlog_deduplication_keeps_first_row_regardless_of_file_mtime(
    spark, landing, warehouse, stream
):
    for seq, price in [(1, "100"), (2, "200")]:
        landing.deliver(
            "price_feed",
            support.make_arrow_table(
                PRICE_FEED, [support.make_feed_row(seq, rrp=price)]
            ),
        )
        file_row = (
            f"X_20260511/{seq}.csv",
            MONDAY,
            report(make_solution_record(rrp=price)),
        )
        landing.deliver(
            "report_files", support.make_arrow_table(REPORT_FILES, [file_row])
        )
    for path in landing.root.glob("*.parquet/*.parquet"):
        os.utime(path, (0, path.stat().st_mtime - 3600 * int(path.stem)))

    feed = landing.stream("price_feed")
    history = support.prices(spark, series("A", range(9)))
    config = landing.run
    table = warehouse[
        {"alerts": "spike_alerts", "scores": "live_scores"}.get(stream, "spot_prices")
    ]
    files = landing.stream("report_files")
    rejected = warehouse["rejected_files"]
    start_fns = {
        "reports": lambda: loading.ingest_reports(
            files, table, rejected, *BACKFILL_DATE_RANGE, config
        ),
        "prices": lambda: loading.insert_prices(
            feed, table, warehouse["feed_quarantine"], config
        ),
        "alerts": lambda: monitoring.raise_spike_alerts(feed, history, table, config),
        "scores": lambda: monitoring.score_anomalies(feed, history, table, config),
    }
    start_fns[stream]().awaitTermination()
    assert collect_sorted_rows(table.read(), "price") == [(100,)]
