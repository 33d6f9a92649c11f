import logging
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import by_hand, support
from tests.support import (
    MONDAY,
    assert_tables_equal,
    at,
    prices,
    report,
    collect_sorted_rows,
    run_sql,
    series,
    make_solution_record,
)
from wattline.functions.market_time import to_market_time
from wattline.jobs.exports import export_series, read_series
from wattline.jobs.forecast import forecast_and_store
from wattline.jobs.ingest import BackfillConfig
from wattline.jobs.migrate import MigrationError, migrate, read_old_table
from wattline.jobs.refresh import DailyRefresh, read_attempts, run_with_retries
from wattline.jobs.validate import validate
from wattline.market import DAY, SLOT
from wattline.operators.reports import BlockedLoadError
from wattline.plans import (
    anomalies,
    forecasting,
    metrics,
    operations,
    quality,
    spikes,
    streams,
)
from wattline.plans.inputs import BACKFILL_DATE_RANGE, RUN_TS
from wattline.schemas import PRICE_ROW
from wattline.sources.archive import TableArchive
from wattline.sources.datasets import read_dataset


def test_validation_report_includes_details_for_every_check(
    spark, sample_dir, tmp_path
):
    validation_report = validate(
        read_dataset(spark, sample_dir, "spot_prices"), str(tmp_path), RUN_TS
    )
    assert set(collect_sorted_rows(validation_report.summary, "run_ts")) == {(RUN_TS,)}
    for section, sql in {
        "null_prices": quality.NULL_PRICES_SQL,
        "missing_intervals": quality.MISSING_INTERVALS_SQL,
        "top_spikes": spikes.TOP_SPIKES_SQL,
        "negative_prices": quality.NEGATIVE_PRICES_SQL,
    }.items():
        assert_tables_equal(
            validation_report.section(section), run_sql(sample_dir, sql)
        )


def test_clean_table_passes_validation(spark, tmp_path):
    summary_df = validate(prices(spark, series("A", [1] * 288)), str(tmp_path)).summary
    assert collect_sorted_rows(
        summary_df, "check_name", "status", "findings", "missing_slots"
    ) == [
        ("missing_intervals", "OK", 0, 0),
        ("negative_prices", "INFO", 0, None),
        ("null_prices", "OK", 0, None),
        ("price_spikes", "OK", 0, None),
    ]


def test_analytics_table_includes_rolling_peak_and_anomaly_metrics(spark, sample_dir):
    table = metrics.build_price_analytics(spark, sample_dir).toArrow()
    peak_average_sql = (
        f"SELECT * EXCLUDE market_month FROM ({metrics.PEAK_PERIOD_AVERAGE_SQL})"
    )
    for sql in (streams.STREAM_ROLLING_METRICS_SQL, peak_average_sql):
        expected = run_sql(sample_dir, sql)
        assert collect_sorted_rows(
            table, *expected.column_names
        ) == collect_sorted_rows(expected)
    flags_df = anomalies.flag_anomalies(spark, sample_dir).drop("raw_score")
    flags_df = flags_df.withColumn(
        "anomaly_score", flags_df.anomaly_score.cast("decimal(10,6)")
    )
    assert collect_sorted_rows(table, *flags_df.columns) == collect_sorted_rows(
        flags_df
    )


def test_new_forecast_overwrites_only_its_own_horizon(spark, warehouse):
    tables = warehouse["price_forecast"], warehouse["forecast_backtests"]
    forecast_and_store(
        prices(spark, series("A", [7] * 2) + series("B", [7] * 2)),
        *tables,
        run_ts=RUN_TS + DAY,
    )
    backtest_errors = forecast_and_store(
        prices(spark, series("A", [9] * 290) + series("B", [9] * 290)),
        *tables,
        ["A"],
        RUN_TS,
    )
    assert collect_sorted_rows(backtest_errors, "region", "skipped", "mae") == [
        ("A", True, None)
    ]
    assert collect_sorted_rows(
        tables[0].read().groupBy("region", "run_ts", "yhat").count()
    ) == [
        ("A", RUN_TS, 9, 2016),
        ("A", RUN_TS + DAY, 7, 288),
        ("B", RUN_TS + DAY, 7, 2016),
    ]


def test_forecast_overflow_fails_with_region_name_and_writes_nothing(spark, warehouse):
    tables = warehouse["price_forecast"], warehouse["forecast_backtests"]
    forecast_and_store(prices(spark, series("CALM", [7] * 2)), *tables, run_ts=RUN_TS)
    rows_before = [collect_sorted_rows(table.read()) for table in tables]
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="of region 'WILD' does not fit"
    ):
        forecast_and_store(
            prices(spark, series("CALM", [9] * 2) + series("WILD", [0, 5000])), *tables
        )
    assert [collect_sorted_rows(table.read()) for table in tables] == rows_before


@pytest.fixture(scope="module")
def refreshed(tiny_dir, tmp_path_factory) -> tuple[str, dict, set]:
    """Load the tiny dataset with the reference implementation.

    Return the resulting data directory, the source of each inserted row, and the expected forecast keys.
    """
    files = by_hand.load_archive(tiny_dir)
    table = by_hand.load_prices(tiny_dir)
    region_count = pq.read_metadata(f"{tiny_dir}/market_regions.parquet").num_rows
    _, sources = by_hand.load(files, table, by_hand.pending(files, table, region_count))
    rows = [
        (*key, *values, row_id) for row_id, (key, values) in enumerate(table.items())
    ]
    data_dir = support.write_data_dir(
        tmp_path_factory.mktemp("refreshed"), spot_prices=rows
    )
    latest_timestamps = run_sql(
        data_dir,
        "SELECT region, max(ts) AS ts FROM spot_prices WHERE price NOT NULL GROUP BY 1 HAVING count(*) > 1",
    )
    forecast_keys = {
        (latest_ts + step * SLOT, region)
        for region, latest_ts in collect_sorted_rows(latest_timestamps)
        for step in range(1, 2017)
    }
    return data_dir, sources, forecast_keys


def test_daily_refresh_runs_every_stage_on_ingested_data(spark, tiny_dir, refreshed):
    data_dir, sources, new_keys = refreshed
    forecast_keys = new_keys | set(
        collect_sorted_rows(run_sql(tiny_dir, "SELECT ds, region FROM price_forecast"))
    )
    quality_stats = run_sql(
        data_dir,
        f"""SELECT region, sum(row_count)::INT AS n, count(*) FILTER (row_count NOT IN (0, 288)) AS days,
                   sum(spikes)::INT AS spiked
            FROM ({quality.DAILY_QUALITY_SCORECARD_SQL}) GROUP BY region""",
    )
    latest_means = {
        region: mean
        for region, _, mean, _ in collect_sorted_rows(
            run_sql(data_dir, streams.STREAM_ROLLING_METRICS_SQL)
        )
    }
    anomaly_counts = dict(
        collect_sorted_rows(
            anomalies.anomaly_rate(spark, data_dir), "region", "flagged"
        )
    )
    mae_by_region = dict(
        collect_sorted_rows(
            forecasting.holdout_backtest(spark, data_dir), "region", "mae"
        )
    )
    inserted_counts, forecast_counts = (
        Counter(region for _, region in keys) for keys in (sources, forecast_keys)
    )
    forecast_starts = {region: ds for ds, region in sorted(new_keys, reverse=True)}
    assert collect_sorted_rows(operations.daily_refresh(spark, tiny_dir)) == [
        (
            region,
            row_count,
            inserted_counts[region],
            incomplete_days,
            spike_count,
            row_count,
            latest_means[region],
            anomaly_counts[region],
        )
        + (
            forecast_counts[region],
            forecast_starts.get(region),
            pytest.approx(mae_by_region.get(region)),
        )
        for region, row_count, incomplete_days, spike_count in collect_sorted_rows(
            quality_stats
        )
    ]


def test_task_retries_are_idempotent(spark, tiny_dir, refreshed):
    data_dir, _, new_keys = refreshed
    old_keys = set(
        collect_sorted_rows(run_sql(tiny_dir, "SELECT ds, region FROM price_forecast"))
    )
    row_count = pq.read_metadata(f"{data_dir}/spot_prices.parquet").num_rows
    assert operations.daily_refresh_retry(spark, tiny_dir).collect() == [
        ("ingest", 1, "failed", row_count, 0, len(old_keys)),
        ("ingest", 2, "success", row_count, 0, len(old_keys)),
        ("validate", 1, "success", row_count, 0, len(old_keys)),
        ("analytics_forecast", 1, "failed", row_count, row_count, len(old_keys)),
        (
            "analytics_forecast",
            2,
            "success",
            row_count,
            row_count,
            len(old_keys | new_keys),
        ),
    ]


def test_run_aborts_after_three_failed_attempts():
    attempts = []
    with pytest.raises(ZeroDivisionError):
        run_with_retries(
            {"a": list, "b": lambda: 1 / 0, "c": list},
            delay=timedelta(0),
            on_attempt=attempts.append,
        )
    assert attempts == [
        ("a", 1, "success", None),
        *(
            ("b", attempt, "failed", "ZeroDivisionError: division by zero")
            for attempt in (1, 2, 3)
        ),
    ]


def test_failed_ingest_skips_downstream_stages(spark, warehouse):
    archive = TableArchive(
        support.files(spark, {"X_20260511/a.csv": report(make_solution_record(rrp=""))})
    )
    with pytest.raises(BlockedLoadError):
        DailyRefresh(warehouse, BackfillConfig(archive, *BACKFILL_DATE_RANGE, 5)).run(
            retries=0
        )
    assert [entry.name for entry in Path(warehouse.root).iterdir()] == [
        "refresh_attempts"
    ]
    [(run_ts, ended_at, *outcome)] = collect_sorted_rows(read_attempts(warehouse))
    assert run_ts < ended_at
    assert outcome == [
        "ingest",
        1,
        "failed",
        "BlockedLoadError: X_20260511/a.csv, record 2: bad price: ",
    ]


def test_migration_adds_missing_supply_column_and_is_idempotent(
    spark, warehouse, tmp_path
):
    rows = [
        (at("2019-12-31 23:55"), "a ", None, 1, 7),
        (at("2031-01-01"), "A", 2, None, 7),
    ]
    legacy_path = str(tmp_path / "old")
    prices(spark, rows[:1]).drop("available_gen").write.parquet(legacy_path)
    prices(spark, rows[1:]).write.parquet(legacy_path, mode="append")
    read_legacy = partial(read_old_table, spark, legacy_path)
    for read_source in (read_legacy, read_legacy, warehouse["spot_prices"].read):
        migrate(read_source(), warehouse)
        stored_rows = collect_sorted_rows(
            warehouse["spot_prices"].read(), *PRICE_ROW.names, "market_month"
        )
        assert stored_rows == [(*rows[0][:4], None, "2019-12"), (*rows[1], "2031-01")]
    assert all(
        Path(warehouse.path(name)).is_dir()
        for name in ("price_analytics", "price_forecast")
    )


def test_migration_rejects_invalid_key_or_missing_column(spark, warehouse):
    with pytest.raises(MigrationError, match="has 2 rows"):
        migrate(prices(spark, [(MONDAY, "A", 1), (MONDAY, "A", 2)]), warehouse)
    with pytest.raises(MigrationError, match="lacks its ts"):
        migrate(prices(spark, [(None, "A", 1)]), warehouse)
    with pytest.raises(MigrationError, match="not timestamp_ntz"):
        migrate(
            prices(spark, [(MONDAY, "A", 1)]).withColumn("ts", to_market_time("ts")),
            warehouse,
        )
    with pytest.raises(MigrationError, match="no demand"):
        migrate(prices(spark, [(MONDAY, "A", 1)]).drop("demand"), warehouse)
    assert not Path(warehouse.root).exists()


def test_read_series_prunes_partitions_and_returns_one_region_in_order(spark, tmp_path):
    rows = [
        row
        for region in ("A", "a", "", "x/y")
        for row in series(region, [3, None, -1, 2], step=DAY)
    ]
    export_series(prices(spark, rows[::-1]), str(tmp_path / "series"))
    region_df = read_series(spark, str(tmp_path / "series"), "")
    start = MONDAY.replace(tzinfo=None)
    assert region_df.collect() == [
        ("", start, 3, 1),
        ("", start + 2 * DAY, -1, 2),
        ("", start + 3 * DAY, 2, 3),
    ]
    assert "PartitionFilters: [isnotnull(region_bucket" in support.physical_plan(
        region_df
    )
