"""The end-to-end daily refresh and two failure recovery simulations, all run on copies of the tables."""

from collections.abc import Callable
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.ingest import ingest, load_folders
from wattline.jobs.refresh import Attempt, DailyRefresh, chain_steps, run_with_retries
from wattline.plans import inputs
from wattline.runtime import run_concurrently
from wattline.schemas import create_small_df
from wattline.sources.tables import Table

STOP_AFTER_FOLDER = "PUBLIC_RUNS_20260530"


class InjectedFailure(RuntimeError):
    """An error raised deliberately to simulate a task failure."""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, validation, analytics and forecasting, and return a per-region summary of every output."""
    return _build_daily_refresh(spark, data_dir).run(retries=0)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill after ``STOP_AFTER_FOLDER``, restart it, and return row counts per attempt and folder."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, "spot_prices")
    backfill = inputs.backfill(spark, data_dir)
    prices_table = warehouse["spot_prices"]
    rejected_table = warehouse["rejected_files"]
    pending = backfill.pending(prices_table.read())
    commits_before_stop = sum(folder <= STOP_AFTER_FOLDER for folder in pending)
    initial_loads = list(
        islice(
            load_folders(backfill, pending, prices_table, rejected_table),
            commits_before_stop,
        )
    )
    resumed_loads = ingest(
        backfill, warehouse["spot_prices"], warehouse["rejected_files"]
    )
    rows = [
        (attempt, load.folder, load.parsed, load.inserted)
        for attempt, loads in enumerate([initial_loads, resumed_loads], start=1)
        for load in loads
    ]
    return create_small_df(
        spark, rows, "attempt int, folder string, parsed long, inserted long"
    )


def daily_refresh_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh with retries, injecting one failure after the load and one between analytics and forecast.

    Returns each attempt's status and the row counts of the three main tables at the end of that attempt.
    """
    refresh = _build_daily_refresh(spark, data_dir)
    rows = []
    tables = (
        refresh.warehouse[name]
        for name in ("spot_prices", "price_analytics", "price_forecast")
    )
    cached_count_fns = [table.until_changed(Table.count) for table in tables]

    def record_attempt(attempt: Attempt) -> None:
        refresh.record(attempt)
        row_counts = run_concurrently(spark, *cached_count_fns)
        rows.append((attempt.task, attempt.attempt, attempt.status, *row_counts))

    failing_tasks = {
        "ingest": chain_steps(refresh.load, _fail_once()),
        "analytics_forecast": chain_steps(
            refresh.analyse, _fail_once(), refresh.forecast
        ),
    }
    run_with_retries(
        refresh.tasks() | failing_tasks, delay=timedelta(0), on_attempt=record_attempt
    )
    schema = "task string, attempt int, status string, spot_rows long, analytics_rows long, forecast_rows long"
    return create_small_df(spark, rows, schema)


def _build_daily_refresh(spark: SparkSession, data_dir: str) -> DailyRefresh:
    warehouse = inputs.create_scratch_warehouse(
        spark, data_dir, "spot_prices", "price_forecast"
    )
    return DailyRefresh(warehouse, inputs.backfill(spark, data_dir), inputs.RUN_TS)


def _fail_once() -> Callable[[], None]:
    failures = [InjectedFailure("failure injected by the drill")]

    def step() -> None:
        if failures:
            raise failures.pop()

    return step
