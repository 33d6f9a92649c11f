"""Daily pipeline: ingest, validate, then analytics and forecast, in a single Spark application.

Tasks are idempotent and exchange data only through warehouse tables, so a failed task can be retried without cleaning
up its partial output.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.jobs.analytics import Norms, build_analytics, learn_norms
from wattline.jobs.forecast import forecast_and_store
from wattline.jobs.ingest import BackfillConfig, ingest
from wattline.jobs.validate import ValidationReport, validate
from wattline.sources.storage import Folder
from wattline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

_ATTEMPTS_TABLE = "refresh_attempts"


class Attempt(NamedTuple):
    """Outcome of a task attempt, numbered from 1. The status is ``success``, or ``failed`` with an ``error``."""

    task: str
    attempt: int
    status: str
    error: str | None = None


def run_with_retries(
    tasks: Mapping[str, Callable[[], object]],
    retries: int = MAX_RETRIES,
    delay: timedelta = RETRY_DELAY,
    on_attempt: Callable[[Attempt], None] = lambda attempt: None,
) -> None:
    """Run tasks in order, calling ``on_attempt`` after each attempt. Re-raise if a task exhausts its retries."""
    for name, task in tasks.items():
        for attempt_number in range(1, retries + 2):
            try:
                task()
            except Exception as error:
                log.warning("Attempt %d at %s failed: %s", attempt_number, name, error)
                on_attempt(
                    Attempt(
                        name,
                        attempt_number,
                        "failed",
                        f"{type(error).__name__}: {error}",
                    )
                )
                if attempt_number > retries:
                    raise
                time.sleep(delay.total_seconds())
            else:
                log.info("Attempt %d at %s succeeded", attempt_number, name)
                on_attempt(Attempt(name, attempt_number, "success"))
                break


@dataclass
class DailyRefresh:
    """A single end-to-end pipeline run, from the raw archive to every warehouse output."""

    warehouse: Warehouse
    backfill: BackfillConfig
    run_ts: datetime = field(default_factory=lambda: datetime.now(UTC))
    report: ValidationReport | None = field(default=None, init=False)
    _prices_before: list[str] = field(init=False)
    _norms: Callable[[], Norms] = field(init=False)

    def __post_init__(self) -> None:
        self._prices_before = self.warehouse["spot_prices"].files()
        self._norms = self.warehouse["spot_prices"].until_changed(
            lambda price_table: learn_norms(price_table.read())
        )

    def load(self) -> None:
        """Ingest the pending folders into the price table."""
        ingest(
            self.backfill,
            self.warehouse["spot_prices"],
            self.warehouse["rejected_files"],
        )

    def check(self) -> None:
        """Run the data quality checks and write the validation report."""
        self.report = validate(
            self._prices(), self.warehouse.path("validation_reports"), self.run_ts
        )

    def analyse(self) -> None:
        """Upsert the analytics table. A retry rewrites every row, but recomputes the norms only if prices changed."""
        build_analytics(
            self._prices(), self.warehouse["price_analytics"], norms=self._norms()
        )

    def forecast(self) -> None:
        """Upsert the forecast and backtest tables."""
        tables = self.warehouse["price_forecast"], self.warehouse["forecast_backtests"]
        forecast_and_store(self._prices(), *tables, run_ts=self.run_ts)

    def tasks(self) -> dict[str, Callable[[], None]]:
        """Return the tasks by name, in execution order."""
        return {
            "ingest": self.load,
            "validate": self.check,
            "analytics_forecast": chain_steps(self.analyse, self.forecast),
        }

    def run(
        self, retries: int = MAX_RETRIES, delay: timedelta = RETRY_DELAY
    ) -> DataFrame:
        """Run all tasks and return the ``overview``. Exhausted retries fail the run; data quality issues never do."""
        run_with_retries(self.tasks(), retries, delay, self.record)
        return self.overview()

    def record(self, attempt: Attempt) -> None:
        """Persist an attempt for ``read_attempts``. This runs no Spark job, so it works even when jobs are failing."""
        entry = {
            "run_ts": self.run_ts.isoformat(),
            "ended_at": datetime.now(UTC).isoformat(),
            **attempt._asdict(),
        }
        folder = Folder(self.warehouse.spark, self.warehouse.path(_ATTEMPTS_TABLE))
        folder.create_text(f"{uuid.uuid4().hex}.json", json.dumps(entry))

    def overview(self) -> DataFrame:
        """Return per-region summary metrics for each output, read from the stored tables after the run."""
        tables = self.warehouse
        is_current_run = F.col("run_ts") == self.run_ts
        outputs = [
            (self._prices(), [F.count("*").alias("spot_rows")]),
            (
                tables["spot_prices"].read_added_since(self._prices_before),
                [F.count("*").alias("inserted")],
            ),
            (
                self.report.section("missing_intervals"),
                [F.count("*").alias("incomplete_days")],
            ),
            (self.report.section("price_spikes"), [F.sum("spikes").alias("spikes")]),
            (
                tables["price_analytics"].read(),
                [
                    F.count("*").alias("analytics_rows"),
                    F.max_by("rolling_7d_avg", "ts").alias("last_rolling_avg"),
                    F.count_if("is_anomaly").alias("anomalies"),
                ],
            ),
            (
                tables["price_forecast"].read(),
                [
                    F.count("*").alias("forecast_rows"),
                    F.min(F.when(is_current_run, F.col("ds"))).alias("forecast_start"),
                ],
            ),
            (
                tables["forecast_backtests"].read().filter(is_current_run),
                [F.max("mae").alias("mae")],
            ),
        ]
        region_metrics = (
            df.groupBy("region").agg(*agg_exprs).hint("merge")
            for df, agg_exprs in outputs
        )
        joined = reduce(
            lambda left, right: left.join(right, "region", "left"), region_metrics
        )
        return joined.fillna(
            0, [name for name, dtype in joined.dtypes if dtype == "bigint"]
        )

    def _prices(self) -> DataFrame:
        return self.warehouse["spot_prices"].read()


def read_attempts(warehouse: Warehouse) -> DataFrame:
    """Read the task attempt history of all daily runs on this warehouse."""
    schema = "run_ts timestamp, ended_at timestamp, task string, attempt int, status string, error string"
    folder = Folder(warehouse.spark, warehouse.path(_ATTEMPTS_TABLE))
    return warehouse.spark.read.json(folder.pattern(), schema, pathGlobFilter="*.json")


def chain_steps(*steps: Callable[[], object]) -> Callable[[], None]:
    """Combine steps into a single task that runs them in order."""

    def run_steps() -> None:
        for step in steps:
            step()

    return run_steps
