"""Helpers for reading executed query plans and metrics from the test session's Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_EXCLUDED_EVENTS = "TaskStart TaskEnd JobStart StageSubmitted SQLAdaptiveExecutionUpdate SQLAdaptiveSQLMetricUpdates"


@dataclass
class ExecutionMetrics:
    """Physical plans of all executed queries, including checkpoints and writes, and input and shuffle row counts."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0

    def ran(self, plan_fragment: str) -> bool:
        return any(plan_fragment in plan for plan in self.plans)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{name}" for name in _EXCLUDED_EVENTS.split()
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for a ``with`` block. The yielded object is populated when the block exits."""
    [log_path], metrics = (
        Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"),
        ExecutionMetrics(),
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]
    metrics.plans = [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    stages = (
        event["Stage Info"]
        for event in events
        if event["Event"].endswith("StageCompleted")
    )
    accumulables = [acc for stage in stages for acc in stage["Accumulables"]]
    metrics.rows_read = sum(
        acc["Value"]
        for acc in accumulables
        if acc.get("Name", "").endswith("input.recordsRead")
    )
    shuffle_writes = (
        acc
        for acc in accumulables
        if acc.get("Name", "").endswith("shuffle.write.recordsWritten")
    )
    metrics.rows_shuffled = sum(acc["Value"] for acc in shuffle_writes)
