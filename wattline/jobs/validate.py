"""Run four data quality checks on the price table and write a status report. Findings never fail the job."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators import quality, spikes
from wattline.runtime import reliable_checkpoint, run_concurrently

log = logging.getLogger(__name__)

# Check name -> (status with findings, status without findings, SQL aggregate that counts the findings).
CHECKS = {
    "null_prices": ("FAIL", "OK", "sum(null_count)"),
    "missing_intervals": ("WARN", "OK", "count(*)"),
    "price_spikes": ("WARN", "OK", "sum(spikes)"),
    "negative_prices": ("INFO", "INFO", "sum(occurrences)"),
}
# Sort keys applied when reading each detail section.
SECTION_SORT_KEYS = {
    "null_prices": ["region"],
    "missing_intervals": ["market_day", "region"],
    "price_spikes": ["region"],
    "top_spikes": ["spike_rank"],
    "negative_prices": ["min_price", "region"],
}


@dataclass(frozen=True)
class ValidationReport:
    """A persisted report: its folder, with one Parquet table per section, and the summary read back from it."""

    path: str
    summary: DataFrame

    def section(self, name: str) -> DataFrame:
        """Read a section sorted by its ``SECTION_SORT_KEYS``. For an empty table, all sections exist but are empty."""
        return self.summary.sparkSession.read.parquet(f"{self.path}/{name}").orderBy(
            SECTION_SORT_KEYS[name]
        )


def validate(
    prices: DataFrame, reports_dir: str, run_ts: datetime | None = None
) -> ValidationReport:
    """Validate the prices in two passes and write the report to a new folder under ``reports_dir``.

    The ``summary`` section is written last, so its presence marks the report as complete.
    """
    spark = prices.sparkSession
    run_ts = run_ts or datetime.now(UTC)
    path = (
        f"{reports_dir}/{run_ts.astimezone(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )

    daily_stats = reliable_checkpoint(quality.compute_daily_quality_stats(prices))
    spikes_df = reliable_checkpoint(
        spikes.price_spikes(prices, spikes.compute_baselines_from_sums(daily_stats))
    )
    details = {
        "null_prices": quality.null_prices(daily_stats),
        "missing_intervals": quality.missing_intervals(daily_stats),
        "price_spikes": spikes_df.groupBy("region").agg(F.count("*").alias("spikes")),
        "top_spikes": spikes.top_spikes(spikes_df),
        "negative_prices": quality.negative_prices(daily_stats),
    }
    count_rows = daily_stats.selectExpr("coalesce(sum(row_count), 0)").collect
    write_tasks = (
        partial(_write_and_read_back, rows, f"{path}/{name}")
        for name, rows in details.items()
    )
    [(row_count,)], *section_dfs = run_concurrently(spark, count_rows, *write_tasks)

    if row_count:
        sections = dict(zip(details, section_dfs))
        check_results = reduce(
            DataFrame.union, (_summarize_check(name, sections[name]) for name in CHECKS)
        )
    else:
        log.warning("The price table is empty, so there was nothing to check")
        check_results = spark.range(1).selectExpr(
            "'empty_table' AS check_name",
            "'WARN' AS status",
            "0L AS findings",
            "0L AS regions",
            "bigint(NULL) AS missing_slots",
        )
    results_with_metadata = check_results.withColumns(
        {"table_rows": F.lit(row_count).cast("long"), "run_ts": F.lit(run_ts)}
    )
    summary = _write_and_read_back(results_with_metadata.coalesce(1), f"{path}/summary")
    log.info("Checked %d rows; the report is in %s", row_count, path)
    return ValidationReport(path, summary)


def _summarize_check(name: str, detail_df: DataFrame) -> DataFrame:
    findings_status, clean_status, findings_expr = CHECKS[name]
    missing_slots_expr = (
        "coalesce(sum(missing), 0)"
        if "missing" in detail_df.columns
        else "bigint(NULL)"
    )
    return detail_df.selectExpr(
        f"'{name}' AS check_name",
        f"if(count(*) > 0, '{findings_status}', '{clean_status}') AS status",
        f"coalesce({findings_expr}, 0) AS findings",
        "count(DISTINCT region) AS regions",
        f"{missing_slots_expr} AS missing_slots",
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
