"""Streaming queries that process all available data in an input table and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from wattline.plans import inputs
from wattline.plans.quality import NEGATIVE_PRICE_SPELLS_SQL
from wattline.plans.sql_parts import (
    VALIDATED_FEED_CTE,
    LATEST_FORECASTS_CTE,
    MATCHED_RUNS_CTE,
    TRAILING_WEEK_WINDOW,
    exact_mean,
    to_wall_time,
)
from wattline.runtime import new_scratch_path
from wattline.schemas import PRICE_ROW
from wattline.sources.datasets import stream_dataset
from wattline.sources.tables import Table
from wattline.streaming import forecasts, loading, monitoring
from wattline.streaming.runner import StreamConfig


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving report files into a copy of the price table; return the inserted rows with their source paths."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, "spot_prices")
    prices_table = warehouse["spot_prices"]
    rejected_table = warehouse["rejected_files"]
    files_df = stream_dataset(spark, data_dir, "report_files")
    loading.ingest_reports(
        files_df, prices_table, rejected_table, *inputs.BACKFILL_DATE_RANGE, _run(spark)
    ).awaitTermination()
    return (
        prices_table.read().filter("path IS NOT NULL").select(*PRICE_ROW.names, "path")
    )


def stream_insert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new prices from the live feed into a copy of the price table; return the inserted rows with ``seq``."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, "spot_prices")
    prices_table = warehouse["spot_prices"]
    feed_df = stream_dataset(spark, data_dir, "price_feed")
    loading.insert_prices(
        feed_df, prices_table, warehouse["feed_quarantine"], _run(spark)
    ).awaitTermination()
    return prices_table.read().filter("seq IS NOT NULL").select(*PRICE_ROW.names, "seq")


STREAM_INSERT_PRICES_SQL = (
    f"WITH {VALIDATED_FEED_CTE} SELECT * EXCLUDE (seq), seq FROM new_rows"
)


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many of each day's 288 intervals the feed has delivered for every region."""
    counts_table = inputs.create_scratch_warehouse(spark, data_dir)[
        "daily_completeness"
    ]
    loading.track_completeness(
        stream_dataset(spark, data_dir, "price_feed"), counts_table, _run(spark)
    ).awaitTermination()
    return _read_table(counts_table).drop("slots", "off_grid")


STREAM_DAILY_COMPLETENESS_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT {to_wall_time("ts")}::DATE AS market_day, region, count(DISTINCT ts) AS intervals, 288 - intervals AS missing,
       intervals >= 288 AS is_complete
FROM accepted GROUP BY market_day, region
"""


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rolling seven-day mean and volatility, recomputing rows affected by late-arriving prices."""
    metrics_table = inputs.create_scratch_warehouse(spark, data_dir)["rolling_metrics"]
    prices_df = _read_price_stream(spark, data_dir)
    monitoring.maintain_rolling_metrics(
        prices_df, metrics_table, _run(spark)
    ).awaitTermination()
    return _read_table(metrics_table).drop("price")


STREAM_ROLLING_METRICS_SQL = f"""
SELECT region, ts, {exact_mean("price", 12, 4, "OVER week")} AS rolling_7d_avg,
       round(stddev_samp(price) OVER week, 4)::DECIMAL(13,4) AS rolling_7d_vol
FROM spot_prices WINDOW week AS {TRAILING_WEEK_WINDOW}
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each live price more than three standard deviations from its region's historical mean."""
    alerts_table = inputs.create_scratch_warehouse(spark, data_dir)["spike_alerts"]
    feed_df = stream_dataset(spark, data_dir, "price_feed")
    monitoring.raise_spike_alerts(
        feed_df, inputs.prices(spark, data_dir), alerts_table, _run(spark)
    ).awaitTermination()
    return _read_table(alerts_table)


STREAM_SPIKE_ALERTS_SQL = f"""
WITH {VALIDATED_FEED_CTE}, history AS (
    SELECT region, avg(price) AS level, stddev_samp(price) AS spread FROM spot_prices GROUP BY region
)
SELECT ts, region, seq, price, round((price - level) / nullif(spread, 0), 2)::DECIMAL(18,2) AS z_score
FROM first_rows JOIN history USING (region) WHERE abs(z_score) > 3
"""


def stream_negative_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's runs of consecutive negative prices, merging runs when a late row fills the gap."""
    spells_table = inputs.create_scratch_warehouse(spark, data_dir)["negative_spells"]
    monitoring.track_negative_spells(
        _read_price_stream(spark, data_dir), spells_table, _run(spark)
    ).awaitTermination()
    return _read_table(spells_table).drop("batch")


STREAM_NEGATIVE_SPELLS_SQL = NEGATIVE_PRICE_SPELLS_SQL


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live prices with an isolation forest trained once on the stored history."""
    scores_table = inputs.create_scratch_warehouse(spark, data_dir)["live_scores"]
    feed_df = stream_dataset(spark, data_dir, "price_feed")
    monitoring.score_anomalies(
        feed_df, inputs.prices(spark, data_dir), scores_table, _run(spark)
    ).awaitTermination()
    return _read_table(scores_table)


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecast for each interval, regardless of the order in which runs arrive."""
    forecast_table = inputs.create_scratch_warehouse(spark, data_dir)["price_forecast"]
    forecasts.upsert_forecasts(
        stream_dataset(spark, data_dir, "forecast_runs"), forecast_table, _run(spark)
    ).awaitTermination()
    return _read_table(forecast_table)


STREAM_FORECAST_UPSERT_SQL = (
    f"WITH {LATEST_FORECASTS_CTE} SELECT * FROM latest_forecasts"
)


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each forecast run's mean absolute error by joining the forecast stream with the price stream."""
    errors_table = inputs.create_scratch_warehouse(spark, data_dir)["forecast_errors"]
    runs_df = stream_dataset(spark, data_dir, "forecast_runs")
    forecasts.track_forecast_error(
        runs_df, _read_price_stream(spark, data_dir), errors_table, _run(spark)
    ).awaitTermination()
    return _read_table(errors_table).drop("error_total", "batch")


STREAM_FORECAST_ERROR_SQL = f"""
WITH {MATCHED_RUNS_CTE}
SELECT region, run_ts, count(*) AS matched_rows, avg(error) AS mae, max(ts) AS last_ts
FROM matched_runs GROUP BY region, run_ts
"""


def _run(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "stream"))


def _read_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "spot_prices")


def _read_table(table: Table) -> DataFrame:
    return table.read().select(table.layout.schema.names)
