"""Queries that compute rolling, peak and calendar metrics from the stored prices."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from wattline.jobs.analytics import build_analytics
from wattline.market import MARKET_ZONE
from wattline.operators import profiles, rolling
from wattline.operators.feed import deduplicate_feed, filter_new_keys
from wattline.plans import inputs
from wattline.plans.sql_parts import (
    VALIDATED_FEED_CTE,
    LOCAL_PRICES_CTE,
    TRAILING_WEEK_WINDOW,
    exact_mean,
)
from wattline.runtime import reliable_checkpoint, new_scratch_path
from wattline.schemas import PRICE_ANALYTICS, extend_schema
from wattline.sources.tables import Table
from wattline.sources.warehouse import ANALYTICS

FIRST_RUN_UNTIL = datetime(2026, 5, 29, tzinfo=MARKET_ZONE)
SECOND_RUN_FROM = datetime(2026, 5, 20, tzinfo=MARKET_ZONE)


def rolling_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day mean price and volatility for every interval and region."""
    return rolling.rolling_metrics(inputs.prices(spark, data_dir))


ROLLING_PRICE_METRICS_SQL = f"""
SELECT region, ts, count(price) OVER week AS frame_rows, avg(price) OVER week AS rolling_7d_avg,
       stddev_samp(price) OVER week AS rolling_7d_vol
FROM spot_prices WINDOW week AS {TRAILING_WEEK_WINDOW}
"""


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against the trailing seven-day mean and volatility, so later intervals never change the result."""
    return rolling.rolling_spikes(inputs.prices(spark, data_dir))


ROLLING_SPIKES_SQL = f"""
SELECT region, ts, price, count(price) OVER week AS frame_rows,
       round((price - avg(price) OVER week) / nullif(stddev_samp(price) OVER week, 0), 2)::DECIMAL(10,2) AS z_score
FROM spot_prices WINDOW week AS {TRAILING_WEEK_WINDOW} QUALIFY abs(z_score) > 3
"""


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the rolling means that new and late-arriving feed rows would insert or update."""
    prices = inputs.prices(spark, data_dir)
    deduplicated_feed = reliable_checkpoint(
        deduplicate_feed(inputs.feed(spark, data_dir)).select("ts", "region", "price")
    )
    return rolling.restatements(
        prices, reliable_checkpoint(filter_new_keys(deduplicated_feed, prices))
    )


LATE_ROW_RESTATEMENT_SQL = f"""
WITH {VALIDATED_FEED_CTE}, before AS (
    SELECT region, ts, id, {exact_mean("price", 12, 4, "OVER week")} AS old_avg
    FROM spot_prices WINDOW week AS {TRAILING_WEEK_WINDOW}
), after AS (
    SELECT region, ts, {exact_mean("price", 12, 4, "OVER week")} AS new_avg
    FROM (SELECT region, ts, price FROM spot_prices UNION ALL SELECT region, ts, price FROM new_rows)
    WINDOW week AS {TRAILING_WEEK_WINDOW}
)
SELECT region, ts, if(id IS NULL, 'inserted', 'restated') AS change, old_avg, new_avg
FROM after LEFT JOIN before USING (region, ts) WHERE id IS NULL OR old_avg IS DISTINCT FROM new_avg
"""


def peak_period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every interval as peak or off-peak and add its region's mean price for that month and period."""
    with_period_avg = profiles.with_peak_average(inputs.prices(spark, data_dir))
    return with_period_avg.select(
        "region", "ts", "market_month", "is_peak", "peak_period_avg"
    )


PEAK_PERIOD_AVERAGE_SQL = f"""
WITH {LOCAL_PRICES_CTE}
SELECT region, ts, market_month, is_peak, {exact_mean("price", 12, 4, "OVER period")} AS peak_period_avg
FROM local_prices WINDOW period AS (PARTITION BY region, market_month, is_peak)
"""


def monthly_peak_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between peak and off-peak mean prices per region and month."""
    return profiles.monthly_peak_spread(inputs.prices(spark, data_dir))


MONTHLY_PEAK_SPREAD_SQL = f"""
WITH {LOCAL_PRICES_CTE}
SELECT region, market_month, count(price) FILTER (is_peak) AS peak_rows,
       count(price) FILTER (NOT is_peak) AS offpeak_rows,
       {exact_mean("price", 12, 4, "FILTER (is_peak)")} AS peak_avg,
       {exact_mean("price", 12, 4, "FILTER (NOT is_peak)")} AS offpeak_avg,
       peak_avg - offpeak_avg AS spread
FROM local_prices GROUP BY region, market_month
"""


def weekly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean price and demand by day of week and hour of day, in market time."""
    return profiles.weekly_profile(inputs.prices(spark, data_dir))


WEEKLY_PRICE_PROFILE_SQL = f"""
WITH {LOCAL_PRICES_CTE}
SELECT region, isodow(wall)::INTEGER AS day_of_week, hour(wall)::INTEGER AS hour_of_day, count(*) AS row_count,
       {exact_mean("price", 12, 4)} AS avg_price, {exact_mean("demand", 13, 4)} AS avg_demand,
       count(*) FILTER (price < 0) AS negative_rows
FROM local_prices GROUP BY region, day_of_week, hour_of_day
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven price percentiles per region and month, to show the tails that a mean hides."""
    return profiles.monthly_quantiles(inputs.prices(spark, data_dir))


def build_price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rolling, peak and anomaly metrics for the full history to a new analytics table and return it."""
    analytics_table = inputs.create_scratch_warehouse(spark, data_dir)[
        "price_analytics"
    ]
    build_analytics(inputs.prices(spark, data_dir), analytics_table)
    return analytics_table.read().select(PRICE_ANALYTICS.names)


def upsert_price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two runs of the rolling metrics into one table and show which run last wrote each row.

    The first run reads the history before ``FIRST_RUN_UNTIL``. The second simulates a run after old rows have been
    purged and reads only rows from ``SECOND_RUN_FROM`` onwards.
    """
    schema = extend_schema(
        PRICE_ANALYTICS[: PRICE_ANALYTICS.names.index("is_peak")], run_no=IntegerType()
    )
    table = Table(
        spark, new_scratch_path(spark, "analytics"), replace(ANALYTICS, schema=schema)
    )
    prices = inputs.prices(spark, data_dir).select("ts", "region", "price", "demand")
    for run_no, run_filter in enumerate(
        [F.col("ts") < FIRST_RUN_UNTIL, F.col("ts") >= SECOND_RUN_FROM], start=1
    ):
        table.upsert(
            rolling.with_rolling_metrics(prices.filter(run_filter)).withColumn(
                "run_no", F.lit(run_no)
            )
        )
    return table.read().select(schema.names)


UPSERT_PRICE_ANALYTICS_SQL = f"""
WITH seen AS (
    SELECT *, 1 AS run_no FROM spot_prices WHERE ts < TIMESTAMPTZ '2026-05-29 00:00:00+10'
    UNION ALL SELECT *, 2 FROM spot_prices WHERE ts >= TIMESTAMPTZ '2026-05-20 00:00:00+10'
)
SELECT ts, region, price::DECIMAL(10,4) AS price, demand::DECIMAL(12,4) AS demand,
       {exact_mean("price", 10, 4, "OVER week")} AS rolling_7d_avg,
       round(stddev_samp(price) OVER week, 4)::DECIMAL(10,4) AS rolling_7d_vol, run_no
FROM seen
WINDOW week AS (PARTITION BY run_no, region ORDER BY epoch_us(ts) RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)
QUALIFY run_no = max(run_no) OVER (PARTITION BY ts, region)
"""
