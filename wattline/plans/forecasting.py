"""Queries that fit, backtest and forecast with each region's seasonal price model."""

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs import forecast as forecast_job
from wattline.operators import backtests, forecasting, series
from wattline.plans import inputs
from wattline.plans.sql_parts import to_wall_time
from wattline.schemas import PRICE_FORECAST

_SERIES_CTE = f"""
series AS (SELECT region, ts, {to_wall_time("ts")} AS ds, price::DOUBLE AS y FROM spot_prices WHERE price IS NOT NULL)"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's price count, time range and whether it has enough rows for a backtest."""
    return series.describe_extents(_load_price_series(spark, data_dir))


SERIES_EXTENT_SQL = f"""
WITH {_SERIES_CTE}
SELECT region, count(*) AS row_count, min(ds) AS first_ds, max(ds) AS last_ds, count(*) >= 4032 AS can_backtest
FROM series GROUP BY region
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's series into a training set and a holdout set of its last seven days."""
    return series.add_holdout_split(_load_price_series(spark, data_dir))


HOLDOUT_SPLIT_SQL = f"""
WITH {_SERIES_CTE}
SELECT region, ds, y, max(ds) OVER (PARTITION BY region) - INTERVAL 168 HOUR AS cutoff, ds > cutoff AS is_holdout
FROM series
"""


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for every priced interval: scaled time and price, trend segment and Fourier terms."""
    return series.build_seasonal_features(_load_price_series(spark, data_dir))


SEASONAL_FEATURES_SQL = f"""
WITH {_SERIES_CTE}, placed AS (
    SELECT *, row_number() OVER (own ORDER BY ts) - 1 AS place, count(*) OVER own AS n,
           (epoch_us(ts) - min(epoch_us(ts)) OVER own) / (max(epoch_us(ts)) OVER own - min(epoch_us(ts)) OVER own) AS t,
           coalesce(y / nullif(max(abs(y)) OVER own, 0), 0) AS y_scaled
    FROM series WINDOW own AS (PARTITION BY region)
), changepoints AS (
    SELECT region, j, round(j * reach / least(25, reach))::BIGINT AS place
    FROM (SELECT *, unnest(generate_series(1, least(25, reach))) AS j
          FROM (SELECT DISTINCT region, 4 * n // 5 - 1 AS reach FROM placed))
)
SELECT region, ts, t, y_scaled, count(j) OVER (PARTITION BY region ORDER BY ts)::INTEGER AS trend_segment,
       flatten([[round(sin(angle), 4), round(cos(angle), 4)]
                FOR angle IN [2 * pi() * turns * (epoch(ds) % 604800) / 604800 FOR turns IN [7, 14, 21, 28, 1, 2, 3]]
       ])::DECIMAL(5,4)[] AS waves
FROM placed LEFT JOIN changepoints USING (region, place) WHERE n > 1
"""


def seasonal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's piecewise-linear trend and multiplicative daily and weekly seasonality; return coefficients."""
    return forecasting.fit_history(_load_price_series(spark, data_dir)).drop(
        "first_at", "last_at", "converged"
    )


def price_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every historical price into trend, daily seasonality, weekly seasonality and residual."""
    history = _load_price_series(spark, data_dir)
    return forecasting.decompose(history, forecasting.fit_history(history))


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the 2,016 intervals of each region's next forecast horizon, formatted for an external model."""
    return forecasting.forecast_slots(_load_price_series(spark, data_dir))


FUTURE_GRID_SQL = f"""
WITH {_SERIES_CTE}, steps AS (
    SELECT region, max(ds) AS last_ds, unnest(generate_series(1, 2016))::INTEGER AS step
    FROM series GROUP BY region HAVING count(*) > 1
)
SELECT region, step, last_ds + step * INTERVAL 5 MINUTE AS ds FROM steps
"""


def forecast_with_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next 2,016 five-minute prices, with trend, seasonality and a 95% prediction interval."""
    return forecasting.forecast(
        forecasting.fit_history(_load_price_series(spark, data_dir))
    )


def forecast_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and forecast every region, upsert into a copy of the forecast table, and return the table."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir, "price_forecast")
    forecast_table = warehouse["price_forecast"]
    backtest_table = warehouse["forecast_backtests"]
    forecast_job.forecast_and_store(
        inputs.prices(spark, data_dir),
        forecast_table,
        backtest_table,
        run_ts=inputs.RUN_TS,
    )
    return forecast_table.read().select(PRICE_FORECAST.names)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's forecast error on its last seven days, which are held out from training."""
    return backtests.holdout_backtest(_load_price_series(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every holdout price the backtest scores, with its forecast and prediction interval, for error analysis."""
    return backtests.holdout_detail(_load_price_series(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's forecast skill: the model's error reduction relative to the weekly naive baseline."""
    return backtests.compute_forecast_skill(_load_price_series(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven-day backtest at weekly origins to show how stable error and prediction interval coverage are."""
    return backtests.rolling_origin_backtest(_load_price_series(spark, data_dir))


def weekly_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of repeating last week's prices, the naive baseline that the model should beat."""
    return backtests.weekly_naive_backtest(_load_price_series(spark, data_dir))


WEEKLY_NAIVE_BACKTEST_SQL = f"""
WITH {_SERIES_CTE}, holdout AS (
    SELECT * FROM series WINDOW own AS (PARTITION BY region)
    QUALIFY count(*) OVER own >= 4032 AND ds > max(ds) OVER own - INTERVAL 168 HOUR
)
SELECT holdout.region, count(*) AS holdout_rows, count(earlier.y) AS matched_rows,
       avg(abs(holdout.y - earlier.y)) AS mae
FROM holdout
LEFT JOIN series AS earlier ON earlier.region = holdout.region AND earlier.ds = holdout.ds - INTERVAL 168 HOUR
GROUP BY holdout.region
"""


def _load_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.to_price_series(inputs.prices(spark, data_dir))
