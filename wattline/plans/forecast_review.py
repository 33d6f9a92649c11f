"""Queries that store forecasts and evaluate stored forecasts and raw model output against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import forecast_review
from wattline.plans import inputs
from wattline.plans.sql_parts import LATEST_FORECASTS_CTE, MATCHED_RUNS_CTE
from wattline.schemas import PRICE_FORECAST
from wattline.sources.datasets import read_dataset


def upsert_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert model output into a copy of the forecast table, as if applying each run in order, and return the table.

    The last write wins, even if the stored row is from a later run. Rows outside all new forecast horizons are kept.
    """
    forecast_table = inputs.create_scratch_warehouse(spark, data_dir, "price_forecast")[
        "price_forecast"
    ]
    forecast_table.upsert(
        forecast_review.latest_forecasts(read_dataset(spark, data_dir, "forecast_runs"))
    )
    return forecast_table.read().select(PRICE_FORECAST.names)


UPSERT_FORECAST_RUNS_SQL = f"""
WITH {LATEST_FORECASTS_CTE}
SELECT * FROM latest_forecasts
UNION ALL BY NAME SELECT * FROM price_forecast ANTI JOIN latest_forecasts USING (ds, region)
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE, bias and prediction interval coverage of the stored forecasts per region."""
    return forecast_review.accuracy(
        read_dataset(spark, data_dir, "price_forecast"), inputs.prices(spark, data_dir)
    )


FORECAST_ACCURACY_SQL = """
SELECT forecast.region, count(*) AS forecast_rows, count(yhat - price) AS matched_rows,
       avg(abs(yhat - price)) AS mae, avg(yhat - price) AS bias,
       avg((price BETWEEN yhat_lower AND yhat_upper)::INTEGER)
           FILTER (yhat IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL) AS coverage
FROM price_forecast AS forecast LEFT JOIN spot_prices ON ts = ds AND spot_prices.region = forecast.region
GROUP BY forecast.region
"""


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of raw model output by region and forecast lead time in days."""
    return forecast_review.error_by_lead(
        read_dataset(spark, data_dir, "forecast_runs"), inputs.prices(spark, data_dir)
    )


FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH {MATCHED_RUNS_CTE}
SELECT region, floor((epoch(ts) - epoch(run_ts)) / 86400)::INTEGER AS lead_day, count(*) AS matched_rows,
       count(DISTINCT run_ts) AS runs, avg(error) AS mae
FROM matched_runs GROUP BY region, lead_day
"""


def forecast_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actual prices that fell outside the stored forecast's prediction interval."""
    forecasts = read_dataset(spark, data_dir, "price_forecast")
    return forecast_review.band_breaches(forecasts, inputs.prices(spark, data_dir))


FORECAST_BAND_BREACHES_SQL = """
SELECT forecast.region, ds, price, if(price < yhat_lower, 'below', 'above') AS side,
       if(side = 'below', yhat_lower - price, price - yhat_upper)::DECIMAL(13,4) AS excess, run_ts
FROM price_forecast AS forecast JOIN spot_prices ON ts = ds AND spot_prices.region = forecast.region
WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AND price NOT BETWEEN yhat_lower AND yhat_upper
"""
