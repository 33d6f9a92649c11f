"""Queries that detect anomalous combinations of price and demand using isolation forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import anomalies
from wattline.operators.regional_anomalies import flag_anomalies_by_region
from wattline.operators.spikes import filter_spikes, with_z_scores
from wattline.plans import inputs
from wattline.runtime import run_concurrently

_ROW_COLUMNS = ("region", "ts", "price", "demand")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize price and demand across the whole market to produce the isolation forest's input features."""
    return anomalies.standardize(inputs.prices(spark, data_dir))


STANDARDIZE_FEATURES_SQL = """
SELECT region, ts,
       coalesce((price - avg(price) OVER ()) / nullif(stddev_pop(price) OVER (), 0), 0) AS price_scaled,
       coalesce((demand - avg(demand) OVER ()) / nullif(stddev_pop(demand) OVER (), 0), 0) AS demand_scaled
FROM spot_prices WHERE price IS NOT NULL AND demand IS NOT NULL
"""


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the market-wide isolation forest and return one row per tree node."""
    prices = inputs.prices(spark, data_dir)
    scaling = anomalies.learn_scaling(prices)
    return anomalies.forest_nodes(anomalies.sample_pool(prices, scaling), scaling)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every interval with the market-wide isolation forest and flag the most anomalous 5%."""
    prices = inputs.prices(spark, data_dir).select(*_ROW_COLUMNS)
    return anomalies.learn_model(prices).flag(prices)


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of intervals flagged by the market-wide isolation forest, per region and overall."""
    return anomalies.anomaly_rate(flag_anomalies(spark, data_dir))


def approx_anomaly_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roughly the most anomalous 5% of complete cases, using an approximate quantile as the cutoff."""
    prices = anomalies.complete_cases(
        inputs.prices(spark, data_dir).select(*_ROW_COLUMNS)
    )
    model = anomalies.learn_model(prices, exact=False)
    cutoff = F.lit(model.cutoff).cast("double").alias("cutoff")
    return model.flag(prices).select(*_ROW_COLUMNS, "raw_score", cutoff, "is_anomaly")


def regional_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every interval with a per-region isolation forest and flag the most anomalous 5% in each region."""
    return flag_anomalies_by_region(inputs.prices(spark, data_dir))


def anomaly_spike_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each z-score spike is also flagged by the market-wide isolation forest."""
    prices = inputs.prices(spark, data_dir).select(*_ROW_COLUMNS)
    model, spikes = run_concurrently(
        spark,
        lambda: anomalies.learn_model(prices),
        lambda: filter_spikes(with_z_scores(prices)),
    )
    return model.flag(spikes).select(
        "region", "ts", "price", "z_score", "anomaly_score", "is_anomaly"
    )
