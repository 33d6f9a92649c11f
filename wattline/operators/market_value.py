"""Aggregations that relate prices to demand and available supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattline.functions.market_time import market_day
from wattline.functions.numbers import exact_mean
from wattline.market import HOUR, SLOT
from wattline.operators.profiles import MEAN_PRICE
from wattline.operators.spikes import is_spike, with_z_scores

MARGIN_STEP = 10


def compute_demand_weighted_prices(prices_df: DataFrame) -> DataFrame:
    """Compute total energy cost, demand-weighted price per MWh and unweighted mean price per region and day.

    Only rows with a price and positive demand are included, each representing one five-minute slot. The weighted price
    exceeds the mean when high prices coincide with high demand.
    """
    slots_per_hour = F.lit(HOUR // SLOT)
    weighted_sum = F.sum(F.col("price") * F.col("demand")).cast("decimal(24,5)")
    return (
        prices_df.filter("price IS NOT NULL AND demand > 0")
        .groupBy("region", market_day("ts").alias("market_day"))
        .agg(
            F.count("*").alias("intervals"),
            exact_mean(F.sum("demand"), slots_per_hour, DecimalType(18, 3)).alias(
                "energy_mwh"
            ),
            exact_mean(weighted_sum, slots_per_hour, DecimalType(20, 2)).alias(
                "energy_cost"
            ),
            exact_mean(weighted_sum, F.sum("demand"), MEAN_PRICE).alias(
                "weighted_price"
            ),
            exact_mean(F.sum("price"), F.count("*"), MEAN_PRICE).alias("avg_price"),
        )
    )


def aggregate_by_supply_margin(
    prices_df: DataFrame, bucket_width: int = MARGIN_STEP
) -> DataFrame:
    """Aggregate prices and spike counts by region and supply margin bucket.

    ``margin_pct`` is available generation in excess of demand as a percentage of demand, rounded down to a multiple of
    ``bucket_width``. All shortfalls fall in a single negative bucket, and margins are capped at 100.
    """
    surplus = F.col("available_gen") - F.col("demand")
    margin_pct = (
        F.call_function("div", 100 * surplus, bucket_width * F.col("demand"))
        * bucket_width
    )
    bucket = F.when(surplus < 0, -bucket_width).otherwise(
        F.least(margin_pct, F.lit(100))
    )
    return (
        with_z_scores(prices_df)
        .filter("price IS NOT NULL AND available_gen IS NOT NULL AND demand > 0")
        .groupBy("region", bucket.cast("int").alias("margin_pct"))
        .agg(
            F.count("*").alias("intervals"),
            exact_mean(F.sum("price"), F.count("*"), MEAN_PRICE).alias("avg_price"),
            F.max("price").alias("max_price"),
            F.count_if(is_spike()).alias("spikes"),
        )
    )
