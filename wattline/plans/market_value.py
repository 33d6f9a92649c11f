"""Queries that relate prices to demand and available supply."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import market_value
from wattline.plans import inputs
from wattline.plans.sql_parts import (
    LOCAL_PRICES_CTE,
    SPIKES_CTE,
    exact_mean,
    exact_ratio,
)


def demand_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total energy, energy cost and demand-weighted price per region and market day."""
    return market_value.compute_demand_weighted_prices(inputs.prices(spark, data_dir))


DEMAND_WEIGHTED_PRICES_SQL = f"""
WITH {LOCAL_PRICES_CTE}
SELECT region, market_day, count(*) AS intervals,
       {exact_ratio("sum(demand)", "12", 18, 3)} AS energy_mwh,
       {exact_ratio("sum(price::DECIMAL(20,2) * demand)", "12", 20, 2)} AS energy_cost,
       {exact_ratio("sum(price::DECIMAL(20,2) * demand)", "sum(demand)", 12, 4)} AS weighted_price,
       {exact_mean("price", 12, 4)} AS avg_price
FROM local_prices WHERE price IS NOT NULL AND demand > 0 GROUP BY region, market_day
"""


def supply_margin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and spikes by region and supply margin bucket, to distinguish scarcity from other causes."""
    return market_value.aggregate_by_supply_margin(inputs.prices(spark, data_dir))


SUPPLY_MARGIN_PRICES_SQL = f"""
WITH {SPIKES_CTE}
SELECT region,
       if(available_gen < demand, -10,
          least(((available_gen - demand) * 10000)::BIGINT // (demand * 1000)::BIGINT * 10, 100))::INT AS margin_pct,
       count(*) AS intervals, {exact_mean("price", 12, 4)} AS avg_price, max(price) AS max_price,
       count(z_score) AS spikes
FROM spot_prices LEFT JOIN spikes USING (region, ts, price)
WHERE price IS NOT NULL AND available_gen IS NOT NULL AND demand > 0 GROUP BY region, margin_pct
"""
