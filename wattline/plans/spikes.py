"""Queries on price spikes: prices more than three standard deviations from their region's mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import round_to_decimal
from wattline.operators import spikes
from wattline.plans import inputs
from wattline.plans.sql_parts import SPIKES_CTE
from wattline.runtime import reliable_checkpoint


def region_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's price statistics over the full history, the baseline for spike detection."""
    return spikes.compute_region_price_stats(inputs.prices(spark, data_dir))


REGION_PRICE_STATS_SQL = """
SELECT region, count(*) AS row_count, count(price) AS priced_rows, avg(price) AS mean_price,
       stddev_samp(price) AS std_price, min(price) AS min_price, max(price) AS max_price
FROM spot_prices GROUP BY region
"""


def price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interval's z-score within its region, for filtering at any threshold."""
    scored_df = spikes.with_z_scores(inputs.prices(spark, data_dir))
    return scored_df.select(
        "region",
        "ts",
        "price",
        round_to_decimal(F.col("z"), spikes.Z_SCORE_TYPE).alias("z_score"),
    )


PRICE_ZSCORES_SQL = f"WITH {SPIKES_CTE} SELECT * FROM scored"


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval with an upward or downward price spike."""
    return spikes.price_spikes(inputs.prices(spark, data_dir))


PRICE_SPIKES_SQL = f"WITH {SPIKES_CTE} SELECT * FROM spikes"


def top_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 largest spikes of the whole market, and how many more there are."""
    return spikes.top_spikes(reliable_checkpoint(price_spikes(spark, data_dir)))


TOP_SPIKES_SQL = f"""
WITH {SPIKES_CTE}
SELECT row_number() OVER (ORDER BY abs(z_score) DESC, region, ts)::INTEGER AS spike_rank, *,
       greatest(count(*) OVER () - 50, 0) AS omitted
FROM spikes QUALIFY spike_rank <= 50
"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spikes into episodes, each with its start, end and most extreme price."""
    return spikes.find_spike_episodes(price_spikes(spark, data_dir))


SPIKE_EPISODES_SQL = f"""
WITH {SPIKES_CTE}, marked AS (
    SELECT *, if(z_score > 0, 'up', 'down') AS direction,
           epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY region, z_score > 0 ORDER BY ts) > 300 AS opens
    FROM spikes
)
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, direction, count(*) AS intervals,
       if(direction = 'up', max(price), min(price)) AS extreme_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region, direction ORDER BY ts) AS episode FROM marked)
GROUP BY region, direction, episode
"""


def coincident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide events: the intervals in which multiple regions spike simultaneously."""
    return spikes.find_coincident_spikes(inputs.prices(spark, data_dir))


COINCIDENT_SPIKES_SQL = f"""
WITH {SPIKES_CTE}
SELECT ts, count(*) FILTER (abs(z_score) > 3) AS spiking_regions, count(price) AS priced_regions,
       first(region ORDER BY abs(z_score) DESC NULLS LAST, region) AS top_region,
       first(z_score ORDER BY abs(z_score) DESC NULLS LAST, region) AS top_z_score
FROM scored GROUP BY ts HAVING spiking_regions > 1
"""
