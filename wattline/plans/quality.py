"""Data quality queries on the completeness and plausibility of the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs.validate import validate
from wattline.operators import quality
from wattline.operators.region_audit import audit_regions
from wattline.plans import inputs
from wattline.plans.sql_parts import LOCAL_PRICES_CTE, SPIKES_CTE, exact_mean
from wattline.runtime import new_scratch_path
from wattline.sources.datasets import read_dataset


def daily_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per region and market day."""
    return quality.count_daily_intervals(inputs.prices(spark, data_dir))


DAILY_INTERVAL_COUNTS_SQL = f"""
WITH {LOCAL_PRICES_CTE} SELECT market_day, region, count(*) AS row_count FROM local_prices GROUP BY ALL
"""


def fully_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market days that are complete in every region and need no further loading."""
    return quality.find_fully_loaded_days(
        inputs.prices(spark, data_dir), inputs.region_count(spark, data_dir)
    )


FULLY_LOADED_DAYS_SQL = f"""
SELECT market_day, count(*) AS regions, min(row_count) AS min_rows, sum(row_count)::BIGINT AS total_rows
FROM ({DAILY_INTERVAL_COUNTS_SQL})
GROUP BY market_day HAVING regions = (SELECT count(*) FROM market_regions) AND min_rows >= 288
"""


def audit_configured_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backfill day is complete for the configured region codes and whether a load would skip it."""
    regions_df = read_dataset(spark, data_dir, "market_regions")
    return audit_regions(
        inputs.prices(spark, data_dir), regions_df, *inputs.BACKFILL_DATE_RANGE
    ).days


AUDIT_CONFIGURED_REGIONS_SQL = f"""
WITH {LOCAL_PRICES_CTE}, counts AS (
    SELECT market_day, region, count(*) AS n, region IN (SELECT region FROM market_regions) AS listed
    FROM local_prices GROUP BY market_day, region
)
SELECT market_day, count(*) FILTER (listed AND n >= 288) AS complete_regions,
       count(*) FILTER (listed AND n < 288) AS short_regions,
       (SELECT count(*) FROM market_regions) - count(*) FILTER (listed) AS absent_regions,
       count(*) FILTER (NOT listed) AS unlisted_regions,
       complete_regions = (SELECT count(*) FROM market_regions) AS is_complete,
       count(n) = (SELECT count(*) FROM market_regions) AND coalesce(min(n), 0) >= 288 AS is_skipped
FROM (SELECT DATE '2026-05-01' + range::INT AS market_day FROM range(31)) LEFT JOIN counts USING (market_day)
GROUP BY market_day
"""


def null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null prices per region, omitting regions that have none."""
    return quality.null_prices(
        quality.compute_quality_stats(
            inputs.prices(spark, data_dir).filter("price IS NULL")
        )
    )


NULL_PRICES_SQL = "SELECT region, count(*) AS null_count FROM spot_prices WHERE price IS NULL GROUP BY region"


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a region has rows, but not exactly 288."""
    return quality.missing_intervals(daily_interval_counts(spark, data_dir))


MISSING_INTERVALS_SQL = f"SELECT *, 288 - row_count AS missing FROM ({DAILY_INTERVAL_COUNTS_SQL}) WHERE missing != 0"


def missing_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of every gap in each region's time series, so that it can be backfilled."""
    return quality.find_interval_gaps(inputs.prices(spark, data_dir))


MISSING_SLOT_RUNS_SQL = """
SELECT region, earlier + INTERVAL 5 MINUTE AS gap_start, ts - INTERVAL 5 MINUTE AS gap_end,
       (epoch_us(ts) - epoch_us(earlier)) // 300000000 - 1 AS missing_slots
FROM (
    SELECT region, ts, lag(ts) OVER (PARTITION BY region ORDER BY ts) AS earlier
    FROM spot_prices WHERE epoch_us(ts) % 300000000 = 0
)
WHERE missing_slots > 0
"""


def negative_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range and mean of each region's negative prices, which are valid but worth reviewing."""
    return quality.negative_prices(
        quality.compute_quality_stats(
            inputs.prices(spark, data_dir).filter("price < 0")
        )
    )


NEGATIVE_PRICES_SQL = f"""
SELECT region, count(*) AS occurrences, min(price) AS min_price, max(price) AS max_price,
       {exact_mean("price", 10, 2)} AS avg_price
FROM spot_prices WHERE price < 0 GROUP BY region
"""


def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive negative prices in the stored history, with its length and minimum price."""
    return quality.negative_spells(inputs.prices(spark, data_dir))


NEGATIVE_PRICE_SPELLS_SQL = """
WITH marked AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY region ORDER BY ts) > 300 AS opens
    FROM spot_prices WHERE price < 0
)
SELECT region, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS intervals, min(price) AS min_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region ORDER BY ts) AS spell FROM marked)
GROUP BY region, spell
"""


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all four data quality checks per region and day, including days without data."""
    return quality.build_daily_scorecard(inputs.prices(spark, data_dir))


DAILY_QUALITY_SCORECARD_SQL = f"""
WITH {LOCAL_PRICES_CTE}, {SPIKES_CTE}, calendar AS (
    SELECT region, unnest(generate_series(min(market_day), max(market_day), INTERVAL 1 DAY))::DATE AS market_day
    FROM local_prices GROUP BY region
)
SELECT region, market_day, count(id) AS row_count, 288 - count(id) AS missing,
       count(id) - count(local_prices.price) AS null_prices,
       count(*) FILTER (local_prices.price < 0) AS negative_prices, count(z_score) AS spikes
FROM calendar LEFT JOIN local_prices USING (region, market_day) LEFT JOIN spikes USING (region, ts)
GROUP BY region, market_day
"""


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks, write the detailed report, and return each check's status."""
    return validate(
        inputs.prices(spark, data_dir), new_scratch_path(spark, "validation")
    ).summary.drop("run_ts")


VALIDATE_PRICES_SQL = f"""
WITH {SPIKES_CTE}, grades(check_name, status, findings, regions, missing_slots) AS (
    SELECT 'null_prices', if(count(*) > 0, 'FAIL', 'OK'), count(*), count(DISTINCT region), NULL::BIGINT
    FROM spot_prices WHERE price IS NULL
    UNION ALL
    SELECT 'missing_intervals', if(count(*) > 0, 'WARN', 'OK'), count(*), count(DISTINCT region),
           coalesce(sum(missing), 0)::BIGINT
    FROM ({MISSING_INTERVALS_SQL})
    UNION ALL SELECT 'price_spikes', if(count(*) > 0, 'WARN', 'OK'), count(*), count(DISTINCT region), NULL FROM spikes
    UNION ALL SELECT 'negative_prices', 'INFO', count(*), count(DISTINCT region), NULL FROM spot_prices WHERE price < 0
)
SELECT *, (SELECT count(*) FROM spot_prices) AS table_rows FROM grades WHERE EXISTS (FROM spot_prices)
UNION ALL SELECT 'empty_table', 'WARN', 0, 0, NULL, 0 WHERE NOT EXISTS (FROM spot_prices)
"""
