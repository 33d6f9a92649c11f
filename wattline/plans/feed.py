"""Queries that parse the live feed, quarantine invalid rows and reconcile overlapping runs."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import feed
from wattline.plans import inputs
from wattline.plans.sql_parts import VALIDATED_FEED_CTE
from wattline.runtime import build_count_pushdown_session
from wattline.schemas import PRICE_ROW


def type_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed price rows, dropping intervention runs and rows that fail price table validation."""
    return feed.parse_valid_rows(inputs.feed(spark, data_dir))


TYPE_FEED_ROWS_SQL = f"WITH {VALIDATED_FEED_CTE} SELECT * FROM accepted"


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that fail price table validation and return the rejection reason for each."""
    quarantine_table = inputs.create_scratch_warehouse(spark, data_dir)[
        "feed_quarantine"
    ]
    quarantine_table.insert_absent(
        feed.filter_rejected_rows(feed.validate_feed(inputs.feed(spark, data_dir)))
    )
    return quarantine_table.read().select("seq", "violation", "bad_value")


FEED_VIOLATIONS_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT DISTINCT seq, violation,
       CASE violation WHEN 'ts' THEN interval_datetime WHEN 'region' THEN regionid WHEN 'price' THEN rrp
                      WHEN 'demand' THEN totaldemand ELSE availablegeneration END AS bad_value
FROM checked WHERE violation IS NOT NULL
"""


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by interval and region, keeping the first valid row delivered."""
    return feed.deduplicate_feed(inputs.feed(spark, data_dir)).select(
        *PRICE_ROW.names, "seq"
    )


DEDUPE_FIRST_WINS_SQL = (
    f"WITH {VALIDATED_FEED_CTE} SELECT * EXCLUDE (seq), seq FROM first_rows"
)


def insert_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new intervals into a copy of the price table and return it with those flagged ``is_new``."""
    prices_table = inputs.create_scratch_warehouse(spark, data_dir, "spot_prices")[
        "spot_prices"
    ]
    prices_table.insert_absent(feed.deduplicate_feed(inputs.feed(spark, data_dir)))
    return prices_table.read().selectExpr(*PRICE_ROW.names, "seq IS NOT NULL AS is_new")


INSERT_NEW_PRICES_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT ts, region, price, demand, available_gen, false AS is_new FROM spot_prices
UNION ALL SELECT ts, region, price, demand, available_gen, true FROM new_rows
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (interval, region) keys that appear more than once in the feed."""
    return feed.find_duplicate_deliveries(inputs.feed(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT ts, region, count(*) AS row_count, count(DISTINCT seq) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM typed WHERE ts IS NOT NULL AND region IS NOT NULL GROUP BY ts, region HAVING count(*) > 1
"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interval's first and latest price to measure the error from keeping the first projection."""
    row_count = inputs.feed(build_count_pushdown_session(spark), data_dir).count()
    return feed.find_price_revisions(type_feed_rows(spark, data_dir), row_count)


PRICE_REVISIONS_SQL = f"""
WITH {VALIDATED_FEED_CTE}
SELECT ts, region, count(DISTINCT seq) AS versions, arg_min(price, seq) AS first_price,
       arg_max(price, seq) AS last_price, min(price) AS min_price, max(price) AS max_price,
       last_price - first_price AS revision
FROM accepted GROUP BY ts, region HAVING versions > 1
"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that the feed has since corrected, which an insert-only load never updates."""
    return feed.find_ignored_corrections(
        type_feed_rows(spark, data_dir), inputs.prices(spark, data_dir)
    )


IGNORED_CORRECTIONS_SQL = f"""
WITH {VALIDATED_FEED_CTE}, latest AS (
    SELECT ts, region, max(seq) AS seq, arg_max(price, seq) AS feed_price FROM accepted GROUP BY ts, region
)
SELECT ts, region, seq, price AS stored_price, feed_price, feed_price - price AS difference
FROM spot_prices JOIN latest USING (ts, region) WHERE price IS DISTINCT FROM feed_price
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count and approximate distinct counts of intervals and regions per delivery day."""
    return feed.estimate_feed_coverage(inputs.feed(spark, data_dir))
