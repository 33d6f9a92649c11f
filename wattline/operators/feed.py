"""Parse, validate and deduplicate raw feed rows into typed price rows.

Overlapping runs deliver each ``(ts, region)`` many times, and a single key may account for a large share of all rows.
Deduplication therefore uses aggregates, so partial aggregation reduces hot keys in each task before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import with_pushdown_barrier
from wattline.functions.market_time import market_day, parse_market_time
from wattline.functions.numbers import parse_decimal
from wattline.market import MAX_REGION_LENGTH
from wattline.operators.joins import prefilter_prices
from wattline.runtime import reliable_checkpoint, ensure_min_partitions
from wattline.schemas import POWER, PRICE, PRICE_FEED, PRICE_KEY, PRICE_ROW

# Maps each price table column to its raw source field, in validation order.
RAW_FIELDS = {
    "ts": "interval_datetime",
    "region": "regionid",
    "price": "rrp",
    "demand": "totaldemand",
    "available_gen": "availablegeneration",
}

_FIRST_VIOLATION_SQL = f"""
    CASE WHEN ts IS NULL THEN 'ts'
         WHEN region IS NULL OR length(region) > {MAX_REGION_LENGTH} THEN 'region'
         WHEN price IS NULL THEN 'price'
         WHEN demand IS NULL THEN 'demand'
         WHEN available_gen IS NULL AND availablegeneration != '' THEN 'available_gen'
    END
"""

# 2^14 registers give a standard error under 1%.
_HLL_PRECISION_BITS = 14

# Sorting and aggregating by interval takes about 200 bytes of task memory per quote.
QUOTES_PER_TASK = 400_000


def is_normal_run() -> Column:
    """Return whether a raw row is from a normal run. The flag is a string, so ``0.0`` and blank don't match."""
    return F.col("intervention") == "0"


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Add the typed price columns and ``violation``, the name of the first column that fails validation."""
    typed_cols = with_pushdown_barrier(
        ts=parse_market_time("interval_datetime"),
        region=F.col("regionid"),
        price=parse_decimal("rrp", PRICE),
        demand=parse_decimal("totaldemand", POWER),
        available_gen=parse_decimal("availablegeneration", POWER),
    )
    return raw_df.select("*", typed_cols).withColumn(
        "violation", F.expr(_FIRST_VIOLATION_SQL)
    )


def get_invalid_value() -> Column:
    """Return the raw value that caused a row's ``violation``."""
    cases = " ".join(
        f"WHEN '{column}' THEN {field}" for column, field in RAW_FIELDS.items()
    )
    return F.expr(f"CASE violation {cases} END")


def validate_feed(feed_df: DataFrame) -> DataFrame:
    """Apply ``validate_rows`` to the feed's normal-run rows."""
    return validate_rows(ensure_min_partitions(feed_df, "seq").filter(is_normal_run()))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, with their ``seq``. Duplicates are kept."""
    return validated_df.filter("violation IS NULL").select("seq", *PRICE_ROW.names)


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the distinct rows that failed validation, with their raw fields, ``violation`` and ``bad_value``."""
    rejected_df = validated_df.filter("violation IS NOT NULL").select(
        *PRICE_FEED.names, "violation"
    )
    return rejected_df.distinct().withColumn("bad_value", get_invalid_value())


def parse_valid_rows(feed_df: DataFrame) -> DataFrame:
    """Parse the raw feed and return its valid rows."""
    return filter_valid_rows(validate_feed(feed_df))


def first_per_key(
    df: DataFrame, order_by: Column | str, keys: Sequence[str] = PRICE_KEY
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Tied rows must be exact duplicates."""
    return df.groupBy(*keys).agg(
        *(
            F.min_by(name, order_by).alias(name)
            for name in df.columns
            if name not in keys
        )
    )


def last_per_key(
    df: DataFrame, order_by: Column | str, keys: Sequence[str] = PRICE_KEY
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Tied rows must be exact duplicates."""
    return df.groupBy(*keys).agg(
        *(
            F.max_by(name, order_by).alias(name)
            for name in df.columns
            if name not in keys
        )
    )


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Return the first valid row for each ``(ts, region)``, which is the row stored in the price table."""
    return first_per_key(parse_valid_rows(feed_df), "seq")


def deduplicate_validated_feed(validated_df: DataFrame) -> DataFrame:
    """Keep the first valid row per key and each distinct rejected row, using a single aggregation.

    The result is much smaller than the feed, so cache it as the input to both ``filter_valid_rows`` and
    ``filter_rejected_rows``.
    """
    raw_struct = F.when(
        F.isnotnull("violation"), F.struct(*PRICE_FEED.names, "violation")
    ).alias("raw")
    deduped_df = first_per_key(
        validated_df.select("seq", *PRICE_ROW.names, raw_struct),
        "seq",
        [*PRICE_KEY, "raw"],
    )
    return deduped_df.withColumn("raw", F.col("raw").dropFields("seq")).select(
        "seq", *PRICE_ROW.names, "raw.*"
    )


def filter_new_keys(batch_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``prices_df``.

    Checkpoint ``batch_df`` first. Prices are prefiltered so that only candidate matches are shuffled.
    """
    return batch_df.join(
        prefilter_prices(prices_df, batch_df).hint("merge"),
        list(PRICE_KEY),
        "left_anti",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = PRICE_KEY) -> DataFrame:
    """Return the keys that have more than one row, with their ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def find_duplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return each ``(ts, region)`` with more than one normal-run row, counting rows with invalid numeric fields too."""
    filtered_df = ensure_min_partitions(feed_df, "seq").filter(
        is_normal_run() & F.col("regionid").isNotNull()
    )
    keyed_df = filtered_df.select(
        "seq",
        with_pushdown_barrier(
            ts=parse_market_time("interval_datetime"), region=F.col("regionid")
        ),
    )
    return (
        keyed_df.filter("ts IS NOT NULL")
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("seq").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter("row_count > 1")
    )


def find_price_revisions(quotes_df: DataFrame, row_count: int = 0) -> DataFrame:
    """Compare the first and latest price of every interval that was quoted more than once.

    Exact duplicates are rare, so a distinct count would keep an aggregation buffer for nearly every row. Duplicates
    are instead detected with a ``lag`` window, whose partition key includes ``seq`` to spread hot keys across tasks.
    Pass an approximate ``row_count`` to limit each task's sort to about ``QUOTES_PER_TASK`` rows.
    """
    delivery_key = ("seq", *PRICE_KEY)
    num_partitions = math.ceil(row_count / QUOTES_PER_TASK)
    if num_partitions > quotes_df.sparkSession.sparkContext.defaultParallelism:
        quotes_df = quotes_df.repartition(num_partitions, *delivery_key)
    is_first = (
        F.lag("seq").over(Window.partitionBy(*delivery_key).orderBy("seq")).isNull()
    )
    return (
        quotes_df.withColumn("version", F.when(is_first, F.col("seq")))
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("version").alias("versions"),
            F.min_by("price", "seq").alias("first_price"),
            F.max_by("price", "seq").alias("last_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter("versions > 1")
        .withColumn("revision", F.expr("last_price - first_price"))
    )


def find_ignored_corrections(quotes_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return stored rows whose price is null or differs from the latest quote for their interval."""
    latest_df = reliable_checkpoint(
        last_per_key(
            quotes_df.selectExpr(*PRICE_KEY, "seq", "price AS feed_price"), "seq"
        )
    )
    stored_df = prefilter_prices(
        prices_df.selectExpr(*PRICE_KEY, "price AS stored_price"), latest_df
    )
    return (
        stored_df.join(latest_df.hint("merge"), list(PRICE_KEY))
        .filter("stored_price IS DISTINCT FROM feed_price")
        .selectExpr(
            *PRICE_KEY,
            "seq",
            "stored_price",
            "feed_price",
            "feed_price - stored_price AS difference",
        )
    )


def estimate_feed_coverage(feed_df: DataFrame) -> DataFrame:
    """Count rows per delivery day, with HyperLogLog estimates of the distinct raw keys and regions."""

    def approx_distinct(*columns: str) -> Column:
        # Hash first to combine multiple columns into one value and to count empty strings, which the sketch skips.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _HLL_PRECISION_BITS)
        )

    return (
        feed_df.filter(is_normal_run())
        .dropna(subset=["interval_datetime", "regionid"])
        .groupBy(market_day("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct("interval_datetime", "regionid").alias("distinct_keys"),
            approx_distinct("regionid").alias("distinct_regions"),
        )
    )
