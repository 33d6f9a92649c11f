"""Completeness and plausibility checks on the price table. Spike checks are in ``spikes``."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import moments
from wattline.functions.market_time import market_day, to_micros
from wattline.functions.numbers import exact_mean
from wattline.market import DAY, MARKET_ZONE, SLOT, SLOTS_PER_DAY
from wattline.operators.runs import sessionize_rows
from wattline.operators.spikes import is_spike, with_z_scores
from wattline.schemas import PRICE

NEGATIVE_RUN_AGGREGATES = {"intervals": F.sum, "min_price": F.min}


def compute_quality_stats(prices: DataFrame, *keys: Column) -> DataFrame:
    """Compute the statistics for the quality checks in a single pass, grouped by region and any additional keys.

    Spark prunes the aggregates, and their source columns, that a check doesn't use.
    """
    negative_price = F.expr("if(price < 0, price, NULL)")
    return prices.groupBy("region", *keys).agg(
        F.count("*").alias("row_count"),
        F.count(negative_price).alias("negative_rows"),
        F.min(negative_price).alias("negative_min"),
        F.max(negative_price).alias("negative_max"),
        F.sum(negative_price).alias("negative_total"),
        *moments.price_sums(),
    )


def compute_daily_quality_stats(prices: DataFrame) -> DataFrame:
    """Compute the quality statistics for each region and market day."""
    return compute_quality_stats(prices, market_day("ts").alias("market_day"))


def count_daily_intervals(prices: DataFrame) -> DataFrame:
    """Count rows per market day and region, including rows with a null price."""
    return compute_daily_quality_stats(prices).select(
        "market_day", "region", "row_count"
    )


def filter_market_days(prices: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to the market days from ``start`` to ``end`` inclusive, using a predicate that supports pushdown."""
    start_midnight, end_midnight = (
        datetime.combine(day, time(), MARKET_ZONE) for day in (start, end)
    )
    return prices.filter(
        (F.col("ts") >= start_midnight) & (F.col("ts") < end_midnight + DAY)
    )


def compute_day_coverage(
    prices: DataFrame,
    region_count: int,
    slots: int = SLOTS_PER_DAY,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Return each market day's region count, minimum rows per region, total rows and ``is_loaded`` flag.

    A day is loaded if it has exactly ``region_count`` regions, regardless of name, each with at least ``slots`` rows.
    """
    return (
        count_daily_intervals(
            prices if between is None else filter_market_days(prices, *between)
        )
        .groupBy("market_day")
        .agg(
            F.count("*").alias("regions"),
            F.min("row_count").alias("min_rows"),
            F.sum("row_count").alias("total_rows"),
        )
        .withColumn(
            "is_loaded",
            (F.col("regions") == region_count) & (F.col("min_rows") >= slots),
        )
    )


def find_fully_loaded_days(
    prices: DataFrame, region_count: int, slots: int = SLOTS_PER_DAY
) -> DataFrame:
    """Return the market days that are already fully loaded."""
    return (
        compute_day_coverage(prices, region_count, slots)
        .filter("is_loaded")
        .drop("is_loaded")
    )


def null_prices(stats: DataFrame) -> DataFrame:
    """Count null prices in each region that has any, given the output of ``compute_quality_stats``."""
    return (
        stats.groupBy("region")
        .agg(F.expr("sum(row_count - priced_rows) AS null_count"))
        .filter("null_count > 0")
    )


def negative_prices(stats: DataFrame) -> DataFrame:
    """Return the count, range and mean of negative prices per affected region, from ``compute_quality_stats``."""
    return (
        stats.filter("negative_rows > 0")
        .groupBy("region")
        .agg(
            F.sum("negative_rows").alias("occurrences"),
            F.min("negative_min").alias("min_price"),
            F.max("negative_max").alias("max_price"),
            exact_mean(F.sum("negative_total"), F.sum("negative_rows"), PRICE).alias(
                "avg_price"
            ),
        )
    )


def missing_intervals(daily_counts: DataFrame, slots: int = SLOTS_PER_DAY) -> DataFrame:
    """Return the days on which a region has rows, but not exactly ``slots``. Extra rows make ``missing`` negative."""
    with_missing = daily_counts.select(
        "market_day",
        "region",
        "row_count",
        (slots - F.col("row_count")).alias("missing"),
    )
    return with_missing.filter("missing != 0")


def find_interval_gaps(prices: DataFrame) -> DataFrame:
    """Find contiguous ranges of missing five-minute slots between each region's first and last slot-aligned row.

    Slots are packed into 64-bit bitmaps before the shuffle, and only bitmaps that contain or follow a gap are
    unpacked. A region has fewer than 1,700 bitmaps per year, regardless of its row count.
    """
    slot_micros = to_micros(SLOT)
    bitmaps = (
        prices.filter(f"unix_micros(ts) % {slot_micros} = 0")
        .selectExpr("region", f"unix_micros(ts) div {slot_micros} AS slot")
        .groupBy("region", F.expr("slot - pmod(slot, 64) AS base"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(pmod(slot, 64)))) AS present"),
            F.max("slot").alias("latest"),
        )
        .withColumn(
            "previous",
            F.lag("latest").over(Window.partitionBy("region").orderBy("base")),
        )
    )
    return (
        bitmaps.filter("bit_count(present) < 64 OR previous < base - 1")
        .withColumn(
            "slots",
            F.expr(
                "filter(sequence(base, base + 63), (slot, bit) -> getbit(present, bit) = 1)"
            ),
        )
        .selectExpr(
            "region",
            "inline(arrays_zip(array_prepend(slots, previous), slots)) AS (earlier, later)",
        )
        .filter("later - earlier > 1")
        .selectExpr(
            "region",
            f"timestamp_micros((earlier + 1) * {slot_micros}) AS gap_start",
            f"timestamp_micros((later - 1) * {slot_micros}) AS gap_end",
            "later - earlier - 1 AS missing_slots",
        )
    )


def negative_spells(prices: DataFrame) -> DataFrame:
    """Return each region's runs of consecutive negative prices, with their ``intervals`` count and ``min_price``."""
    negative_rows = prices.filter("price < 0").selectExpr(
        "region", "ts", "1L AS intervals", "price AS min_price"
    )
    return sessionize_rows(negative_rows, ["region"], NEGATIVE_RUN_AGGREGATES)


def build_daily_scorecard(prices: DataFrame, slots: int = SLOTS_PER_DAY) -> DataFrame:
    """Run all four checks for every day from a region's first to its last, including days with no rows."""
    count_exprs = {
        "row_count": F.count("*"),
        "null_prices": F.count_if(F.isnull("price")),
        "negative_prices": F.count_if(F.col("price") < 0),
        "spikes": F.count_if(is_spike()),
    }
    daily_counts = (
        with_z_scores(prices)
        .groupBy("region", market_day("ts").alias("counted_day"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn(
            "next_day",
            F.lead("counted_day").over(
                Window.partitionBy("region").orderBy("counted_day")
            ),
        )
    )
    # Fill date gaps: each day with data also generates zero-count rows up to the next day with data.
    return (
        daily_counts.withColumn(
            "later",
            F.expr(
                "explode(sequence(0, coalesce(datediff(next_day, counted_day), 1) - 1))"
            ),
        )
        .selectExpr(
            "region",
            "date_add(counted_day, later) AS market_day",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in count_exprs),
        )
        .selectExpr(
            "region",
            "market_day",
            "row_count",
            f"{slots} - row_count AS missing",
            *list(count_exprs)[1:],
        )
    )
