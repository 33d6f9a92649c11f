"""Prepare per-region price series for training: extents, holdout splits and seasonal model features."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.market_time import (
    to_market_micros,
    to_micros,
    shift_timestamp,
    to_market_time,
)
from wattline.market import SLOT, SLOTS_PER_WEEK, WEEK
from wattline.operators.joins import LookupTable
from wattline.operators.ordering import GroupAggregates, number_series
from wattline.operators.seasonal_solver import (
    HARMONICS,
    MAX_CHANGEPOINTS,
    MICROS_PER_DAY,
)

MIN_BACKTEST_ROWS = 2 * SLOTS_PER_WEEK


def to_price_series(
    prices: DataFrame, regions: Collection[str] | None = None
) -> DataFrame:
    """Return ``region``, ``ts`` and each non-null price as the double ``y``, optionally filtered to ``regions``."""
    if regions is not None:
        prices = prices.filter(F.col("region").isin(list(regions)))
    return prices.filter("price IS NOT NULL").selectExpr(
        "region", "ts", "double(price) AS y"
    )


def compute_extents(series: DataFrame) -> DataFrame:
    """Return each region's ``row_count``, ``first_ts``, ``last_ts`` and maximum absolute price (``largest``)."""
    agg_exprs = (
        agg_func(column).alias(name)
        for name, (agg_func, column) in _extent_aggregates().items()
    )
    return series.groupBy("region").agg(F.count("*").alias("row_count"), *agg_exprs)


def describe_extents(series: DataFrame, min_rows: int = MIN_BACKTEST_ROWS) -> DataFrame:
    """Return each series' row count, its time range in market time, and whether it can be backtested.

    Backtest eligibility depends only on the row count, not on the time range.
    """
    return compute_extents(series).select(
        "region",
        "row_count",
        to_market_time("first_ts").alias("first_ds"),
        to_market_time("last_ts").alias("last_ds"),
        (F.col("row_count") >= min_rows).alias("can_backtest"),
    )


def to_model_input(series: DataFrame) -> DataFrame:
    """Format the series for external modelling tools: ``ds`` in market time, ``y`` and a 1-based ``row_no``."""
    return number_series(series).select(
        "region", to_market_time("ts").alias("ds"), "y", "row_no"
    )


def add_holdout_split(series: DataFrame) -> DataFrame:
    """Flag rows after each region's ``cutoff``, one week before its last row, as the holdout set."""
    cutoffs = LookupTable(
        compute_extents(series).select(
            "region",
            to_market_time(shift_timestamp("last_ts", WEEK, -1)).alias("cutoff"),
        )
    )
    with_cutoff = cutoffs.attach_to(series).select(
        "region", to_market_time("ts").alias("ds"), "y", "cutoff"
    )
    return with_cutoff.withColumn("is_holdout", F.expr("ds > cutoff"))


def build_fourier_terms(micros_col: str) -> list[tuple[str, str]]:
    """Return the season and SQL expression of each Fourier term, given a column of market-time microseconds."""
    return [
        (
            season,
            f"{trig_func}(pmod({micros_col}, {period_days * MICROS_PER_DAY}) * (2 * pi() * {order} / {period_days * MICROS_PER_DAY}))",
        )
        for season, period_days, order in HARMONICS
        for trig_func in ("sin", "cos")
    ]


def build_seasonal_features(series: DataFrame) -> DataFrame:
    """Build the model features for each row: scaled time and price, trend segment and Fourier terms.

    Series with fewer than two rows are dropped.
    """
    numbered = number_series(series, _extent_aggregates()).filter("row_count > 1")
    # Changepoint j is at row index round(j * reach / num_changepoints), so the trend segment follows from the index.
    num_changepoints = f"least({MAX_CHANGEPOINTS}, reach)"
    segment_expr = f"least({num_changepoints}, ((2 * row_no - 1) * {num_changepoints} - 1) div (2 * reach))"
    with_changepoint_range = numbered.withColumn(
        "reach", F.expr("4 * row_count div 5 - 1")
    )
    return _add_rounded_fourier_terms(with_changepoint_range).selectExpr(
        "region",
        "ts",
        "(unix_micros(ts) - unix_micros(first_ts)) / (unix_micros(last_ts) - unix_micros(first_ts)) AS t",
        "coalesce(try_divide(y, largest), 0) AS y_scaled",
        f"int(if(reach > 0, {segment_expr}, 0)) AS trend_segment",
        "waves",
    )


def _extent_aggregates() -> GroupAggregates:
    return {
        "first_ts": (F.min, "ts"),
        "last_ts": (F.max, "ts"),
        "largest": (F.max, F.abs("y")),
    }


def _add_rounded_fourier_terms(df: DataFrame) -> DataFrame:
    """Add the Fourier terms as ``waves``, rounded to four decimal places.

    The terms repeat weekly, so rows aligned to the five-minute grid use a broadcast lookup of the week's 2,016 slots.
    """
    term_exprs = ", ".join(term for _, term in build_fourier_terms("phase"))
    rounding_expr = "cast(cast(bigint(rint(wave * 10000)) AS decimal(5,0)) * 0.0001 AS decimal(5,4))"
    fourier_terms = F.expr(f"transform(array({term_exprs}), wave -> {rounding_expr})")
    slot_lookup = (
        df.sparkSession.range(0, to_micros(WEEK), to_micros(SLOT), 1)
        .toDF("phase")
        .withColumn("waves", fourier_terms)
    )
    return (
        df.withColumn("phase", F.pmod(to_market_micros("ts"), to_micros(WEEK)))
        .join(F.broadcast(slot_lookup), "phase", "left")
        .withColumn("waves", F.coalesce("waves", fourier_terms))
        .drop("phase")
    )
