"""Price bars: open, close, low, high and mean per region and period. Coarser bars are rolled up from finer ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.market_time import market_day, to_market_micros, to_micros
from wattline.functions.numbers import exact_mean
from wattline.market import DAY, UTC_OFFSET
from wattline.schemas import PRICE_BARS

# Ordered from finest to coarsest.
GRAINS = ("half_hour", "day", "month")

_GRAIN_DURATIONS = {"half_hour": timedelta(minutes=30), "day": DAY}


def prices_to_bars(prices_df: DataFrame) -> DataFrame:
    """Convert each price row to a single-row bar."""
    return prices_df.selectExpr(
        "region",
        "ts AS period_start",
        "1L AS row_count",
        "bigint(price IS NOT NULL) AS priced_rows",
        *(
            f"price AS {name}"
            for name in (
                "open_price",
                "close_price",
                "low_price",
                "high_price",
                "price_total",
            )
        ),
    )


def roll_up_bars(bars_df: DataFrame, grain: str) -> DataFrame:
    """Aggregate to one bar per region and non-empty ``grain`` period. The mean uses exact totals and is rounded once."""
    priced_at = F.when(F.col("priced_rows") > 0, F.col("period_start"))
    aggregated_df = bars_df.groupBy(
        "region", _period_start("period_start", grain).alias("merged_start")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("priced_rows").alias("priced_rows"),
        F.min_by("open_price", priced_at).alias("open_price"),
        F.max_by("close_price", priced_at).alias("close_price"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("price_total").cast("decimal(22,2)").alias("price_total"),
    )
    avg_price = exact_mean(
        "price_total", "priced_rows", PRICE_BARS["avg_price"].dataType
    )
    return aggregated_df.withColumnRenamed("merged_start", "period_start").withColumn(
        "avg_price", avg_price
    )


def _period_start(ts_col: str, grain: str) -> Column:
    if grain == "month":
        market_micros = F.unix_date(F.trunc(market_day(ts_col), "month")).cast(
            "long"
        ) * to_micros(DAY)
    else:
        market_micros = to_market_micros(ts_col) - F.pmod(
            to_market_micros(ts_col), to_micros(_GRAIN_DURATIONS[grain])
        )
    return F.timestamp_micros(market_micros - to_micros(UTC_OFFSET))
