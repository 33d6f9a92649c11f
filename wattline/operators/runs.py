"""Sessionize rows that are close together in time into runs, such as spike episodes and negative-price periods."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.market_time import period_index, shift_timestamp
from wattline.market import DAY, SLOT

RunAggregates = Mapping[str, Callable[[str], Column]]


def sessionize_rows(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: RunAggregates,
    gap: timedelta = SLOT,
) -> DataFrame:
    """Group rows at most ``gap`` apart into runs, returning one row per run with its ``start_ts`` and ``end_ts``.

    ``aggregates`` maps columns to functions that can be reapplied to partial results, such as ``sum`` and ``min``.
    Rows are sessionized per day first, so a single task only receives a key's partial runs, never all of its rows.
    """
    spans = rows.select(
        *keys,
        *aggregates,
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        _day("ts").alias("_day"),
    )
    daily_runs = merge_spans(spans, [*keys, "_day"], aggregates, gap)
    # A run that stays within its day when padded by ``gap`` is complete, so it remains in that day's partition.
    is_complete = _day(shift_timestamp("start_ts", gap, -1)) == _day(
        shift_timestamp("end_ts", gap)
    )
    regrouped = daily_runs.withColumn("_day", F.when(is_complete, F.col("_day")))
    return merge_spans(regrouped, [*keys, "_day"], aggregates, gap).drop("_day")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregates: RunAggregates,
    gap: timedelta = SLOT,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", F.col("start_ts") > shift_timestamp(prev_max_end, gap)
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()),
        )
        .drop("_run")
    )


def _day(ts: Column | str) -> Column:
    return period_index(ts, DAY)
