"""Fit the seasonal model for every region, at any number of cutoffs, with one shuffle of the rows.

A region within the group row limit is fitted in a single task. A larger region is numbered in time order and split
into chunks. Each chunk is reduced to sufficient statistics, Spark aggregates them, and the model is solved from the
totals. Both code paths use the same numerical routines in ``seasonal_solver``.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattline.functions.market_time import to_market_micros, shift_timestamp
from wattline.functions.numbers import floor_div
from wattline.market import WEEK
from wattline.operators.joins import LookupTable
from wattline.operators.ordering import add_running_total
from wattline.operators.seasonal_solver import (
    MICROS_PER_DAY,
    SegmentStats,
    solve_posterior_mode,
    summarise_segments,
)
from wattline.runtime import reliable_checkpoint, get_max_group_rows

log = logging.getLogger(__name__)

_MAX_LOGGED_REGIONS = 20
_DOUBLE_LIST = pa.list_(pa.float64())
_FIT_KEY_FIELDS = {"region": pa.string(), "fold": pa.int32()}
_MODEL_SCHEMA = pa.schema(
    _FIT_KEY_FIELDS
    | dict.fromkeys(["n", "first_at", "last_at"], pa.int64())
    | {
        "y_scale": pa.float64(),
        "changepoints": _DOUBLE_LIST,
        "intercept": pa.float64(),
        "slope": pa.float64(),
    }
    | {
        "deltas": _DOUBLE_LIST,
        "betas": _DOUBLE_LIST,
        "sigma": pa.float64(),
        "rmse": pa.float64(),
        "converged": pa.bool_(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    _FIT_KEY_FIELDS
    | dict.fromkeys(["segment", "first_at", "last_at"], pa.int64())
    | {"low": pa.float64(), "high": pa.float64(), "gram": _DOUBLE_LIST}
)


def fold_cutoff() -> Column:
    """Return a fold's training cutoff: fold ``k`` holds out the ``k`` weeks ending at the region's ``last_ts``."""
    return shift_timestamp("last_ts", WEEK, -F.col("fold"))


def fit_models(
    series: DataFrame, extents: DataFrame, folds: Column, min_rows: int = 2
) -> DataFrame:
    """Fit one model for each region and fold with at least ``min_rows`` training rows.

    ``extents`` is the checkpointed output of ``compute_extents``, and ``folds`` is the array of folds to fit for each
    region. Each model has its training row count ``n``, its training range from ``first_at`` to ``last_at`` in
    market-time microseconds, its coefficients, and whether the optimiser ``converged``.
    """
    max_group_rows = get_max_group_rows(series.sparkSession)
    rows = series.select("region", to_market_micros("ts").alias("at"), "y")
    cutoffs = extents.withColumn("fold", F.explode(folds.cast("array<int>")))
    cutoffs = cutoffs.select(
        "region", "row_count", "fold", to_market_micros(fold_cutoff()).alias("at")
    )

    is_large = F.col("row_count") > max_group_rows
    if extents.where(is_large).isEmpty():
        return _fit_unchunked(rows, cutoffs, min_rows)
    large_regions = LookupTable(
        extents.where(is_large).select(
            "region", to_market_micros("first_ts").alias("origin")
        )
    )
    unchunked_models = _fit_unchunked(
        large_regions.attach_to(rows, "left_anti", "at"),
        cutoffs.where(~is_large),
        min_rows,
    )
    chunked_models = _fit_chunked(
        large_regions.attach_to(rows, "inner", "at"),
        cutoffs.where(is_large),
        min_rows,
        max_group_rows,
    )
    return unchunked_models.unionByName(chunked_models)


def warn_if_unconverged(models: DataFrame) -> None:
    """Log a warning if any of the checkpointed models didn't converge."""
    unconverged = models.where(~F.col("converged"))
    if count := unconverged.count():
        regions = sorted(
            {
                region
                for (region,) in unconverged.select("region").take(_MAX_LOGGED_REGIONS)
            }
        )
        log.warning(
            "%d fits had not converged when they were stopped, among them those of %s",
            count,
            regions,
        )


def _fit_unchunked(rows: DataFrame, cutoffs: DataFrame, min_rows: int) -> DataFrame:
    def fit_region(region_rows: pa.Table, region_cutoffs: pa.Table) -> pa.Table:
        times, y = _to_sorted_arrays(region_rows)
        train_sizes = np.searchsorted(
            times, region_cutoffs["at"].to_numpy(), side="right"
        )
        fit_keys = (
            region_cutoffs.filter(train_sizes >= min_rows)
            .select(list(_FIT_KEY_FIELDS))
            .to_pylist()
        )
        summaries = (
            summarise_segments(
                times, y, times[0], 0, train_sizes[train_sizes >= min_rows]
            )
            if fit_keys
            else []
        )
        return pa.Table.from_pylist(
            [
                fit_key | solve_posterior_mode(segments)
                for fit_key, segments in zip(fit_keys, summaries)
            ],
            _MODEL_SCHEMA,
        )

    return (
        rows.groupBy("region")
        .cogroup(cutoffs.groupBy("region"))
        .applyInArrow(fit_region, from_arrow_schema(_MODEL_SCHEMA))
    )


def _fit_chunked(
    rows: DataFrame, cutoffs: DataFrame, min_rows: int, chunk_size: int
) -> DataFrame:
    def summarise_chunk(key: tuple, chunk: pa.Table, folds: pa.Table) -> pa.Table:
        if not folds.num_rows:
            return _SEGMENT_SCHEMA.empty_table()
        origin = chunk["origin"][0].as_py()
        offset = key[1].as_py() * chunk_size
        summaries = summarise_segments(
            *_to_sorted_arrays(chunk), origin, offset, folds["running"].to_numpy()
        )
        segments = [
            fit_key | dict(zip(SegmentStats._fields, segment))
            for fit_key, summary in zip(
                folds.select(list(_FIT_KEY_FIELDS)).to_pylist(), summaries
            )
            for segment in zip(*summary)
        ]
        return pa.Table.from_pylist(segments, _SEGMENT_SCHEMA)

    def solve_fit(segment_totals: pa.Table) -> pa.Table:
        sorted_totals = segment_totals.sort_by("segment")
        segments = SegmentStats(
            *(np.stack(sorted_totals[name].to_numpy()) for name in SegmentStats._fields)
        )
        return pa.Table.from_pylist(
            [
                segment_totals.select(list(_FIT_KEY_FIELDS)).to_pylist()[0]
                | solve_posterior_mode(segments)
            ],
            _MODEL_SCHEMA,
        )

    # Cutoffs are included in the running count with zero weight, which gives each its number of training rows.
    is_data_row = F.isnull("fold")
    rows_and_cutoffs = rows.unionByName(
        cutoffs.drop("row_count"), allowMissingColumns=True
    )
    day = floor_div(F.col("at"), MICROS_PER_DAY)
    numbered = reliable_checkpoint(
        add_running_total(
            rows_and_cutoffs, ["region"], ["at", "fold"], day, is_data_row.cast("long")
        )
    )
    chunk_index_sql = f"(running - 1) div {chunk_size}"
    chunks = numbered.where(is_data_row).selectExpr(
        "region", f"{chunk_index_sql} AS chunk", "at", "y", "origin"
    )
    chunk_folds = numbered.where(
        ~is_data_row & (F.col("running") >= min_rows)
    ).selectExpr(
        "region AS region",
        f"explode(sequence(0, {chunk_index_sql})) AS chunk",
        "fold",
        "running",
    )
    return (
        chunks.groupBy("region", "chunk")
        .cogroup(chunk_folds.groupBy("region", "chunk"))
        .applyInArrow(summarise_chunk, from_arrow_schema(_SEGMENT_SCHEMA))
        .groupBy(*_FIT_KEY_FIELDS, "segment")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            vector_to_array(Summarizer.sum(array_to_vector(F.col("gram")))).alias(
                "gram"
            ),
        )
        .groupBy(*_FIT_KEY_FIELDS)
        .applyInArrow(solve_fit, from_arrow_schema(_MODEL_SCHEMA))
    )


def _to_sorted_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    times = rows["at"].to_numpy()
    y = rows["y"].to_numpy()
    order = np.argsort(times, kind="stable")
    return times[order], y[order]
