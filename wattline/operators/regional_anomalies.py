"""Anomaly detection with one isolation forest per region, so that no region is flagged just for its size.

A region within the group row limit is fitted, scored and thresholded in a single task after one shuffle. A larger
region is fitted on a sample, scored in shards and thresholded with a distributed quantile. Both code paths produce
the same scores.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattline.operators.anomalies import (
    SCORE_BUCKET,
    as_points,
    complete_cases,
    draw,
    is_complete,
    may_be_drawn,
    with_flags,
)
from wattline.operators.isolation_trees import (
    FEATURES,
    NODES,
    ForestSettings,
    Scorer,
    grow,
)
from wattline.operators.joins import LookupTable
from wattline.operators.ordering import exact_quantile
from wattline.runtime import reliable_checkpoint, get_max_group_rows
from wattline.schemas import (
    DOUBLE,
    LONG,
    POWER,
    PRICE,
    STRING,
    extend_schema,
    build_schema,
)

MIN_ROWS = 2

# Pass timestamps to the UDFs as microseconds, since Arrow would tag a timestamp with the session time zone.
_ROW_SCHEMA = build_schema(region=STRING, ts=LONG, price=PRICE, demand=POWER)
_FEATURE_VALUE_COLUMNS = tuple(f"{name}_value" for name in FEATURES)


def flag_anomalies_by_region(
    prices: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return every row with ``anomaly_score`` and ``is_anomaly`` computed by its region's forest.

    Both are null where price or demand is null, and in regions with fewer than ``MIN_ROWS`` complete rows.
    """
    feature_cols = (
        F.col(name).cast("double").alias(alias)
        for name, alias in zip(FEATURES, _FEATURE_VALUE_COLUMNS)
    )
    rows = prices.select(*_ROW_SCHEMA.names, draw(settings), *feature_cols).withColumn(
        "ts", F.unix_micros("ts")
    )
    max_group_rows = get_max_group_rows(prices.sparkSession)
    region_sizes = prices.groupBy("region").agg(
        F.ceil(F.count("*") / max_group_rows).alias("shards"),
        F.count_if(is_complete()).alias("population"),
    )
    large_regions = LookupTable(region_sizes.where("shards > 1"))
    if large_regions.row_count:
        scored = _score_unsharded(large_regions.attach_to(rows, "left_anti"), settings)
        scored = scored.unionByName(
            _score_sharded(large_regions.attach_to(rows), large_regions, settings)
        )
    else:
        scored = _score_unsharded(rows, settings)
    flagged = with_flags(scored, F.col("quantile")).withColumn(
        "ts", F.timestamp_micros("ts")
    )
    return flagged.select(*_ROW_SCHEMA.names, "anomaly_score", "is_anomaly")


def _score_unsharded(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    def fit_and_score(region_rows: pa.Table) -> pa.Table:
        complete_rows = region_rows.select(
            ["draw", *_FEATURE_VALUE_COLUMNS]
        ).drop_null()
        scored = _score_rows(
            region_rows, _fit_forest(complete_rows, complete_rows.num_rows, settings)
        )
        scores = scored["raw_score"].drop_null().to_numpy()
        threshold = np.quantile(scores, settings.contamination) if len(scores) else None
        return scored.append_column(
            "quantile", pa.repeat(pa.scalar(threshold, pa.float64()), scored.num_rows)
        )

    return rows.groupBy("region").applyInArrow(
        fit_and_score, extend_schema(_ROW_SCHEMA, raw_score=DOUBLE, quantile=DOUBLE)
    )


def _score_sharded(
    rows: DataFrame, large_regions: LookupTable, settings: ForestSettings
) -> DataFrame:
    def fit_region(key: tuple, sample: pa.Table) -> pa.Table:
        nodes = _fit_forest(sample, sample["population"][0].as_py(), settings)
        return nodes.append_column("region", pa.repeat(key[0], nodes.num_rows))

    samples = complete_cases(rows).where(may_be_drawn(F.col("population"), settings))
    forests = samples.groupBy("region").applyInArrow(
        fit_region, extend_schema(from_arrow_schema(NODES), region=STRING)
    )

    shards = large_regions.rows.selectExpr(
        "region", "explode(sequence(0, shards - 1)) AS shard"
    ).repartition("region", "shard")
    replicated_forests = LookupTable(forests).attach_to(shards, salt_by="shard")
    sharded_rows = rows.withColumn("shard", F.pmod("draw", "shards")).groupBy(
        "region", "shard"
    )
    scored = sharded_rows.cogroup(
        replicated_forests.groupBy("region", "shard")
    ).applyInArrow(_score_rows, extend_schema(_ROW_SCHEMA, raw_score=DOUBLE))
    scored = reliable_checkpoint(scored)
    thresholds = exact_quantile(
        scored, ["region"], "raw_score", settings.contamination, SCORE_BUCKET
    )
    return LookupTable(thresholds).attach_to(scored, "left")


def _fit_forest(
    sample: pa.Table, population_size: int, settings: ForestSettings
) -> pa.Table:
    """Fit a region's forest on unscaled features and return its nodes.

    Split thresholds are drawn uniformly between a node's minimum and maximum, so standardizing the features would
    rescale the thresholds without changing any score.
    """
    if population_size < MIN_ROWS:
        return NODES.empty_table()
    pool = sample.sort_by(
        [(name, "ascending") for name in ("draw", *_FEATURE_VALUE_COLUMNS)]
    ).slice(0, settings.pool_size)
    return grow(
        as_points(pool.select(_FEATURE_VALUE_COLUMNS)), population_size, settings
    )


def _score_rows(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    scores = pa.nulls(rows.num_rows, pa.float64())
    if nodes.num_rows:
        features = as_points(rows.select(_FEATURE_VALUE_COLUMNS))
        scores = pa.array(Scorer(nodes)(features), mask=np.isnan(features).any(axis=1))
    return rows.select(_ROW_SCHEMA.names).append_column("raw_score", scores)
