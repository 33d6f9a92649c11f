"""Running totals, row numbers and exact quantiles that scale to groups of any size.

A window over a whole group would sort it in a single task. Instead, each group is split into range buckets. Rows are
sorted only within a bucket, and each bucket's starting offset comes from a small table of bucket totals.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.market_time import period_index
from wattline.market import DAY
from wattline.runtime import reliable_checkpoint

# Maps an output column name to (aggregate function, input column). The function is reapplied to its own partial
# results, so it must be one that can be merged that way, such as ``min``.
GroupAggregates = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    weight: Column,
    figures: GroupAggregates | None = None,
) -> DataFrame:
    """Add ``running`` (inclusive cumulative sum of ``weight``), ``total`` and any ``figures`` aggregates per group.

    ``bucket`` must be non-decreasing with respect to ``order_by``.
    """
    rows = rows.withColumn("_bucket", bucket)
    figures = {"total": (F.sum, weight), **(figures or {})}
    bucket_keys = [*keys, "_bucket"]
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        rows.groupBy(*bucket_keys)
        .agg(
            *(
                agg_fn(input_col).alias(name)
                for name, (agg_fn, input_col) in figures.items()
            )
        )
        .select(
            *bucket_keys,
            (
                F.sum("total").over(group_window.orderBy("_bucket")) - F.col("total")
            ).alias("_before"),
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in figures.items()
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The join and the window use the same partitioning, so they share one shuffle.
    return (
        rows.join(offsets_df.hint("shuffle_hash"), bucket_keys)
        .withColumn("running", F.col("_before") + F.sum(weight).over(bucket_window))
        .drop("_bucket", "_before")
    )


def number_series(rows: DataFrame, figures: GroupAggregates | None = None) -> DataFrame:
    """Add ``row_no`` (1-based, ordered by time), ``row_count`` and any ``figures`` aggregates per region."""
    numbered_df = add_running_total(
        rows, ["region"], ["ts"], period_index("ts", DAY), F.lit(1), figures
    )
    return numbered_df.withColumnsRenamed({"running": "row_no", "total": "row_count"})


def exact_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: float,
    bucket_width: float,
) -> DataFrame:
    """Compute the ``quantile`` of each group's non-null values, interpolating linearly between the two nearest ranks.

    The result matches Spark's ``percentile``, which holds all of a group's distinct values in one task's memory.
    ``bucket_width`` only controls how finely the values are distributed across tasks.
    """
    counts_df = reliable_checkpoint(
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ranked_df = add_running_total(
        counts_df,
        keys,
        [value_col],
        F.floor(F.col(value_col) / bucket_width),
        F.col("_copies"),
    )
    rank = (F.col("total") - 1) * probability
    nearest_df = ranked_df.filter(
        (F.col("running") > F.floor(rank))
        & (F.col("running") - F.col("_copies") <= F.ceil(rank))
    )
    lower, upper = F.min(value_col), F.max(value_col)
    return nearest_df.groupBy(*keys).agg(
        (lower + F.max(rank - F.floor(rank)) * (upper - lower)).alias("quantile")
    )


def exact_global_quantile(
    rows: DataFrame,
    value_col: str,
    probability: float,
    bucket_width: float,
    sample_df: DataFrame,
    sample_size: int,
) -> float:
    """Compute the exact quantile of a column of finite values, using a small random sample to narrow the search.

    ``sample_df`` bounds the quantile to within six standard errors. Only the count of values outside those bounds
    matters, so they are mapped to +/-infinity and aggregated before the shuffle. If the bounds miss the quantile, fall
    back to ranking all values.
    """

    def compute_quantile(value_expr: Column) -> float:
        single_group_df = rows.select(
            F.lit(0).alias("_group"), value_expr.alias(value_col)
        )
        [result_row] = exact_quantile(
            single_group_df, ["_group"], value_col, probability, bucket_width
        ).collect()
        return result_row["quantile"]

    margin = 6 * math.sqrt(probability * (1 - probability) / sample_size)
    lower, upper = sample_df.select(
        F.percentile(
            value_col, [max(probability - margin, 0.0), min(probability + margin, 1.0)]
        )
    ).first()[0]
    value = F.col(value_col)
    quantile = compute_quantile(
        F.when(value < lower, -math.inf).when(value > upper, math.inf).otherwise(value)
    )
    return quantile if math.isfinite(quantile) else compute_quantile(value)
