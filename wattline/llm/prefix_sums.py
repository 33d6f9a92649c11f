"""Distributed prefix sums (running totals) over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.runtime import reliable_checkpoint


def with_prefix_sums(
    df: DataFrame,
    group_by: str | None,
    order_by: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``value_cols``, per ``group_by`` group or over the whole table.

    A window partitioned by group would put each group in a single task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the group's totals from preceding partitions. Computing those offsets takes
    only one row per group and partition.
    """
    keys = [group_by] if group_by else []
    partitioned = reliable_checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_piece", F.struct(*keys, "_range"))
    totals = partitioned.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    preceding_partitions = _preceding_rows_window(
        [f"_piece.{key}" for key in keys], ["_piece._range"]
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(preceding_partitions) for name in value_cols}
    )
    preceding_rows = _preceding_rows_window(["_piece"], order_by)
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in value_cols.items()
    }
    return (
        partitioned.join(offsets, "_piece").withColumns(sums).drop("_piece", "_range")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[Column | str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
