"""Helpers for joining a large table to a lookup table derived from it, or to a batch of rows.

Lookup tables grow with the number of regions, so they are never assumed to be small. Each is computed once and
broadcast only if its estimated size is below ``spark.wattline.broadcastBytes``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wattline.functions.market_time import to_micros
from wattline.market import SLOT
from wattline.runtime import reliable_checkpoint
from wattline.schemas import PRICE_KEY

BROADCAST_SETTING = "spark.wattline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SALT_BUCKETS = 32

# Estimated size of a value in a broadcast hash table, including the table's overhead.
_BYTES_PER_FIELD = 24
_BYTES_PER_HASH = 64

_SLOTS_PER_MASK = 64


class SizeEstimate(NamedTuple):
    """A table's row count and whether it is within the broadcast limit."""

    row_count: int
    is_small: bool


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Count the rows of ``df`` and estimate its size, including strings and arrays. Checkpoint or cache it first."""
    row_size_sql = " + ".join(
        [f"{_BYTES_PER_FIELD * len(df.columns)}L", *map(_variable_size_sql, df.schema)]
    )
    [(row_count, size_bytes)] = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_sql}), 0)"
    ).collect()
    return SizeEstimate(row_count, size_bytes < _get_broadcast_limit(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits, or hint a sort-merge join, which can spill."""
    df = reliable_checkpoint(df)
    return F.broadcast(df) if estimate_size(df).is_small else df.hint("merge")


def prefilter_by_keys(
    large_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    time_col: str | None = None,
) -> DataFrame:
    """Drop rows of ``large_df`` with no match in ``keys_df`` before any shuffle, if the keys fit in a broadcast.

    Only key hashes are broadcast, so false positives are possible and the actual join is still required. If there are
    too many keys and ``time_col`` is a key column, fall back to the distinct timestamps, whose count doesn't grow with
    the number of regions.
    """
    if row_count * _BYTES_PER_HASH >= _get_broadcast_limit(keys_df):
        if time_col not in keys:
            return large_df
        timestamps_df = reliable_checkpoint(keys_df.select(time_col).distinct())
        return prefilter_by_keys(
            large_df, timestamps_df, [time_col], timestamps_df.count()
        )
    hashes_df = keys_df.select(F.xxhash64(*keys).alias("_key_hash"))
    return large_df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )


def prefilter_prices(prices_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the prices that may match a row of ``batch_df`` on ``ts`` and region.

    The time range filter is pushed down to the scan, which avoids shuffling years of history to join a week of rows.
    ``batch_df`` is read more than once, so it should be a plain scan or checkpointed.
    """
    [(min_ts, max_ts, row_count)] = batch_df.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))", "count(*)"
    ).collect()
    in_range_df = prices_df.filter(
        F.col("ts").between(
            *(F.timestamp_micros(F.lit(bound or 0)) for bound in (min_ts, max_ts))
        )
    )
    return prefilter_by_keys(in_range_df, batch_df, PRICE_KEY, row_count, "ts")


def subtract_keys(left_df: DataFrame, right_df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct keys in ``left_df`` that are not in ``right_df``.

    Both inputs must contain only key columns, including the timestamp ``time_col``. Keys that are a whole number of
    slots apart are packed into a bitmask, so a series shuffles one row per 64 keys. Timestamps that are not
    slot-aligned are grouped separately by their offset.
    """
    other_keys = [name for name in left_df.columns if name != time_col]
    slot_micros = to_micros(SLOT)
    bit_index = F.call_function(
        "div",
        F.pmod(F.unix_micros(time_col), _SLOTS_PER_MASK * slot_micros),
        F.lit(slot_micros),
    )
    bit_sql = "shiftleft(1L, int(_place))"
    return (
        left_df.withColumn("_held", F.lit(True))
        .unionByName(right_df.withColumn("_held", F.lit(False)))
        .withColumn("_place", bit_index)
        .groupBy(
            *other_keys,
            (F.unix_micros(time_col) - F.col("_place") * slot_micros).alias("_first"),
        )
        .agg(
            F.expr(
                f"bit_or(if(_held, {bit_sql}, 0)) & ~bit_or(if(_held, 0, {bit_sql})) AS _mask"
            )
        )
        .filter("_mask != 0")
        .withColumn("_place", F.expr(f"explode(sequence(0L, {_SLOTS_PER_MASK - 1}L))"))
        .filter(f"(_mask & {bit_sql}) != 0")
        .select(
            *other_keys,
            F.timestamp_micros(F.col("_first") + F.col("_place") * slot_micros).alias(
                time_col
            ),
        )
    )


class LookupTable:
    """A checkpointed table with few rows per key that can be joined to a fact table with skewed keys."""

    def __init__(self, df: DataFrame, keys: Sequence[str] = ("region",)):
        self.rows = reliable_checkpoint(df)
        self.keys = list(keys)
        self.row_count, self.is_small = estimate_size(self.rows)

    def attach_to(
        self, facts_df: DataFrame, how: str = "inner", salt_by: str = "ts"
    ) -> DataFrame:
        """Join the lookup table to ``facts_df``, broadcasting it to avoid a shuffle if it is small enough.

        Otherwise use a salted join: each key's facts are hashed into ``SALT_BUCKETS`` buckets by ``salt_by``, and the
        lookup rows are replicated to every bucket. Adaptive query execution splits any partition that is still too large.
        """
        if self.is_small:
            return facts_df.join(F.broadcast(self.rows), self.keys, how)
        salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(salt_by), SALT_BUCKETS))
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _variable_size_sql(field: StructField) -> str:
    match field.dataType:
        case StringType() | BinaryType():
            return f"coalesce(octet_length(`{field.name}`), 0)"
        case ArrayType(elementType=NumericType()):
            return f"coalesce(8L * array_size(`{field.name}`), 0)"
        case AtomicType():
            return "0"
        case StructType(fields=fields) if all(
            isinstance(subfield.dataType, NumericType) for subfield in fields
        ):
            return str(_BYTES_PER_FIELD * len(fields))
    raise TypeError(
        f"Cannot measure column {field.name} of type {field.dataType.simpleString()}"
    )
