"""Detect price spikes: prices far from their region's mean, measured in standard deviations.

Z-scores are rounded to two decimal places before the threshold check, so 3.006 is a spike and 3.004 is not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattline.functions import moments
from wattline.functions.numbers import to_cents, round_to_decimal
from wattline.operators.joins import LookupTable
from wattline.operators.runs import sessionize_rows

SPIKE_THRESHOLD = 3.0
TOP_SPIKES = 50
Z_SCORE_TYPE = DecimalType(10, 2)
# An out-of-sample price doesn't contribute to the baseline standard deviation, so its z-score can be far larger.
WIDE_Z_SCORE_TYPE = DecimalType(18, 2)


def compute_region_price_stats(prices: DataFrame) -> DataFrame:
    """Compute summary price statistics per region over the full history, including spikes."""
    region_totals = prices.groupBy("region").agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *moments.price_sums(),
    )
    return region_totals.select(
        "region",
        "row_count",
        "priced_rows",
        moments.mean().alias("mean_price"),
        moments.deviation().alias("std_price"),
        "min_price",
        "max_price",
    )


def compute_baselines(prices: DataFrame) -> LookupTable:
    """Build a lookup table of each region's baseline (mean and standard deviation) for computing z-scores."""
    return compute_baselines_from_sums(
        prices.withColumns(moments.sum_terms(to_cents("price")))
    )


def compute_baselines_from_sums(partial_sums: DataFrame) -> LookupTable:
    """Build the per-region baselines from pre-aggregated price sums, such as daily totals."""
    region_totals = partial_sums.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in moments.SUM_COLUMNS)
    )
    return LookupTable(
        region_totals.select(
            "region",
            "priced_rows",
            "cents_total",
            moments.deviation().alias("deviation"),
        )
    )


def with_z_scores(prices: DataFrame, against: LookupTable | None = None) -> DataFrame:
    """Add the unrounded z-score ``z`` of each price against its region's baseline, by default computed from ``prices``.

    ``z`` is null if the price is null or the standard deviation is 0 or undefined. Regions without a baseline are
    dropped.
    """
    with_baseline = (against or compute_baselines(prices)).attach_to(prices)
    return with_baseline.select(
        *prices.columns, moments.z_score("price", F.col("deviation")).alias("z")
    )


def is_spike(threshold: float = SPIKE_THRESHOLD) -> Column:
    """Return a predicate that is true when the rounded absolute value of ``z`` exceeds the threshold."""
    abs_z = F.abs("z")
    # The cheap first comparison short-circuits the decimal arithmetic for most rows.
    return (abs_z > threshold - 0.01) & (
        round_to_decimal(abs_z, WIDE_Z_SCORE_TYPE) > threshold
    )


def filter_spikes(
    scored: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    kind: DecimalType = Z_SCORE_TYPE,
) -> DataFrame:
    """Filter to spike rows and replace ``z`` with the rounded ``z_score``."""
    return (
        scored.filter(is_spike(threshold))
        .withColumn("z_score", round_to_decimal(F.col("z"), kind))
        .drop("z")
    )


def price_spikes(
    prices: DataFrame,
    against: LookupTable | None = None,
    threshold: float = SPIKE_THRESHOLD,
) -> DataFrame:
    """Return ``region``, ``ts``, ``price`` and the signed ``z_score`` of every upward or downward spike."""
    return filter_spikes(
        with_z_scores(prices.select("region", "ts", "price"), against), threshold
    )


def top_spikes(spikes: DataFrame, limit: int = TOP_SPIKES) -> DataFrame:
    """Return the top spikes by absolute z-score, with their ``spike_rank`` and the number of spikes ``omitted``.

    Ties are broken by region, then timestamp.
    """
    with_sort_key = spikes.selectExpr(
        "-abs(z_score) AS size", "region", "ts", "price", "z_score"
    )
    top_rows = with_sort_key.orderBy("size", "region", "ts").limit(limit)
    return (
        top_rows.agg(
            F.sort_array(F.collect_list(F.struct(*top_rows.columns))).alias("ranking")
        )
        .select(F.posexplode("ranking").alias("place", "spike"))
        .select(
            (F.col("place") + 1).alias("spike_rank"),
            "spike.*",
            spikes.select(F.greatest(F.count("*") - limit, F.lit(0)))
            .scalar()
            .alias("omitted"),
        )
        .drop("size")
    )


def find_spike_episodes(spikes: DataFrame) -> DataFrame:
    """Sessionize consecutive spikes with the same region and direction into episodes, each with its extreme price."""
    with_direction = spikes.selectExpr(
        "region",
        "ts",
        "if(z_score > 0, 'up', 'down') AS direction",
        "1L AS intervals",
        "price AS high",
        "price AS low",
    )
    episodes = sessionize_rows(
        with_direction,
        ["region", "direction"],
        {"intervals": F.sum, "high": F.max, "low": F.min},
    )
    return episodes.selectExpr(
        "region",
        "start_ts",
        "end_ts",
        "direction",
        "intervals",
        "if(direction = 'up', high, low) AS extreme_price",
    )


def find_coincident_spikes(
    prices: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Find timestamps at which two or more regions spike, and the region with the largest absolute z-score at each."""
    scored = with_z_scores(
        prices.filter("price IS NOT NULL").select("region", "ts", "price")
    )
    flagged = scored.select(
        "ts",
        "region",
        F.when(is_spike(threshold), round_to_decimal(F.col("z"), Z_SCORE_TYPE)).alias(
            "z_score"
        ),
    )
    return (
        # Hash-aggregate non-spiking regions into one row per timestamp, so only spikes are sorted to find the top one.
        flagged.groupBy(
            "ts", F.expr("if(z_score IS NULL, NULL, region) AS region"), "z_score"
        )
        .agg(F.count("*").alias("regions"))
        .groupBy("ts")
        .agg(
            F.count("z_score").alias("spiking_regions"),
            F.sum("regions").alias("priced_regions"),
            F.expr(
                "min(struct(-abs(z_score), region, z_score)) FILTER (WHERE z_score IS NOT NULL) AS top"
            ),
        )
        .filter("spiking_regions > 1")
        .selectExpr(
            "ts",
            "spiking_regions",
            "priced_regions",
            "top.region AS top_region",
            "top.z_score AS top_z_score",
        )
    )
