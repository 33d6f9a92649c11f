"""Audit each market day's regions by name against the configured region list.

The loader decides whether to skip a day from its region count, without checking names. An unlisted region can
therefore mask an absent one, or keep a complete day pending indefinitely. This audit detects both cases.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.market import SLOTS_PER_DAY
from wattline.operators.quality import count_daily_intervals, filter_market_days
from wattline.runtime import reliable_checkpoint

STATUSES = ("complete", "short", "absent", "unlisted")


@dataclass(frozen=True)
class RegionAudit:
    """``days`` has one row per day. ``findings`` lists short, absent and unlisted regions with their row counts."""

    days: DataFrame
    findings: DataFrame


def audit_regions(
    prices: DataFrame,
    regions: DataFrame,
    start: date,
    end: date,
    slots: int = SLOTS_PER_DAY,
) -> RegionAudit:
    """Audit every market day from ``start`` to ``end``, even empty ones, against ``regions`` (one row per region)."""
    expected = regions.select(
        "region", _explode_date_range(start, end), F.lit(True).alias("is_listed")
    )
    joined = expected.join(
        count_daily_intervals(filter_market_days(prices, start, end)),
        ["market_day", "region"],
        "full",
    )
    region_statuses = reliable_checkpoint(
        joined.selectExpr(
            "market_day",
            "region",
            f"""CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN row_count IS NULL THEN 'absent'
                     WHEN row_count < {slots} THEN 'short' ELSE 'complete' END AS status""",
            "coalesce(row_count, 0) AS row_count",
        )
    )
    count_exprs = {
        f"{status}_regions": F.count_if(F.col("status") == status)
        for status in STATUSES
    }
    status_counts = region_statuses.groupBy("market_day").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.expr("min(nullif(row_count, 0)) AS fewest_rows"),
    )
    all_days = (
        prices.sparkSession.range(1)
        .select(_explode_date_range(start, end))
        .join(status_counts, "market_day", "left")
        .fillna(0)
    )
    daily_summary = all_days.selectExpr(
        "market_day",
        *count_exprs,
        "short_regions + absent_regions = 0 AS is_complete",
        f"absent_regions = unlisted_regions AND fewest_rows >= {slots} AS is_skipped",
    )
    return RegionAudit(daily_summary, region_statuses.filter("status != 'complete'"))


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end))).alias("market_day")
