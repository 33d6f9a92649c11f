from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import MONDAY, at, prices, collect_sorted_rows, series
from wattline.market import DAY, SLOT
from wattline.operators import quality, spikes


def test_missing_intervals_groups_by_market_day_and_omits_empty_days(spark):
    rows = series("A", [1] * 287) + series(
        "A", [None] * 288 + [1] * 288, MONDAY + 2 * DAY
    )
    prices_df = prices(spark, [*rows, (at("2026-05-07 12:01"), "A", 1)])
    assert collect_sorted_rows(
        quality.missing_intervals(quality.count_daily_intervals(prices_df))
    ) == [
        (date(2026, 5, 4), "A", 287, 1),
        (date(2026, 5, 7), "A", 289, -1),
    ]
    scorecard = collect_sorted_rows(
        quality.build_daily_scorecard(prices_df), "market_day", "missing", "null_prices"
    )
    assert [counts for _, *counts in scorecard] == [[1, 0], [288, 0], [0, 288], [-1, 0]]


def test_fully_loaded_day_requires_exact_region_count(spark):
    rows = [
        row
        for region_count in (4, 5, 6)
        for n in range(region_count)
        for row in series(f"R{n}", [1] * 288, MONDAY + region_count * DAY)
    ]
    assert collect_sorted_rows(
        quality.find_fully_loaded_days(prices(spark, rows), 5)
    ) == [(date(2026, 5, 9), 5, 288, 1440)]


def test_gaps_are_detected_at_any_bitmap_offset(spark):
    gaps = {
        f"{start}+{length}": range(start, start + length)
        for start in range(1, 66)
        for length in (1, 63, 64, 129)
    }
    rows = [
        (MONDAY + n * SLOT, region)
        for region, gap in gaps.items()
        for n in range(330)
        if n not in gap
    ]
    unaligned_rows = [
        (MONDAY + gap[0] * SLOT + timedelta(microseconds=1), region)
        for region, gap in gaps.items()
    ]
    expected = [
        (region, MONDAY + gap[0] * SLOT, MONDAY + gap[-1] * SLOT, len(gap))
        for region, gap in gaps.items()
    ]
    assert collect_sorted_rows(
        quality.find_interval_gaps(prices(spark, rows + unaligned_rows))
    ) == sorted(expected)


def test_mean_negative_price_rounds_half_away_from_zero(spark):
    profile_df = quality.negative_prices(
        quality.compute_quality_stats(
            prices(spark, series("A", [-0.01, -0.02, 0, None]))
        )
    )
    assert collect_sorted_rows(profile_df) == [
        ("A", 2, Decimal("-0.02"), Decimal("-0.01"), Decimal("-0.02"))
    ]


def test_negative_price_periods_span_midnight_and_split_on_gaps_over_five_minutes(
    spark,
):
    start = at("2026-05-04 23:55")
    end = start + 599 * SLOT
    isolated_ts = start + 600 * SLOT + timedelta(microseconds=1)
    rows = [
        *series("A", [-1] * 600, start),
        (start + timedelta(minutes=1), "A", 50),
        (isolated_ts, "A", -7),
    ]
    periods = collect_sorted_rows(quality.negative_spells(prices(spark, rows)))
    assert periods == [
        ("A", start, end, 600, -1),
        ("A", isolated_ts, isolated_ts, 1, -7),
    ]


def test_z_scores_are_rounded_before_threshold_check(spark):
    rows = series("3.0029", [0] * 9 + [9, 100]) + series("3.0055", [0] * 9 + [8, 100])
    rows += series("7.875", [0] * 63 + [-1])
    rows += series("FLAT", [5] * 20) + series("ONE", [5]) + series("NONE", [None])
    assert collect_sorted_rows(
        spikes.price_spikes(prices(spark, rows)), "region", "z_score"
    ) == [
        ("3.0055", Decimal("3.01")),
        ("7.875", Decimal("-7.88")),
    ]


def test_z_scores_are_numerically_stable_under_large_price_offset(spark):
    pattern = [0, 0.01] * 40 + [0.2, -0.1]
    rows = series("LOW", pattern) + series(
        "HIGH", [99_999_000 + value for value in pattern]
    )
    high, low = (
        collect_sorted_rows(
            spikes.price_spikes(prices(spark, rows)).filter(f"region = '{region}'"),
            "ts",
            "z_score",
        )
        for region in ("HIGH", "LOW")
    )
    assert high == low and len(low) == 2


@pytest.fixture
def tied_spikes(spark):
    return prices(
        spark,
        series("b", [0] * 99 + [9])
        + series("B", [0] * 99 + [-9])
        + series("QUIET", [1] * 100),
    )


def test_top_spikes_breaks_ties_by_region_code_point_order(tied_spikes):
    spikes_df = spikes.price_spikes(tied_spikes)
    assert collect_sorted_rows(
        spikes.top_spikes(spikes_df, 1), "spike_rank", "region", "omitted"
    ) == [(1, "B", 1)]
    assert collect_sorted_rows(
        spikes.top_spikes(spikes_df), "spike_rank", "region", "omitted"
    ) == [(1, "B", 0), (2, "b", 0)]


def test_coincident_spikes_include_opposite_directions(tied_spikes):
    assert collect_sorted_rows(spikes.find_coincident_spikes(tied_spikes)) == [
        (MONDAY + 99 * SLOT, 2, 3, "B", Decimal("-9.90"))
    ]


def test_spike_episodes_in_opposite_directions_can_interleave(spark):
    rows = series("A", [100, -100, 120, -90] + [0] * 200, step=timedelta(minutes=2))
    episodes_df = spikes.find_spike_episodes(spikes.price_spikes(prices(spark, rows)))
    assert collect_sorted_rows(
        episodes_df, "direction", "intervals", "extreme_price"
    ) == [("down", 2, -100), ("up", 2, 120)]
