import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import by_hand
from tests.support import MONDAY, prices, collect_sorted_rows, series
from wattline.market import MARKET_ZONE, SLOT
from wattline.operators import market_value
from wattline.plans.metrics import approx_price_quantiles

ONE_MICROSECOND = timedelta(microseconds=1)


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    groups = defaultdict(list)
    for (ts, region), (price, *_) in by_hand.load_prices(sample_dir).items():
        if price is not None:
            groups[region, f"{ts.astimezone(MARKET_ZONE):%Y-%m}"].append(price)
    actual = collect_sorted_rows(approx_price_quantiles(spark, sample_dir))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:3] for row in actual] == [
        (*group, pct) for group in sorted(groups) for pct in percentiles
    ]
    for region, month, pct, count, price in actual:
        sorted_prices = sorted(groups[region, month])
        tolerance = 0.001 * count + 1
        assert count == len(sorted_prices) and price in sorted_prices
        assert (
            bisect_left(sorted_prices, price) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(sorted_prices, price) + tolerance
        )


def test_average_price_is_weighted_by_demand(spark):
    rows = [
        (MONDAY + n * SLOT, "A", *row)
        for n, row in enumerate([(100, 3600), (20, 1200), (999, 0), (None, 1200)])
    ]
    weighted_df = market_value.compute_demand_weighted_prices(prices(spark, rows))
    assert collect_sorted_rows(weighted_df) == [
        ("A", MONDAY.date(), 2, 400, 32_000, 80, 60)
    ]


def test_supply_margins_round_down_to_bucket(spark):
    supplies = [10, 999.999, 1000, 1099.999, 1100, 9000]
    rows = [
        (MONDAY + n * SLOT, "A", 1, 1000, supply) for n, supply in enumerate(supplies)
    ]
    buckets_df = market_value.aggregate_by_supply_margin(prices(spark, rows))
    assert collect_sorted_rows(buckets_df, "margin_pct", "intervals") == [
        (-10, 2),
        (0, 2),
        (10, 1),
        (100, 1),
    ]
