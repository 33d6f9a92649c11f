import random
import statistics
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import at, make_df
from wattline.functions import market_time, moments, numbers, paths
from wattline.schemas import (
    DOUBLE,
    LONG,
    METRIC,
    PRICE,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    build_schema,
)


def evaluate_expression(spark, data_type, values, expression) -> list:
    df = make_df(
        spark, build_schema(place=LONG, value=data_type), enumerate(values)
    ).repartition(2)
    return (
        df.select("place", expression.alias("result"))
        .toArrow()
        .sort_by("place")["result"]
        .to_pylist()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_decimal_rounds_half_away_from_zero_and_nulls_invalid_input(
    spark, either_mode
):
    valid = {
        "-2.345": "-2.35",
        "1.005": "1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        " +7 ": "7",
        ".5": "0.5",
        "5.": "5",
        "1.25E2": "125",
        "5e-3": "0.01",
        "1e+000002": "100",
        "0e99": "0",
        "1e-999999999999": "0",
        "99999999.994": "99999999.99",
    }
    invalid = ["99999999.995", "1e8", "1e999999999999", "NaN", "Infinity"]
    invalid += ["1,204.50", "5 MW", "5d", "0x1", "e5", "٥", "", None]
    parsed = evaluate_expression(
        spark, STRING, [*valid, *invalid], numbers.parse_decimal("value", PRICE)
    )
    assert parsed == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_parse_decimal_matches_reference_on_random_strings(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0001459.eE+- ,", k=rng.randrange(8)))
        for _ in range(20_000)
    ]
    expected = [by_hand.parse_decimal(text, 10, 2) for text in texts]
    assert (
        evaluate_expression(spark, STRING, texts, numbers.parse_decimal("value", PRICE))
        == expected
    )


def test_parse_decimal_allows_only_space_padding(spark):
    texts = [" 1 ", "\t1.5", "1.5\n", "\x001", "1\x7f", "\r1e0", "0e99999\x0b"]
    assert (
        evaluate_expression(spark, STRING, texts, numbers.parse_decimal("value", PRICE))
        == [1] + [None] * 6
    )


def test_parse_market_time_accepts_only_valid_times_in_report_format(
    spark, either_mode
):
    valid = {
        "2026/05/11 00:05:00": "2026-05-11 00:05",
        "2026/3/8 2:30:7": "2026-03-08 02:30:07",
        "2024/2/29 0:0:0": "2024-02-29",
    }
    invalid = [
        "2026/02/30 10:00:00",
        "2026/05/29 24:00:00",
        "2026/5/1 1:1:60",
        "2026-05-29 12:25:00",
        "2026/05/29 13:30",
    ]
    invalid += [
        "2026/05/11 00:05:00\n",
        " 2026/05/11 00:05:00",
        "0000/01/01 00:00:00",
        "26/5/1 0:0:0",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, STRING, [*valid, *invalid], market_time.parse_market_time("value")
    )
    assert parsed == [*map(at, valid.values()), *[None] * len(invalid)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_market_time_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    wall_times = [
        "2026-06-01",
        "2026-05-31 23:59:59.999999",
        "2026-03-08 02:30",
        "2026-11-01 15:30",
        "1969-12-31 23:00",
    ]
    instants = [at(wall_time) for wall_time in wall_times]
    extractors = (
        market_time.market_day,
        market_time.market_month,
        market_time.market_hour,
        market_time.market_weekday,
    )
    market_ts = market_time.to_market_time("value")
    parts = F.struct(
        market_ts,
        market_time.from_market_time(market_ts),
        *(extractor("value") for extractor in extractors),
    )
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, TIMESTAMP, instants, parts)
    ] == [
        (
            ts.replace(tzinfo=None),
            ts,
            ts.date(),
            f"{ts:%Y-%m}",
            ts.hour,
            ts.isoweekday(),
        )
        for ts in instants
    ]


def test_peak_window_includes_start_and_excludes_end(spark):
    instants = [
        datetime(2026, 5, 9, *hour_minute, tzinfo=UTC)
        for hour_minute in [(20, 55), (21, 0), (11, 55), (12, 0)]
    ]
    assert evaluate_expression(
        spark, TIMESTAMP, instants, market_time.is_peak("value")
    ) == [False, True, True, False]


def test_folder_date_parses_only_valid_date_suffixes(spark, either_mode):
    names = [
        "A_B_20260511",
        "_20260511",
        "20260511",
        "X_20260231",
        "X_2026051",
        "X_202605111",
        "X_20260511 ",
        None,
    ]
    assert (
        evaluate_expression(spark, STRING, names, paths.folder_date("value"))
        == [date(2026, 5, 11)] * 2 + [None] * 6
    )


def test_round_to_decimal_rounds_half_away_from_zero_despite_float_error(spark):
    values = [1.005, -1.005, 2.675, 1.00499999, 0.0, None]
    expected = [*map(Decimal, ["1.01", "-1.01", "2.68", "1.00", "0"]), None]
    assert (
        evaluate_expression(
            spark, DOUBLE, values, numbers.round_to_decimal(F.col("value"), PRICE)
        )
        == expected
    )


def test_finite_or_null_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(
        spark, DOUBLE, values, numbers.finite_or_null("value")
    ) == [1.5, None, None, None, None]


def test_rounded_mean_avoids_double_rounding(spark):
    pairs = [
        (total, count)
        for total in (-999_999, -3, -1, 0, 1, 3, 12_345)
        for count in (1, 8, 200, 201, 2016)
    ]
    sums_df = spark.createDataFrame(
        [*pairs, (0, 0)], "cents_total long, priced_rows long"
    )
    expected = [
        (Decimal(total) / count / 100).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for total, count in pairs
    ]
    assert [
        mean for (mean,) in sums_df.select(moments.rounded_mean(METRIC)).collect()
    ] == [*expected, None]


@pytest.mark.parametrize(
    "texts",
    [
        ["-20.48", "-0.01", "0", "20.47", "20.48"],
        ["99999999.99"] * 999 + ["99999999.98"],
        ["-99999999.99", "99999999.99"] * 500,
        ["-99999999.99"] * 1000,
    ],
)
def test_stddev_is_exact_over_full_price_range(spark, either_mode, texts):
    sums_df = make_df(spark, build_schema(price=PRICE), zip(texts)).agg(
        *moments.price_sums()
    )
    expected = float(statistics.stdev(map(Decimal, texts)))
    assert sums_df.select(moments.deviation()).first()[0] == pytest.approx(
        expected, rel=1e-14, abs=0
    )


def test_price_sums_do_not_overflow_on_long_history_of_extreme_prices(spark):
    sums_df = (
        spark.range(40_000_000)
        .selectExpr("if(id = 0, 999997.42, 999997.43) AS price")
        .agg(*moments.price_sums())
    )
    assert sums_df.select(moments.deviation()).first()[0] == pytest.approx(
        0.01 / 40_000_000**0.5, rel=1e-12, abs=0
    )


def test_conform_to_schema_raises_on_decimal_overflow(spark, either_mode):
    source_df = make_df(
        spark, build_schema(price=PRICE), [("999999.99",), (None,), ("1000000",)]
    )
    conformed_df = conform_to_schema(
        source_df.limit(2), build_schema(price=METRIC, note=STRING)
    )
    assert conformed_df.collect() == [(Decimal("999999.99"), None), (None, None)]
    with pytest.raises(PySparkException, match="price does not fit"):
        conform_to_schema(source_df, build_schema(price=METRIC)).collect()
