"""Compare each built-in query with its reference SQL on sample data, edge cases and empty tables."""

import random
from datetime import timedelta

import pytest

from tests import support
from tests.events import recorded
from tests.support import (
    MONDAY,
    at,
    make_feed_row,
    report,
    series,
    make_solution_record,
    make_zip,
)
from wattline.market import DAY, HOUR, SLOT, WEEK
from wattline.runtime import reliable_checkpoint

QUERIES = support.get_builtin_queries()
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# The JVM does not JIT-compile methods with more bytes of bytecode than this; they run interpreted, many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset with gaps, nulls, ties, unaligned timestamps, similar region names and corrupt input.

    A region with only two prices is extrapolated linearly for a week, so the difference between them must be small
    enough that the forecast does not overflow its column type.
    """
    rng = random.Random(7)

    def random_prices(count: int) -> list:
        return [
            rng.choice([None, 0, 900.0, -400.0] + [rng.uniform(-10, 90)] * 70)
            for _ in range(count)
        ]

    def random_demand() -> int | None:
        return rng.choice([None, 0] + [rng.randrange(900, 1100)] * 30)

    def random_timestamp_str() -> str:
        return f"2026/5/{rng.choice([17, 30, 31])} 9:{5 * rng.randrange(6)}:0"

    rows = [
        *series("A", random_prices(4200), at("2026-05-15 20:00")),
        *series("a", random_prices(400), at("2026-02-27 23:00"), 5 * HOUR),
        *series(
            "A ",
            random_prices(300),
            at("2026-05-28 23:00"),
            timedelta(seconds=149, microseconds=500_000),
        ),
        *series("", random_prices(30), MONDAY, WEEK),
        *series("ØST", random_prices(600), at("2026-03-08 00:00")),
        *series("OLD", random_prices(200), at("1969-12-25 00:00"), 2 * HOUR),
        *series("UP", [10] * 30 + [90]),
        *series("DOWN", [10] * 30 + [-90]),
        *series("FLAT", [40] * 50),
        *series("ZERO", [0] * 3),
        *series("ONE", [12.5]),
        *series("TWO", [1, 50]),
        *series("NONE", [None] * 4),
    ]
    spot_rows = [
        (ts, region, price, random_demand(), rng.choice([None, 950, 2500]), n)
        for n, (ts, region, price, _) in enumerate(rows)
        if region != "A" or ts.day == 23 or rng.random() > 0.01
    ]
    feed_rows = [
        make_feed_row(
            seq,
            rng.choice([random_timestamp_str()] * 9 + ["2026/02/30 1:0:0", None]),
            rng.choice(["A", "A", "A", "a", "", "FLAT", "NEW", "ELEVENCHARS", None]),
            rng.choice(
                [f"{rng.uniform(-900, 900):.3f}"] * 9
                + ["1.5e2", " 7 ", "NaN", "", None, "99999999.995"]
            ),
            rng.choice(["1000", "+999.9995", "0"] * 4 + ["1 MW", None]),
            rng.choice(["", None, "0", "1200.5"] * 4 + ["?"]),
            rng.choice(["0"] * 12 + ["1", "0.0", None]),
        )
        for seq in range(600)
    ]
    forecast_keys = [
        (region, at("2026-05-29 12:00") + step * 7 * SLOT)
        for region in ("A", "GONE")
        for step in range(60)
    ]
    forecast_rows = [
        (
            ts,
            region,
            *(rng.choice([None] + [value] * 5) for value in (40, 0, 80)),
            at("2026-05-29"),
        )
        for region, ts in forecast_keys
    ]
    values = [None, float("nan"), float("inf"), 1.00005, -2.00015, 40.123456, 55.0]
    run_rows = [
        (
            at("2026-05-28") + day * DAY,
            region,
            ts.replace(tzinfo=None),
            *rng.choices(values, k=3),
        )
        for day in range(3)
        for region, ts in rng.sample(forecast_keys, 70)
    ]
    archive = {
        "X_20260511/a.csv": report(
            make_solution_record(), make_solution_record(rrp="11")
        ),
        "X_20260516/b.ZIP": make_zip(
            report(
                make_solution_record(region="NEW"),
                make_solution_record("2026/5/11 0:10:0", "NEW", "400"),
            )
        ),
        "X_20260516/c.zip": b"no zip",
        "X_20260231/a.csv": b"",
        "X_20260601/a.csv": report(make_solution_record(region="JUNE")),
        "X_20260511/deep/a.csv": b"",
        "20260511/a.csv": b"",
        "X_20260511/a.txt": b"",
    }
    return support.write_data_dir(
        tmp_path_factory.mktemp("awkward"),
        spot_prices=rng.sample(spot_rows, len(spot_rows)),
        price_feed=rng.sample(feed_rows, len(feed_rows)) + feed_rows[::9],
        price_forecast=forecast_rows,
        forecast_runs=run_rows + run_rows[::5],
        market_regions=[("A", None)],
        report_files=[(path, MONDAY, content) for path, content in archive.items()],
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return support.write_data_dir(tmp_path_factory.mktemp("empty"))


def check(spark, name: str, data_dir: str) -> int:
    query, sql = QUERIES[name]
    with recorded(spark) as execution:
        result_df = query(spark, data_dir)
        actual = result_df.toArrow()
    assert execution.plans and not list(filter(execution.ran, UNSCALABLE_OPERATORS))
    assert support.max_generated_method_size(result_df) < JIT_METHOD_SIZE_LIMIT
    if sql:
        support.assert_tables_equal(actual, support.run_sql(data_dir, sql))
    return actual.num_rows


def test_detects_cross_join_upstream_of_checkpoint(spark, monkeypatch):
    monkeypatch.setitem(
        QUERIES,
        "planted",
        (
            lambda *_: reliable_checkpoint(spark.range(3).crossJoin(spark.range(3))),
            None,
        ),
    )
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        check(spark, "planted", "")


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_on_sample_data(spark, sample_dir, name):
    assert check(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_cases_with_broadcast_disabled(
    spark, configure, awkward_dir, name
):
    configure(support.NO_BROADCAST_CONF)
    assert check(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "validate_prices": 1,
        "load_audit": 1,
        "daily_refresh_retry": 5,
        "audit_configured_regions": 31,
    }
    assert check(spark, name, empty_dir) == expected_row_counts.get(name, 0)
