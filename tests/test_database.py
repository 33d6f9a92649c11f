from dataclasses import replace
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    MONDAY,
    assert_tables_equal,
    make_df,
    prices,
    collect_sorted_rows,
    series,
)
from wattline.market import DAY
from wattline.schemas import PRICE_ANALYTICS, PRICE_FORECAST, PRICE_KEY, PRICE_ROW
from wattline.sources.database import (
    CONNECTIONS_SETTING,
    ZONED_TIME_SETTING,
    Database,
    configured_database,
    embedded_database,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def test_round_trip_preserves_decimals_and_timestamps(spark, database):
    # Both instants are 01:30 in the session time zone, on either side of the DST transition.
    dst_ts, standard_ts = (
        datetime(2026, 11, 1, hour, 30, 0, 7, tzinfo=UTC) for hour in (5, 6)
    )
    rows = [
        (dst_ts, "Øst 😀 ", "-99999999.99", "999999999.999", None),
        (standard_ts, "Øst 😀 ", None, "0.001", 0),
        (standard_ts, ""),
    ]
    df = prices(spark, rows).drop("id")
    for _ in range(2):
        database.write(df, "spot", PRICE_ROW, mode="overwrite")
        assert_tables_equal(database.read(spark, "spot", PRICE_ROW), df)


@pytest.mark.parametrize("zoned_time", [False, True])
def test_append_keeps_all_rows_and_task_retries_are_idempotent(
    spark, database, monkeypatch, zoned_time
):
    database = replace(database, zoned_time=zoned_time)
    rows = series("A", range(40), step=DAY)
    original_fill = Database._fill
    database.write(prices(spark, rows), "spot", PRICE_ROW)
    monkeypatch.setattr(
        Database, "_fill", lambda *args: [original_fill(*args) for _ in range(2)]
    )
    database.write(prices(spark, rows[25:] * 2), "spot", PRICE_ROW)
    assert_tables_equal(
        database.read(spark, "spot", PRICE_ROW),
        prices(spark, rows + rows[25:] * 2).drop("id"),
    )


@pytest.mark.parametrize("mode", ["append", "overwrite", "upsert"])
def test_duplicate_key_rolls_back_write_and_drops_staging_tables(spark, database, mode):
    database.write(
        prices(spark, [(MONDAY, "A", 1)]), "spot", PRICE_ROW, "upsert", PRICE_KEY
    )
    duplicate_keys_df = prices(
        spark, [(MONDAY, "B", 2), (MONDAY, "A", 3), (MONDAY, "A", 4)]
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.write(duplicate_keys_df, "spot", PRICE_ROW, mode, PRICE_KEY)
    assert collect_sorted_rows(
        database.read(spark, "spot", PRICE_ROW), "region", "price"
    ) == [("A", 1)]
    user_tables_sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert collect_sorted_rows(
        spark.read.format("jdbc").load(url=database.url, query=user_tables_sql)
    ) == [("SPOT",)]


def test_database_reads_settings_from_session_config(spark, configure):
    configure({CONNECTIONS_SETTING: 3, ZONED_TIME_SETTING: True})
    with configured_database(spark) as database:
        assert (database.connections, database.zoned_time) == (3, True)


@pytest.mark.parametrize(
    ("schema", "values"),
    [
        (PRICE_ANALYTICS, ("-1.0001", 2, 3, 4, True, 5, "-0.000001", False)),
        (PRICE_FORECAST, ("999999.9999", 0, 1, MONDAY - DAY)),
    ],
)
def test_round_trip_preserves_analytics_and_forecasts(spark, database, schema, values):
    df = make_df(spark, schema, [(MONDAY, "A", *values), (MONDAY, "NULLS")])
    database.write(df, "outputs", schema)
    assert_tables_equal(database.read(spark, "outputs", schema), df)
