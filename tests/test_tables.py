from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    at,
    prices,
    collect_sorted_rows,
    series,
)
from wattline.market import HOUR, MARKET_ZONE, SLOT
from wattline.operators.joins import BROADCAST_SETTING
from wattline.sources import tables
from wattline.sources.storage import Folder
from wattline.sources.tables import Table
from wattline.sources.warehouse import PRICES

APRIL = at("2026-04-30 23:55")
MAY = at("2026-05-01 00:00")
JUNE = at("2026-06-01 00:00")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "price table [1]"), PRICES)
    table.append(prices(spark, [(APRIL, "A", 1), (MAY, "A", None), (MAY, "B", 3)]))
    return table


def content(table: Table) -> list[tuple]:
    return collect_sorted_rows(
        Table(table.spark, table.root.uri, table.layout).read(), "ts", "region", "price"
    )


def list_parquet_files(table: Table) -> list[str]:
    root = Path(table.root.uri.removeprefix("file:"))
    return sorted(str(path.relative_to(root)) for path in root.rglob("*.parquet"))


def test_missing_table_reads_as_empty_with_full_schema(spark, table, tmp_path):
    missing_table = Table(spark, str(tmp_path / "absent"), PRICES)
    assert missing_table.read().dtypes == table.read().dtypes
    assert missing_table.read().count() == 0 and missing_table.is_empty()
    assert not (tmp_path / "absent").exists()


def test_count_uses_parquet_footers_and_includes_nulls_and_duplicates(
    spark, table, tmp_path
):
    table.append(
        prices(
            spark, 2 * [*series("C", [None, 1] * 250, MAY), (None, "A"), (JUNE, None)]
        )
    )
    conf_before = spark.conf.getAll
    with table.staged(prices(spark, [(MAY, "UNPUBLISHED")])), recorded(
        spark
    ) as execution:
        count = table.count()
    assert count == table.read().count() == 1007
    assert execution.rows_read <= len(table.files())
    assert spark.conf.getAll == conf_before
    assert Table(spark, str(tmp_path / "absent"), PRICES).count() == 0


def test_result_is_cached_until_any_writer_changes_table(spark, table):
    cached_content = table.until_changed(content)
    other_writer = Table(spark, table.root.uri, PRICES)
    before = cached_content()
    other_writer.insert_absent(prices(spark, [(MAY, "B", 9)]))
    assert cached_content() is before
    other_writer.upsert(prices(spark, [(MAY, "B", 9)]))
    assert cached_content() == [(APRIL, "A", 1), (MAY, "A", None), (MAY, "B", 9)]


def test_month_partitions_use_market_time_and_are_pruned_on_read(table):
    assert collect_sorted_rows(table.read(), "market_month", "region") == [
        ("2026-04", "A"),
        ("2026-05", "A"),
        ("2026-05", "B"),
    ]
    assert all(
        "market_month=2026-05" in path for path in table.read(["2026-05"]).inputFiles()
    )


@pytest.mark.parametrize("part", [None, "length(region)"])
def test_files_are_sorted_by_day_region_and_time(spark, tmp_path, part):
    rows = [
        row
        for region in "BCA"
        for row in reversed(series(region, range(60), MAY, HOUR))
    ]
    with Table(spark, str(tmp_path), PRICES).staged(
        prices(spark, rows), part and F.expr(part)
    ):
        rows_by_file = [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.rglob("*.parquet")
        ]
    assert sum(map(len, rows_by_file)) == len(rows)
    for file_rows in rows_by_file:
        keys = [
            (row["ts"].astimezone(MARKET_ZONE).day, row["region"], row["ts"])
            for row in file_rows
        ]
        assert keys == sorted(keys)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_insert_absent_preserves_existing_rows_and_other_partitions(
    spark, configure, table, settings
):
    configure(settings)
    april_files = table.read(["2026-04"]).inputFiles()
    batch_df = prices(spark, [(MAY, "A", 9), (MAY, "a", 9), (JUNE, "A", 9)])
    table.insert_absent(batch_df)
    files = table.files()
    table.insert_absent(batch_df)
    assert content(table) == [
        (APRIL, "A", 1),
        (MAY, "A", None),
        (MAY, "B", 3),
        (MAY, "a", 9),
        (JUNE, "A", 9),
    ]
    assert table.files() == files
    assert table.read(["2026-04"]).inputFiles() == april_files


def test_stored_near_filters_by_key_for_small_batch(spark, table):
    table.append(prices(spark, series("C", range(500), MAY)))
    matched_df = table.stored_near(
        prices(spark, [(MAY, "B"), (MAY + 9 * HOUR, "C"), (MAY + HOUR, "NEW")])
    )
    assert collect_sorted_rows(matched_df, "ts", "region") == [
        (MAY, "B"),
        (MAY + 9 * HOUR, "C"),
    ]
    assert all("market_month=2026-05" in path for path in matched_df.inputFiles())


def test_stored_near_filters_by_time_for_batch_too_large_to_broadcast(
    spark, configure, table
):
    table.append(prices(spark, series("C", range(500), MAY)))
    configure({BROADCAST_SETTING: 1000})
    batch_df = prices(
        spark,
        [
            (ts, region)
            for ts in (MAY + HOUR, MAY + 40 * HOUR)
            for region in "CDEFGHIJKLMNOP"
        ],
    )
    assert collect_sorted_rows(table.stored_near(batch_df), "ts", "region") == [
        (MAY + HOUR, "C"),
        (MAY + 40 * HOUR, "C"),
    ]
    assert_tables_equal(table.absent(batch_df), batch_df.filter("region != 'C'"))


def test_upsert_avoids_shuffling_one_row_per_replaced_key(spark, table):
    table.append(prices(spark, series("C", range(5000), MAY)))
    with recorded(spark) as execution:
        table.upsert(prices(spark, series("C", [7] * 5000, MAY)))
    assert 5000 <= execution.rows_shuffled < 6000
    assert [price for _, region, price in content(table) if region == "C"] == [7] * 5000


def test_upsert_distinguishes_on_grid_and_off_grid_timestamps(spark, table):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        epoch + slot * SLOT + offset * microsecond
        for slot in range(-70, 70)
        for offset in (-1, 0, 1)
    ]
    keys = [(ts, region) for ts in timestamps for region in ("A", "A ")]
    table.overwrite(prices(spark, [(*key, 1) for key in keys]))
    table.upsert(
        prices(spark, [(*key, 2) for key in keys[::5]]),
        remove=prices(spark, keys[1::5]),
    )
    assert content(table) == [
        (*key, 1 if i % 5 else 2) for i, key in enumerate(keys) if i % 5 != 1
    ]


def test_upsert_overwrites_with_null_and_is_idempotent(spark, table):
    april_files = table.read(["2026-04"]).inputFiles()
    for _ in range(2):
        table.upsert(prices(spark, [(MAY, "B", None), (JUNE, "A", 9)]))
        assert content(table) == [
            (APRIL, "A", 1),
            (MAY, "A", None),
            (MAY, "B", None),
            (JUNE, "A", 9),
        ]
    assert table.read(["2026-04"]).inputFiles() == april_files


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(
        prices(spark, [(MAY, "A", 2)]), remove=prices(spark, [(APRIL, "A"), (MAY, "A")])
    )
    assert content(table) == [(MAY, "A", 2), (MAY, "B", 3)]


def test_overwrite_is_idempotent(spark, table):
    for _ in range(2):
        table.overwrite(prices(spark, [(MAY, "C", 5)]))
        assert content(table) == [(MAY, "C", 5)]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    before = content(table)
    updates_df = prices(spark, [(APRIL, "A", 7), (MAY, "A", 7)])
    with pytest.raises((PySparkException, Py4JJavaError), match="price does not fit"):
        table.upsert(updates_df.selectExpr("ts", "region", "price * 1e9 AS price"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "publish", lambda *_, **__: 1 / 0)
        table.upsert(updates_df)
    assert content(table) == before
    assert list_parquet_files(table) == table.files()
    table.upsert(updates_df)
    assert content(table) == [(APRIL, "A", 7), (MAY, "A", 7), (MAY, "B", 3)]


@pytest.mark.parametrize("moves", range(6))
def test_next_reader_completes_write_interrupted_after_commit_marker(
    spark, table, monkeypatch, moves
):
    original_move = Folder.move
    remaining_moves = iter(range(moves, -1, -1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "move",
            lambda *args: 1 / next(remaining_moves) and original_move(*args),
        )
        table.upsert(prices(spark, [(APRIL, "A", 7), (MAY, "A", 7)]))
    assert content(table) == [(APRIL, "A", 7), (MAY, "A", 7), (MAY, "B", 3)]


def test_second_writer_cannot_overwrite_pending_commit_marker(table):
    table.root.create_text(tables.MARKER, "first")
    with pytest.raises(FileExistsError):
        table.root.create_text(tables.MARKER, "second")


def test_repeated_upserts_leave_plain_parquet_without_stale_files(spark, table):
    for price in range(3):
        table.upsert(
            prices(spark, [(APRIL, "A", price), (MAY, "A", price), (MAY, "B", price)])
        )
        assert list_parquet_files(table) == table.files() and len(table.files()) == 2
    assert_tables_equal(spark.read.parquet(table.root.pattern()), table.read())


def test_overwrite_archives_files_from_previous_run(spark, table, monkeypatch):
    previous_files = table.files()
    monkeypatch.setattr(tables, "_written_in_this_run", set())
    table.append(prices(spark, [(JUNE, "A", 1)]))
    table.overwrite(prices(spark, [(MAY, "C", 5)]))
    assert collect_sorted_rows(spark.read.parquet(table.root.pattern()), "region") == [
        ("C",)
    ]
    assert [
        name.split("/", 2)[2]
        for name in list_parquet_files(table)
        if name.startswith(tables.REPLACED)
    ] == previous_files


def test_upsert_reads_only_key_columns_of_fully_replaced_partition(spark, table):
    with recorded(spark) as execution:
        table.upsert(prices(spark, [(MAY, "A", 7), (MAY, "B", 7)]))
    assert execution.ran("ReadSchema: struct<ts:timestamp,region:string>")
    assert not execution.ran("ReadSchema: struct<ts:timestamp,region:string,")


def test_read_rejects_unmigrated_parquet_directory(spark, tmp_path):
    prices(spark, [(MAY, "A", 1)]).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="migrate"):
        Table(spark, str(tmp_path / "plain"), PRICES).read()
