import pytest

from tests import support
from tests.support import assert_tables_equal, report, make_solution_record
from wattline.cli import STREAMS, main
from wattline.jobs.migrate import MigrationError
from wattline.plans.spikes import TOP_SPIKES_SQL
from wattline.schemas import PRICE_ROW
from wattline.sources.database import embedded_database

MAY_DATE_ARGS = ["--start", "2026-05-01", "--end", "2026-05-31"]


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command: str, *args: str) -> str:
        main([command, warehouse.root, *args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def archive(tmp_path) -> list[str]:
    records = [
        make_solution_record(f"2026/05/11 00:{minute}:00", region, str(minute))
        for region in "AB"
        for minute in (5, 10, 15)
    ]
    return [
        "--archive",
        support.write_tree(
            tmp_path / "raw", {"RUNS_20260511/run.csv": report(*records)}
        ),
        *MAY_DATE_ARGS,
    ]


def test_pipeline_stages_run_individually(run, warehouse, archive, tmp_path):
    assert "TOTAL" in run("ingest", *archive, "--region-count", "2", "--dry-run")
    assert warehouse["spot_prices"].is_empty()
    run("ingest", *archive, "--region-count", "2")
    run("rollup")
    assert (
        support.collect_sorted_rows(
            warehouse["day_bars"].read(), "open_price", "close_price"
        )
        == [(5, 15)] * 2
    )
    assert "missing_intervals|WARN" in run("validate")
    run("analytics")
    run("forecast", "--region", "A", "--run-time", "2026-05-11T06:00")
    run("export", "--target", str(tmp_path / "series"))
    row_counts = [
        warehouse[name].read().count()
        for name in ("spot_prices", "price_analytics", "price_forecast")
    ]
    assert row_counts == [6, 6, 2016]
    run("forecast", "--region", "B", "--days", "1")
    assert warehouse["price_forecast"].read().filter("region = 'B'").count() == 288


def test_migrate_watch_refresh_and_compact(run, warehouse, archive, tiny_dir):
    run("migrate", "--source", f"{tiny_dir}/spot_prices.parquet")
    migrated_count = warehouse["spot_prices"].read().count()
    run("watch", *archive)
    assert warehouse["spot_prices"].read().count() == migrated_count + 6
    packed_args = [
        "--archive",
        f"{tiny_dir}/report_files.parquet",
        "--packed",
        *MAY_DATE_ARGS,
    ]
    assert "HUB1" in run(
        "refresh",
        *packed_args,
        "--regions",
        f"{tiny_dir}/market_regions.parquet",
        "--retries",
        "0",
    )
    loaded_count = warehouse["spot_prices"].read().count()
    files_before = warehouse["spot_prices"].files()
    run("compact", "spot_prices")
    assert warehouse["spot_prices"].read().count() == loaded_count > migrated_count + 6
    assert len(warehouse["spot_prices"].files()) < len(files_before)


def test_day_completeness_uses_configured_regions(
    spark, run, warehouse, archive, tmp_path
):
    data_dir = support.write_data_dir(tmp_path / "data", market_regions=[("A", None)])
    region_args = ["--regions", f"{data_dir}/market_regions.parquet"]
    warehouse["spot_prices"].append(
        support.prices(
            spark, support.series("TRIAL", [1] * 288, support.at("2026-05-11"))
        )
    )
    assert "RUNS_20260511" not in run("ingest", *archive, *region_args, "--dry-run")
    findings = run(
        "audit", *region_args, "--start", "2026-05-11", "--end", "2026-05-11"
    ).replace(" ", "")
    assert (
        "|A|absent|0|" in findings
        and "|TRIAL|unlisted|288|" in findings
        and "|false|true|" in findings
    )
    with pytest.raises(SystemExit):
        run("ingest", *archive)


def test_publish_and_migrate_round_trip_prices(spark, run, warehouse):
    prices_df = support.prices(spark, support.series("A", [1, None, 3])).select(
        PRICE_ROW.names
    )
    warehouse["spot_prices"].append(prices_df)
    with embedded_database(spark) as database:
        run("publish", "--url", database.url)
        run("publish", "--url", database.url, "--table", "spot_prices")
        warehouse["spot_prices"].overwrite(prices_df.limit(0))
        run("migrate", "--source", "spot_prices", "--url", database.url)
    assert_tables_equal(
        warehouse["spot_prices"].read().select(prices_df.columns), prices_df
    )


def test_migrate_rejects_database_table_with_duplicate_rows(spark, run):
    with embedded_database(spark) as database:
        database.write(
            support.prices(spark, support.series("A", [1]) * 2), "doubled", PRICE_ROW
        )
        with pytest.raises(MigrationError, match="has 2 rows"):
            run("migrate", "--source", "doubled", "--url", database.url)


def test_builtin_query_is_listed_shown_and_written(spark, tiny_dir, tmp_path, capsys):
    main(["queries"])
    assert "top_spikes: The 50 largest spikes" in capsys.readouterr().out
    main(["query", "top_spikes", "--data", tiny_dir], spark)
    assert "|spike_rank|" in capsys.readouterr().out
    main(
        ["query", "top_spikes", "--data", tiny_dir, "--target", str(tmp_path / "top")],
        spark,
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "top")),
        support.run_sql(tiny_dir, TOP_SPIKES_SQL),
    )


@pytest.mark.parametrize("table", STREAMS)
def test_each_stream_writes_to_its_table(run, warehouse, tiny_dir, table):
    run("migrate", "--source", f"{tiny_dir}/spot_prices.parquet")
    count_before = warehouse[table].read().count()
    run("stream", table, "--data", tiny_dir)
    assert warehouse[table].read().count() > count_before
