"""The ``wattline`` CLI. Configure Spark as usual, through ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline import plans
from wattline.jobs.analytics import build_analytics
from wattline.jobs.exports import export_series
from wattline.jobs.forecast import FORECAST_DAYS, forecast_and_store
from wattline.jobs.ingest import BackfillConfig, dry_run, ingest
from wattline.jobs.migrate import migrate, read_old_table
from wattline.jobs.publish import PUBLISHED, publish
from wattline.jobs.refresh import MAX_RETRIES, RETRY_DELAY, DailyRefresh
from wattline.jobs.rollups import build_rollups
from wattline.jobs.validate import SECTION_SORT_KEYS, validate
from wattline.operators.region_audit import audit_regions
from wattline.runtime import build_session
from wattline.schemas import SPOT_PRICES
from wattline.sources.archive import FolderArchive, TableArchive
from wattline.sources.database import Database
from wattline.sources.datasets import SCHEMAS, stream_dataset
from wattline.sources.warehouse import TABLE_SPECS, Warehouse
from wattline.streaming import forecasts, loading, monitoring
from wattline.streaming.runner import StreamConfig

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 100
STREAMS = (
    "spot_prices",
    "daily_completeness",
    "rolling_metrics",
    "spike_alerts",
    "negative_spells",
    "live_scores",
    "price_forecast",
    "forecast_errors",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if one is needed and none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattline").setLevel(logging.INFO)
    if options.command == "queries":
        _list_queries()
        return
    spark = spark or build_session(f"wattline {options.command}")
    if options.command == "query":
        _query(spark, options)
    else:
        options.action(Warehouse(spark, options.warehouse), options)


def _list_queries() -> None:
    """List the built-in queries and their descriptions."""
    print(
        "\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in plans.catalog().items()
        )
    )


def _query(spark: SparkSession, options: Arguments) -> None:
    """Run a built-in query on a folder of input tables."""
    result_df = plans.catalog()[options.name](spark, options.data)
    if options.target:
        result_df.write.parquet(options.target)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(warehouse: Warehouse, options: Arguments) -> None:
    """Load the pending day folders of a raw archive into the price table."""
    backfill = _build_backfill(warehouse.spark, options)
    prices = warehouse["spot_prices"]
    if options.dry_run:
        dry_run(backfill, prices.read()).show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        ingest(backfill, prices, warehouse["rejected_files"])


def _validate(warehouse: Warehouse, _: Arguments) -> None:
    """Validate the price table and write a graded data quality report."""
    report = validate(
        warehouse["spot_prices"].read(), warehouse.path("validation_reports")
    )
    report.summary.show(truncate=False)
    for name in SECTION_SORT_KEYS:
        print(name)
        report.section(name).show(MAX_DISPLAY_ROWS, truncate=False)


def _analytics(warehouse: Warehouse, _: Arguments) -> None:
    """Recompute the rolling, peak and anomaly metrics."""
    build_analytics(warehouse["spot_prices"].read(), warehouse["price_analytics"])


def _forecast(warehouse: Warehouse, options: Arguments) -> None:
    """Backtest each region's model and store its forecast for the coming days."""
    tables = (
        warehouse["spot_prices"].read(),
        warehouse["price_forecast"],
        warehouse["forecast_backtests"],
    )
    errors_df = forecast_and_store(
        *tables, options.region, options.run_time, options.days
    )
    errors_df.orderBy("region").show(MAX_DISPLAY_ROWS, truncate=False)


def _refresh(warehouse: Warehouse, options: Arguments) -> None:
    """Run the daily pipeline (ingest, validate, analytics and forecast) with retries."""
    refresh = DailyRefresh(warehouse, _build_backfill(warehouse.spark, options))
    refresh.run(options.retries, options.retry_delay).orderBy("region").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _migrate(warehouse: Warehouse, options: Arguments) -> None:
    """Migrate an existing price table from Parquet or a database into the warehouse."""
    if options.url:
        migrate(
            _build_database(options).read(warehouse.spark, options.source, SPOT_PRICES),
            warehouse,
        )
    else:
        migrate(read_old_table(warehouse.spark, options.source), warehouse)


def _publish(warehouse: Warehouse, options: Arguments) -> None:
    """Sync keyed tables to a relational database, inserting new prices and replacing results."""
    publish(
        {name: warehouse[name].read() for name in options.table or PUBLISHED},
        _build_database(options),
    )


def _rollup(warehouse: Warehouse, _: Arguments) -> None:
    """Rebuild the half-hourly, daily and monthly price bars."""
    build_rollups(warehouse["spot_prices"].read(), warehouse)


def _audit(warehouse: Warehouse, options: Arguments) -> None:
    """Check each day's region names against the configured regions."""
    regions_df = _regions(warehouse.spark, options)
    audit = audit_regions(
        warehouse["spot_prices"].read(), regions_df, options.start, options.end
    )
    audit.days.orderBy("market_day").show(MAX_DISPLAY_ROWS, truncate=False)
    audit.findings.orderBy("market_day", "region").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _export(warehouse: Warehouse, options: Arguments) -> None:
    """Export each region's prices as an ordered training series."""
    export_series(warehouse["spot_prices"].read(), options.target)


def _compact(warehouse: Warehouse, options: Arguments) -> None:
    """Compact the small files that streaming writes leave in a table."""
    table = warehouse[options.table]
    table.overwrite(table.read())


def _watch(warehouse: Warehouse, options: Arguments) -> None:
    """Load report files as they land in a raw archive."""
    tables = (warehouse["spot_prices"], warehouse["rejected_files"])
    config = _run(warehouse, "reports", options)
    loading.stream_archive_reports(
        FolderArchive(warehouse.spark, options.archive),
        *tables,
        options.start,
        options.end,
        config,
    )


def _stream(warehouse: Warehouse, options: Arguments) -> None:
    """Incrementally update a table from Parquet files as they land in a data folder."""
    _start_stream(warehouse, options).awaitTermination()


def _start_stream(warehouse: Warehouse, options: Arguments) -> StreamingQuery:
    def read_stream(name: str):
        return stream_dataset(
            warehouse.spark, options.data, name, options.files_per_batch
        )

    table = warehouse[options.table]
    config = _run(warehouse, options.table, options)
    match options.table:
        case "spot_prices":
            return loading.insert_prices(
                read_stream("price_feed"), table, warehouse["feed_quarantine"], config
            )
        case "daily_completeness":
            return loading.track_completeness(read_stream("price_feed"), table, config)
        case "rolling_metrics":
            return monitoring.maintain_rolling_metrics(
                read_stream("spot_prices"), table, config
            )
        case "spike_alerts":
            return monitoring.raise_spike_alerts(
                read_stream("price_feed"),
                warehouse["spot_prices"].read(),
                table,
                config,
            )
        case "negative_spells":
            return monitoring.track_negative_spells(
                read_stream("spot_prices"), table, config
            )
        case "live_scores":
            return monitoring.score_anomalies(
                read_stream("price_feed"),
                warehouse["spot_prices"].read(),
                table,
                config,
            )
        case "price_forecast":
            return forecasts.upsert_forecasts(
                read_stream("forecast_runs"), table, config
            )
    return forecasts.track_forecast_error(
        read_stream("forecast_runs"), read_stream("spot_prices"), table, config
    )


def _run(warehouse: Warehouse, name: str, options: Arguments) -> StreamConfig:
    return StreamConfig(warehouse.path(f"_streams/{name}"), options.every)


def _build_backfill(spark: SparkSession, options: Arguments) -> BackfillConfig:
    if options.packed:
        archive = TableArchive(
            spark.read.schema(SCHEMAS["report_files"]).parquet(options.archive)
        )
    else:
        archive = FolderArchive(spark, options.archive)
    region_count = (
        _regions(spark, options).count() if options.regions else options.region_count
    )
    return BackfillConfig(archive, options.start, options.end, region_count)


def _regions(spark: SparkSession, options: Arguments) -> DataFrame:
    return spark.read.schema(SCHEMAS["market_regions"]).parquet(options.regions)


def _build_database(options: Arguments) -> Database:
    return Database(
        options.url, connections=options.connections, zoned_time=options.zoned_time
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattline", description="Jobs over five-minute electricity prices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.add_argument(
            "warehouse", help="the folder that holds the stored tables"
        )
        subparser.set_defaults(action=action)
        return subparser

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--start", required=True, type=date.fromisoformat, help="the first day"
    )
    date_args.add_argument(
        "--end", required=True, type=date.fromisoformat, help="the last day"
    )
    archive_args = argparse.ArgumentParser(add_help=False, parents=[date_args])
    archive_args.add_argument(
        "--archive", required=True, help="the folder that holds the day folders"
    )
    backfill_args = argparse.ArgumentParser(add_help=False, parents=[archive_args])
    backfill_args.add_argument(
        "--packed",
        action="store_true",
        help="the archive is a Parquet table with a row per file",
    )
    region_group = backfill_args.add_mutually_exclusive_group(required=True)
    region_group.add_argument(
        "--regions", help="the Parquet table of the configured regions"
    )
    region_group.add_argument(
        "--region-count", type=int, help="their number, if there is no such table"
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running; by default stop when caught up",
    )
    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most to open at once",
    )
    jdbc_args.add_argument(
        "--zoned-time",
        action="store_true",
        help="the database's timestamps carry a zone",
    )

    add_command("ingest", _ingest, backfill_args).add_argument(
        "--dry-run", action="store_true", help="only show the counts"
    )
    add_command("validate", _validate)
    add_command("analytics", _analytics)
    forecast_parser = add_command("forecast", _forecast)
    forecast_parser.add_argument(
        "--region",
        action="append",
        help="a region to forecast; repeatable, by default all",
    )
    forecast_parser.add_argument(
        "--days",
        type=int,
        default=FORECAST_DAYS,
        help="how far ahead (default %(default)s)",
    )
    forecast_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="the run's time in ISO form; by default now",
    )
    refresh_parser = add_command("refresh", _refresh, backfill_args)
    refresh_parser.add_argument(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        help="further tries at a failed task",
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=_parse_seconds,
        default=RETRY_DELAY,
        help="the seconds to wait before each",
    )
    migrate_parser = add_command("migrate", _migrate, jdbc_args)
    migrate_parser.add_argument(
        "--source",
        required=True,
        help="the table's Parquet folder, or with --url its name",
    )
    migrate_parser.add_argument(
        "--url", help="the JDBC address of the database that holds it"
    )
    publish_parser = add_command("publish", _publish, jdbc_args)
    publish_parser.add_argument(
        "--table",
        action="append",
        choices=PUBLISHED,
        help="repeatable; by default all three",
    )
    publish_parser.add_argument(
        "--url", required=True, help="the JDBC address of the database"
    )
    add_command("rollup", _rollup)
    add_command("audit", _audit, date_args).add_argument(
        "--regions", required=True, help="the table of the configured regions"
    )
    add_command("export", _export).add_argument(
        "--target", required=True, help="a folder that doesn't exist yet"
    )
    add_command("compact", _compact).add_argument(
        "table", choices=TABLE_SPECS, help="the table to rewrite"
    )
    add_command("watch", _watch, archive_args, trigger_args)
    stream_parser = add_command("stream", _stream, trigger_args)
    stream_parser.add_argument(
        "table", choices=STREAMS, help="the table to keep current"
    )
    stream_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files in a micro-batch; the feed is never cut",
    )

    subparsers.add_parser("queries", help=_list_queries.__doc__)
    query_parser = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.add_argument(
        "name",
        choices=plans.catalog(),
        metavar="name",
        help="a name from the queries command",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    query_parser.add_argument(
        "--target",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    return parser
