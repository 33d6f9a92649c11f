"""Tests for the backfill job. All archives built here, including the corrupt files, are synthetic."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import pyarrow.parquet as pq
import pytest

from tests import by_hand, support
from tests.events import recorded
from tests.support import (
    at,
    report,
    collect_sorted_rows,
    make_solution_record,
    make_zip,
)
from wattline.jobs.ingest import BackfillConfig, ingest, load_folders
from wattline.jobs.validate import validate
from wattline.market import SLOT
from wattline.operators.quality import find_fully_loaded_days
from wattline.operators.reports import BlockedLoadError, find_unloaded_intervals
from wattline.plans import archive, operations, streams
from wattline.plans.inputs import BACKFILL_DATE_RANGE
from wattline.schemas import PRICE_ROW
from wattline.sources.archive import FolderArchive, TableArchive
from wattline.sources.reports import decode_sections
from wattline.sources.warehouse import Warehouse


def make_backfill(
    spark, contents: dict[str, bytes], region_count: int = 5
) -> BackfillConfig:
    return BackfillConfig(
        TableArchive(support.files(spark, contents)), *BACKFILL_DATE_RANGE, region_count
    )


def run(backfill: BackfillConfig, warehouse) -> list[tuple]:
    return ingest(backfill, warehouse["spot_prices"], warehouse["rejected_files"])


def collect_unloaded_intervals(
    spark,
    contents: dict[str, bytes],
    stored_rows: list[tuple],
    pending_folders: list[str],
) -> list[tuple]:
    sections = decode_sections(support.files(spark, contents))
    return collect_sorted_rows(
        find_unloaded_intervals(
            sections,
            support.prices(spark, stored_rows),
            pending_folders,
            *BACKFILL_DATE_RANGE,
        )
    )


@pytest.fixture
def sample(sample_dir) -> tuple[dict, dict, int]:
    region_count = pq.read_metadata(f"{sample_dir}/market_regions.parquet").num_rows
    return (
        by_hand.load_archive(sample_dir),
        by_hand.load_prices(sample_dir),
        region_count,
    )


def test_ingest_and_load_audit_match_reference(spark, sample_dir, sample):
    files, table, _ = sample
    counts, _ = by_hand.load(files, table, by_hand.pending(*sample))
    assert collect_sorted_rows(archive.ingest_reports(spark, sample_dir)) == [
        (*key, *table[key]) for key in sorted(table)
    ]

    folder_dates = by_hand.list_may_folders(files)
    totals = map(sum, list(zip(*counts))[1:])
    expected = [(folder, folder_dates[folder], *stats) for folder, *stats in counts] + [
        ("TOTAL", None, *totals)
    ]
    assert collect_sorted_rows(archive.load_audit(spark, sample_dir)) == sorted(
        expected
    )


def test_ingest_restart_matches_reference(spark, sample_dir, sample):
    files, table, _ = sample
    first_counts, _ = by_hand.load(
        files,
        table,
        [name for name in by_hand.pending(*sample) if name <= "PUBLIC_RUNS_20260530"],
    )
    second_counts, _ = by_hand.load(files, table, by_hand.pending(*sample))
    assert collect_sorted_rows(operations.ingest_restart(spark, sample_dir)) == [
        (attempt, folder, parsed, inserted)
        for attempt, counts in [(1, first_counts), (2, second_counts)]
        for folder, _, _, parsed, inserted in counts
    ]


def test_streaming_ingest_processes_every_folder_in_range(spark, sample_dir, sample):
    files, table, _ = sample
    _, sources = by_hand.load(files, table, list(by_hand.list_may_folders(files)))
    expected = [(*key, *table[key], sources[key]) for key in sorted(sources)]
    assert (
        collect_sorted_rows(streams.stream_ingest_reports(spark, sample_dir))
        == expected
    )


def test_ingest_deduplicates_overlapping_runs_and_is_idempotent(
    spark, warehouse, tmp_path
):
    """Each run covers its own interval and the next eleven, with the run number as the price."""
    start, contents = at("2026-05-11 00:05"), {}
    for run_number in range(7 * 288):
        times = [
            f"{start + (run_number + offset) * SLOT:%Y/%m/%d %H:%M:%S}"
            for offset in range(12)
        ]
        records = [
            make_solution_record(time, region, str(run_number))
            for region in "ABCDE"
            for time in times
        ]
        contents[
            f"RUNS [x] 100%_202605{11 + run_number // 288}/run {run_number:04}.zip"
        ] = make_zip(report(*records))
    backfill = BackfillConfig(
        FolderArchive(spark, support.write_tree(tmp_path / "raw data", contents)),
        *BACKFILL_DATE_RANGE,
        5,
    )

    assert sum(load.inserted for load in run(backfill, warehouse)) == 10_135
    prices_df = warehouse["spot_prices"].read()
    earliest_runs = [(start + n * SLOT, max(n - 11, 0)) for n in range(2027)]
    assert (
        collect_sorted_rows(prices_df.filter("region = 'A'"), "ts", "price")
        == earliest_runs
    )
    assert collect_sorted_rows(find_fully_loaded_days(prices_df, 5), "market_day") == [
        (date(2026, 5, day),) for day in range(12, 18)
    ]
    gaps_df = validate(prices_df, str(tmp_path / "reports")).summary.filter(
        "check_name = 'missing_intervals'"
    )
    assert collect_sorted_rows(
        gaps_df, "status", "findings", "missing_slots", "table_rows"
    ) == [("WARN", 10, 1385, 10_135)]

    files_before = warehouse["spot_prices"].files()
    assert run(backfill, warehouse) == [("RUNS [x] 100%_20260511", 288, 0, 288 * 60, 0)]
    assert warehouse["spot_prices"].files() == files_before


def test_folder_and_table_archives_produce_identical_results(spark, tmp_path):
    names = [
        "X_20260511/a.csv",
        "X_20260511/_b.csv",
        "X_20260511/.c.csv",
        "_20260512/d.csv",
        ".X_20260513/_e 1%.csv",
    ]
    contents = {
        name: report(
            make_solution_record(region=f"R{n}"), make_solution_record(rrp=str(n))
        )
        for n, name in enumerate(names)
    }
    contents |= dict.fromkeys(
        [
            "X_20260511/e.csv",
            "X_20260511/z.zip",
            "X_20260514/_z.zip",
            "X_20260515/f.csv/g",
        ],
        b"",
    )
    results = []
    folder_archive = FolderArchive(
        spark, support.write_tree(tmp_path / "raw data", contents)
    )
    for source in (folder_archive, TableArchive(support.files(spark, contents))):
        warehouse = Warehouse(spark, str(tmp_path / type(source).__name__))
        loads = run(BackfillConfig(source, *BACKFILL_DATE_RANGE, 5), warehouse)
        results.append(
            [
                loads,
                *(
                    collect_sorted_rows(warehouse[name].read())
                    for name in ("spot_prices", "rejected_files")
                ),
            ]
        )
    assert results[0] == results[1]
    assert list(map(len, results[0])) == [4, 6, 2]


def test_stream_lists_only_folders_in_date_range(spark, tmp_path):
    days = ["20241129", "20241130", "20241215", "20250601", "20260102", "20260103"]
    folder_archive = FolderArchive(
        spark,
        support.write_tree(
            tmp_path / "raw", {f"X_{day}/a.csv": report() for day in days}
        ),
    )
    writer = (
        folder_archive.stream(date(2024, 11, 30), date(2026, 1, 2))
        .select("path")
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "paths"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "paths"))) == [
        (f"X_{day}/a.csv",) for day in days[1:-1]
    ]


def test_deduplication_uses_hash_aggregate(spark):
    with recorded(spark) as execution:
        make_backfill(
            spark, {"X_20260511/a.csv": report(make_solution_record())}
        ).parse(["X_20260511"])
    min_by_nodes = [
        line
        for plan in execution.plans
        for line in plan.splitlines()
        if "min_by" in line
    ]
    assert min_by_nodes and all("HashAggregate" in line for line in min_by_nodes)


def test_reconciliation_matches_reference(spark, sample_dir, sample):
    files, table, _ = sample
    by_hand.load(files, table, by_hand.pending(*sample))
    statuses = dict(
        collect_sorted_rows(
            support.run_sql(sample_dir, archive.ARCHIVE_INVENTORY_SQL), "path", "status"
        )
    )
    first_records, paths_by_key = {}, defaultdict(set)
    for path in sorted(
        path for path in files if path.lower().endswith((".zip", ".csv"))
    ):
        status, parsed_rows = by_hand.parse_report(path, files[path])
        for key, values in parsed_rows if status == "ok" else []:
            first_records.setdefault(
                key, (*values, path, statuses[path].replace("in_range", "day_skipped"))
            )
            paths_by_key[key].add(path)
    expected = [
        (*key, *first_records[key], len(paths_by_key[key]))
        for key in sorted(first_records.keys() - table.keys())
    ]
    assert (
        expected
        and collect_sorted_rows(archive.reconcile_archive(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("settings", [{}, support.NO_BROADCAST_CONF])
def test_reconciliation_handles_duplicate_empty_and_malformed_records(
    spark, configure, settings
):
    configure(settings)
    first_report = report(
        make_solution_record(rrp="7"),
        make_solution_record(rrp="1", supply="5"),
        make_solution_record(region="B"),
        make_solution_record(region="C"),
    )
    contents = {
        "X_20260401/a.csv": first_report,
        "X_20260401/copy.csv": first_report,
        "X_20260510/a.csv": report(
            make_solution_record(rrp="2", supply="5"), make_solution_record(region="")
        ),
        "X_20260511/a.csv": report(make_solution_record(region="B")),
        "X_20260511/damaged.csv": report(
            make_solution_record(), make_solution_record("never")
        ),
        "empty.csv": b"",
    }
    ts = at("2026-05-11 00:05")
    assert collect_unloaded_intervals(
        spark, contents, [(ts, "C"), (ts, "C"), (ts, None), (None, "A")], ["X_20260511"]
    ) == [
        (ts, "", 10, 1000, None, "X_20260510/a.csv", "day_skipped", 1),
        (ts, "A", 7, 1000, None, "X_20260401/a.csv", "out_of_range", 3),
    ]


def test_reconciliation_counts_files_separately_and_collapses_pending_files_before_shuffle(
    spark,
):
    content = report(*(make_solution_record(region=f"R{n}") for n in range(100)))
    with recorded(spark) as execution:
        assert (
            collect_unloaded_intervals(
                spark,
                {f"X_20260511/{n}.csv": content for n in range(400)},
                [],
                ["X_20260511"],
            )
            == []
        )
    count_nodes = [
        line
        for plan in execution.plans
        for line in plan.splitlines()
        if "count(distinct" in line
    ]
    assert count_nodes and not any("min_by" in line for line in count_nodes)
    assert execution.rows_shuffled < 100 * 400 / 2


def test_ingest_handles_header_change_within_file(spark, warehouse):
    content = report(
        make_solution_record(
            region="N", rrp="81.005", demand="7000.1234", supply="9000"
        ),
        'D,RUNS,OTHER,1,"a,b"',
        make_solution_record(region="V", rrp="-1.005", demand="4500"),
        make_solution_record(region="N", rrp="55"),
        "I,RUNS,REGIONSOLUTION,2,REGIONID,RRP,INTERVENTION,INTERVAL_DATETIME,AVAILABLEGENERATION,TOTALDEMAND",
        'D,RUNS,REGIONSOLUTION,2,S,120,0,"2026/06/01 00:10:00",0,1400',
    )
    assert run(make_backfill(spark, {"X_20260511/a.csv": content}), warehouse) == [
        ("X_20260511", 1, 0, 4, 3)
    ]
    assert collect_sorted_rows(
        warehouse["spot_prices"].read(), *PRICE_ROW.names, "market_month"
    ) == [
        (
            at("2026-05-11 00:05"),
            "N",
            Decimal("81.01"),
            Decimal("7000.123"),
            9000,
            "2026-05",
        ),
        (at("2026-05-11 00:05"), "V", Decimal("-1.01"), 4500, None, "2026-05"),
        (at("2026-06-01 00:10"), "S", 120, 1400, 0, "2026-06"),
    ]


def test_deduplication_orders_by_folder_name_not_full_path(spark, warehouse):
    contents = {
        "A_20260502/z.csv": report(make_solution_record(rrp="1")),
        "A_20260502-B_20260501/a.csv": report(make_solution_record(rrp="2")),
    }
    run(make_backfill(spark, contents), warehouse)
    assert collect_sorted_rows(warehouse["spot_prices"].read(), "price") == [(1,)]


def test_malformed_file_is_rejected_then_loaded_once_fixed(spark, warehouse):
    contents = {
        "X_20260511/a.csv": report(
            make_solution_record(), make_solution_record("never")
        ),
        "X_20260511/b.csv": report(make_solution_record(region="B")),
    }
    assert run(make_backfill(spark, contents), warehouse) == [
        ("X_20260511", 2, 1, 1, 1)
    ]
    rejected = collect_sorted_rows(warehouse["rejected_files"].read(), "path", "error")
    assert rejected == [("X_20260511/a.csv", "record 3: bad ts: never")]

    fixed_contents = contents | {"X_20260511/a.csv": report(make_solution_record())}
    assert run(make_backfill(spark, fixed_contents), warehouse) == [
        ("X_20260511", 2, 0, 2, 1)
    ]
    assert warehouse["rejected_files"].is_empty()


@pytest.mark.parametrize("sound_folders", [1, 100])
def test_invalid_value_aborts_load_before_any_write(spark, warehouse, sound_folders):
    contents = {
        f"R{n}_20260511/a.csv": report(make_solution_record(region=f"R{n}"))
        for n in range(sound_folders)
    }
    contents["X_20260512/a.csv"] = report(make_solution_record(rrp="n/a"))
    with pytest.raises(
        BlockedLoadError, match="X_20260512/a.csv, record 2: bad price: n/a"
    ):
        run(make_backfill(spark, contents), warehouse)
    assert warehouse["spot_prices"].is_empty()


def test_complete_and_out_of_range_folders_are_not_parsed(spark, warehouse):
    warehouse["spot_prices"].append(
        support.prices(spark, support.series("A", [1] * 288, at("2026-05-11")))
    )
    blocking_report = report(make_solution_record(rrp="n/a"))
    paths = [
        "X_20260511/a.csv",
        "X_20260601/a.csv",
        "X_20260512/deep/a.csv",
        "X_20260512/a.txt",
        "a.csv",
    ]
    assert (
        run(
            make_backfill(spark, dict.fromkeys(paths, blocking_report), region_count=1),
            warehouse,
        )
        == []
    )


def test_load_planning_prunes_month_partitions_outside_date_range(
    spark, configure, warehouse
):
    # Spark's default INT96 timestamps have no min/max statistics, so the scan cannot rely on data skipping.
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    days = ["2026-04-30", "2026-05-01", "2026-05-31", "2026-06-01"]
    rows = [
        row for day in days for row in support.series("A", [None, 1] * 144, at(day))
    ]
    warehouse["spot_prices"].append(support.prices(spark, [*rows, (None, "A")] * 2))
    contents = {
        f"X_{day.replace('-', '')}/a.csv": report(make_solution_record())
        for day in days
    }
    with recorded(spark) as execution:
        assert run(make_backfill(spark, contents, region_count=1), warehouse) == []
    assert execution.rows_read == 2 * 2 * 288


def test_interrupted_load_persists_only_committed_folders(spark, warehouse):
    contents = {
        f"X_2026051{n}/a.csv": report(
            make_solution_record(rrp=str(n)), make_solution_record(region=f"R{n}")
        )
        for n in (1, 2, 3)
    }
    backfill = make_backfill(spark, contents)
    price_table = warehouse["spot_prices"]
    loads = load_folders(
        backfill,
        backfill.pending(price_table.read()),
        price_table,
        warehouse["rejected_files"],
    )
    assert [load.inserted for load in islice(loads, 2)] == [2, 1]
    assert collect_sorted_rows(warehouse["spot_prices"].read(), "region", "price") == [
        ("A", 1),
        ("R1", 10),
        ("R2", 10),
    ]
    assert [load.inserted for load in run(backfill, warehouse)] == [0, 0, 1]
