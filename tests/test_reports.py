"""Tests for parsing the raw archive. All files built here, including the corrupt ones, are synthetic."""

import zipfile
from collections import defaultdict

import pytest

from tests import by_hand, support
from tests.support import (
    HEADER,
    MONDAY,
    assert_tables_equal,
    report,
    collect_sorted_rows,
    make_solution_record,
    make_zip,
)
from wattline.jobs import exports
from wattline.operators.reports import (
    PRICE_COLUMNS,
    PRICE_FIELDS,
    extract_price_records,
)
from wattline.plans import archive
from wattline.sources.datasets import read_dataset
from wattline.sources.reports import (
    MAX_RECORDS_PER_SECTION,
    MAX_IN_MEMORY_UNZIP_BYTES,
    decode_records,
    decode_sections,
)

VALID_REPORT = report(make_solution_record())
CASES = {
    "plain.csv": (VALID_REPORT, "ok", 1),
    "empty.csv": (b"", "ok", 0),
    "two members.ZIP": (make_zip(VALID_REPORT, b"ignored"), "ok", 1),
    "bad bytes.csv": (b"\xef\xbb\xbfC,caf\xff\r\n\r\n" + VALID_REPORT, "ok", 1),
    "data first.csv": (
        make_solution_record(rrp="junk").encode() + b"\n" + VALID_REPORT,
        "ok",
        1,
    ),
    "quoted record.csv": (
        b'C,"'
        + b"x" * 200_000
        + b'\nD,RUNS,REGIONSOLUTION,1,0,""x"""\n'
        + VALID_REPORT,
        "ok",
        1,
    ),
    "intervention.csv": (
        report(
            make_solution_record("never", flag="1"),
            make_solution_record(flag="0.0"),
            make_solution_record(flag=""),
        ),
        "ok",
        0,
    ),
    "long.csv": (
        report(*[make_solution_record()] * (7 * MAX_RECORDS_PER_SECTION)),
        "ok",
        7 * MAX_RECORDS_PER_SECTION,
    ),
    "wide.csv": (
        report(
            make_solution_record() + ",extra",
            "D,RUNS",
            "I,RUNS,BARE",
            "D,RUNS,BARE,1,x",
        ),
        "ok",
        1,
    ),
    "repeated name.csv": (
        f"{HEADER},RRP\n{make_solution_record(rrp='junk')},5\n".encode(),
        "ok",
        1,
    ),
    "no zip.zip": (VALID_REPORT, "unreadable", 0),
    "cut off.zip": (make_zip(VALID_REPORT)[:-30], "unreadable", 0),
    "no member.zip": (make_zip(), "unreadable", 0),
    "checksum.zip": (
        make_zip(VALID_REPORT, compression=zipfile.ZIP_STORED).replace(
            b",1000,", b",1001,"
        ),
        "unreadable",
        0,
    ),
    "bad time.csv": (
        report(make_solution_record(), make_solution_record("2026/02/30 00:00:00")),
        "malformed",
        0,
    ),
    "short.csv": (report(make_solution_record().removesuffix(",")), "malformed", 0),
    "no flag.csv": (VALID_REPORT.replace(b"INTERVENTION", b"FLAG"), "malformed", 0),
    "both faults.csv": (
        report(make_solution_record(rrp="x"), make_solution_record("never")),
        "malformed",
        0,
    ),
    "blank price.csv": (
        report(make_solution_record(), make_solution_record(rrp="")),
        "blocking",
        2,
    ),
    "long region.csv": (
        report(make_solution_record(region="ELEVENCHARS")),
        "blocking",
        1,
    ),
    "bad supply.csv": (report(make_solution_record(supply="?")), "blocking", 1),
}


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    rows = [(path, MONDAY, content) for path, (content, *_) in CASES.items()] + [
        ("notes.txt", MONDAY, VALID_REPORT)
    ]
    return support.write_data_dir(tmp_path_factory.mktemp("archive"), report_files=rows)


@pytest.fixture(scope="module", params=["sample_dir", "made_up_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir) -> dict[str, list | None]:
    return {
        path: by_hand.parse_records(path, content)
        for path, content in sorted(by_hand.load_archive(data_dir).items())
    }


@pytest.fixture(scope="module")
def bound(records) -> list[tuple]:
    return [
        (path, *record)
        for path, file_records in records.items()
        for record in by_hand.iter_data_records(file_records or [])
    ]


def test_decode_records_preserves_fields_and_strips_only_quoting(spark):
    content = b'\xef\xbb\xbfa, b ,\r\n\n"x,""y""\r\nz",\xff\n""\nlone\rreturn'
    assert collect_sorted_rows(
        decode_records(support.files(spark, {"f.csv": content})), "record_no", "fields"
    ) == [
        (1, ["\ufeffa", " b ", ""]),
        (2, ['x,"y"\r\nz', "\ufffd"]),
        (3, [""]),
        (4, ["lone\rreturn"]),
    ]


def test_zip_over_memory_limit_is_fully_decoded_or_rejected(spark):
    line = b"C," + "é".encode() * 499 + b"\n"
    line_count = 2 * MAX_IN_MEMORY_UNZIP_BYTES // len(line)
    valid_zip = make_zip(
        line * line_count + b"C,the end", compression=zipfile.ZIP_STORED
    )
    decoded_df = decode_records(
        support.files(
            spark,
            {"a.zip": valid_zip, "b.zip": valid_zip.replace(b"the end", b"the END")},
        )
    )
    counts_df = decoded_df.groupBy("path", decoded_df.fields[1].alias("text")).count()
    assert collect_sorted_rows(counts_df) == [
        ("a.zip", "the end", 1),
        ("a.zip", "é" * 499, line_count),
        ("b.zip", None, 1),
    ]


def test_decoded_records_match_reference(spark, data_dir, records):
    expected = [
        (path, *record)
        for path, file_records in records.items()
        for record in (
            [(0, None)] if file_records is None else enumerate(file_records, 1)
        )
    ]
    assert (
        collect_sorted_rows(archive.decode_report_records(spark, data_dir)) == expected
    )


def test_extracted_region_solutions_match_reference(spark, data_dir, bound):
    assert collect_sorted_rows(archive.extract_region_solutions(spark, data_dir)) == [
        (path, record_no, *(fields.get(name.upper()) for name in PRICE_FIELDS))
        for path, record_no, header, fields in bound
        if header[2] == "REGIONSOLUTION"
    ]


def test_column_pruning_preserves_price_records_and_errors(spark, data_dir):
    files_df = read_dataset(spark, data_dir, "report_files")
    pruned_df = decode_sections(files_df, PRICE_COLUMNS)
    assert_tables_equal(
        extract_price_records(pruned_df),
        extract_price_records(decode_sections(files_df)),
    )
    expected_columns = {
        (table, name) for table, names in PRICE_COLUMNS.items() for name in names
    }
    assert (
        set(collect_sorted_rows(pruned_df.selectExpr("table_name", "explode(header)")))
        == expected_columns
    )


def test_header_layouts_match_reference(spark, data_dir, records, bound):
    paths_by_layout = defaultdict(set)
    record_counts = defaultdict(int)
    for path, file_records in records.items():
        for header in (
            fields
            for fields in file_records or []
            if fields[0] == "I" and len(fields) > 2
        ):
            paths_by_layout[header[2], ",".join(header[4:])].add(path)
    for _, _, header, _ in bound:
        record_counts[header[2], ",".join(header[4:])] += 1
    expected = sorted(
        (*layout, len(paths), record_counts[layout], min(paths))
        for layout, paths in paths_by_layout.items()
    )
    assert (
        collect_sorted_rows(archive.report_header_layouts(spark, data_dir)) == expected
    )


def test_column_profile_matches_reference(spark, data_dir, bound):
    values_by_column = defaultdict(list)
    for _, _, header, fields in bound:
        for name, value in fields.items():
            values_by_column[header[2], name].append(value)
    assert collect_sorted_rows(archive.split_report_tables(spark, data_dir)) == sorted(
        (
            *column,
            len(values),
            len(non_empty),
            min(non_empty, default=None),
            max(non_empty, default=None),
        )
        for column, values in values_by_column.items()
        for non_empty in [list(filter(None, values))]
    )


def test_file_checks_match_reference(spark, data_dir):
    results = {
        path: by_hand.parse_report(path, content)
        for path, content in by_hand.load_archive(data_dir).items()
    }
    expected = sorted(
        (path, status, len(parsed_rows))
        for path, (status, parsed_rows) in results.items()
    )
    assert collect_sorted_rows(archive.report_file_checks(spark, data_dir)) == expected


def test_invalid_files_are_classified_and_quarantined(spark, tmp_path):
    files_df = support.files(
        spark, {path: content for path, (content, *_) in CASES.items()}
    )
    results_df = exports.validate_report_files(files_df, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(results_df, "path", "status", "kept_rows") == sorted(
        (path, *case[1:]) for path, case in CASES.items()
    )
    errors = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")), "path", "error"
        )
    )
    assert set(errors) == {
        path for path, (_, status, _) in CASES.items() if status != "ok"
    }
    assert errors["bad time.csv"] == "record 3: bad ts: 2026/02/30 00:00:00"
    assert errors["short.csv"] == "record 2: no AVAILABLEGENERATION"
    assert "CRC" in errors["checksum.zip"]


def test_split_tables_handles_unsafe_and_colliding_names(spark, tmp_path):
    content = b"I,R,T,1,A,B\nD,R,T,1,1,2\nI,R,T,2,b,,a.`x,B\nD,R,T,2,3,4,5\nI,R,../t,1,source_path\nD,R,../t,1,v\n"
    exports.split_tables(
        support.files(spark, {"f.csv": content}), str(tmp_path / "out")
    )
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == set(
        map(exports.table_folder, ["T", "../t"])
    )
    first_df, second_df = (
        spark.read.parquet(str(tmp_path / "out" / exports.table_folder(name)))
        for name in ("T", "../t")
    )
    assert first_df.columns == [
        "source_path",
        "source_record",
        "_",
        "A",
        "B",
        "a.`x",
        "b_",
    ]
    assert sorted(first_df.collect()) == [
        ("f.csv", 2, None, "1", "2", None, None),
        ("f.csv", 4, "4", None, None, "5", "3"),
    ]
    assert second_df.first().asDict() == {
        "source_path": "f.csv",
        "source_record": 6,
        "source_path_": "v",
    }
