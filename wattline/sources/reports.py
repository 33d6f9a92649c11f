"""Decode report files on the executors.

A report is a CSV file with variable-width records, either uncompressed or the first member of a zip. Field 0 is the
record type (``I`` for a header, ``D`` for data), field 2 is the logical table name, and columns start at field 4.
Spark's CSV reader cannot unzip files or distinguish empty fields from missing ones, so files are split into records
here, in bounded batches. All downstream processing uses native Spark expressions.
"""

import csv
import io
import re
import sys
import zipfile
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, compress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from wattline.functions.paths import is_report
from wattline.schemas import LONG, STRING, build_schema

FIRST_DATA_COLUMN_INDEX = 4

RECORDS_SCHEMA = build_schema(path=STRING, record_no=LONG, fields=ArrayType(STRING))
SECTIONS_SCHEMA = build_schema(
    path=STRING,
    table_name=STRING,
    header=ArrayType(STRING),
    records=ArrayType(build_schema(record_no=LONG, fields=ArrayType(STRING))),
    error=STRING,
)

# Limits on how much of a report a task holds in memory, regardless of its uncompressed size.
MAX_IN_MEMORY_UNZIP_BYTES = 4 << 20
MAX_RECORDS_PER_SECTION = 1000
_RECORDS_PER_BATCH = 5000
_BLOCK_SIZE_CHARS = 1 << 16

# Only LF and CRLF end a record. A lone CR is masked from the CSV reader with a character UTF-8 decoding can't produce.
_LONE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"


def decode_records(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record, numbered from 1 within its report and preserving its original field count.

    An unreadable zip produces a single row with ``record_no`` 0 and null ``fields``.
    """
    return _map_reports(
        files_df, _iter_record_rows, RECORDS_SCHEMA, weigh=lambda row: 1
    )


def decode_sections(
    files_df: DataFrame, only: Mapping[str, Collection[str]] | None = None
) -> DataFrame:
    """Return one row per report header, with its data ``records``.

    A data record belongs to the most recent preceding header for its table in the same file, and is dropped if there
    is none. A section with more than ``MAX_RECORDS_PER_SECTION`` records is split across rows. Each file also emits
    one row with a null table name so that every file is accounted for; for an unreadable zip it holds the ``error``.

    ``only`` maps the tables to read to their required columns. Headers and records are pruned to those columns, in
    file order, which avoids serializing unused fields to Spark.
    """
    return _map_reports(
        files_df,
        partial(_iter_section_rows, only=only),
        SECTIONS_SCHEMA,
        weigh=lambda row: 1 + len(row[3]),
    )


def _map_reports(
    files_df: DataFrame,
    parse_file: Callable[[str, bytes], Iterable[tuple]],
    schema: StructType,
    weigh: Callable,
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_count = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in parse_file(path.as_py(), content.as_py()):
                    rows.append(row)
                    buffered_count += weigh(row)
                    if buffered_count >= _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_count = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        files_df.where(is_report("path"))
        .select("path", "content")
        .mapInArrow(decode_batches, schema)
    )


def _iter_record_rows(path: str, content: bytes) -> Iterator[tuple]:
    report_stream, error = _open_report(path, content)
    if error:
        yield path, 0, None
    for record_no, fields in _iter_numbered_records(report_stream):
        yield path, record_no, fields


def _iter_section_rows(
    path: str, content: bytes, only: Mapping[str, Collection[str]] | None = None
) -> Iterator[tuple]:
    report_stream, error = _open_report(path, content)
    yield path, None, None, [], error
    open_sections: dict[str, tuple[list, list]] = {}
    column_masks: dict[str, list[bool]] = {}
    for record_no, fields in _iter_numbered_records(report_stream):
        match fields:
            case ["D", _, table, *_] if table in open_sections:
                header, records = open_sections[table]
                records.append(
                    (
                        record_no,
                        (
                            fields
                            if only is None
                            else [*compress(fields, column_masks[table])]
                        ),
                    )
                )
                if len(records) == MAX_RECORDS_PER_SECTION:
                    yield path, table, header, records, None
                    open_sections[table] = header, []
            case ["I", _, table, *_] if only is None or table in only:
                if table in open_sections:
                    yield path, table, *open_sections[table], None
                if only is not None:
                    column_masks[table] = [name in only[table] for name in fields]
                    fields = [*compress(fields, column_masks[table])]
                open_sections[table] = fields, []
    for table, section in open_sections.items():
        yield path, table, *section, None


def _open_report(path: str, content: bytes) -> tuple[BinaryIO, str | None]:
    """Return the report as a byte stream and None, or an empty stream and an error message if it is unreadable."""
    if not path.lower().endswith(".zip"):
        return io.BytesIO(content), None
    try:
        return _open_first_member(zipfile.ZipFile(io.BytesIO(content))), None
    except MemoryError:
        raise
    except Exception as exc:
        # Each compression codec raises a different exception type for corrupt data.
        return io.BytesIO(), f"{type(exc).__name__}: {exc}"


def _open_first_member(zip_file: zipfile.ZipFile) -> BinaryIO:
    if not zip_file.filelist:
        raise zipfile.BadZipFile("the zip has no member")
    with zip_file.open(zip_file.filelist[0]) as member:
        if (
            len(data := member.read(MAX_IN_MEMORY_UNZIP_BYTES))
            < MAX_IN_MEMORY_UNZIP_BYTES
        ):
            return io.BytesIO(data)
        # The checksum is only verified at EOF, so a member too large to buffer is read once to validate it before use.
        while member.read(MAX_IN_MEMORY_UNZIP_BYTES):
            pass
    return zip_file.open(zip_file.filelist[0])


def _iter_numbered_records(report_stream: BinaryIO) -> Iterator[tuple[int, list[str]]]:
    has_masked_cr = False

    def iter_line_blocks() -> Iterator[list[str]]:
        nonlocal has_masked_cr
        text_stream = io.TextIOWrapper(
            report_stream, "utf-8", errors="replace", newline="\n"
        )
        while lines := text_stream.readlines(_BLOCK_SIZE_CHARS):
            if _LONE_CR.search("".join(lines)):
                has_masked_cr, lines = True, [
                    _LONE_CR.sub(_CR_PLACEHOLDER, line) for line in lines
                ]
            yield lines

    csv.field_size_limit(sys.maxsize)
    for record_no, fields in enumerate(
        filter(None, csv.reader(chain.from_iterable(iter_line_blocks()))), start=1
    ):
        yield record_no, (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]
            if has_masked_cr
            else fields
        )
