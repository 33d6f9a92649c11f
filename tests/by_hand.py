"""Naive pure-Python reference implementations for validating Spark jobs whose logic can't be expressed in SQL."""

import io
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq

from wattline.market import MARKET_ZONE

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"(?P<quoted>(?:[^"]|"")*)"|(?P<plain>(?:[^,\r\n]|\r(?!\n))*))(?P<end>,|\r?\n|\Z)'
)
_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
_DECIMAL_SPECS = {
    "RRP": (10, 2),
    "TOTALDEMAND": (12, 3),
    "AVAILABLEGENERATION": (12, 3),
}


def load_archive(data_dir: str) -> dict[str, bytes]:
    """Return the contents of the report files in a data directory, keyed by path."""
    rows = pq.read_table(f"{data_dir}/report_files.parquet").to_pylist()
    return {
        row["path"]: row["content"]
        for row in rows
        if row["path"][-4:].lower() in (".zip", ".csv")
    }


def load_prices(data_dir: str) -> dict[tuple, tuple]:
    """Return the stored prices in a data directory, keyed by ``(ts, region)``."""
    rows = pq.read_table(f"{data_dir}/spot_prices.parquet").to_pylist()
    return {
        (row["ts"], row["region"]): (row["price"], row["demand"], row["available_gen"])
        for row in rows
    }


def parse_records(path: str, content: bytes) -> list[list[str]] | None:
    """Parse a file into CSV records, or return None for an unreadable zip."""
    if path[-4:].lower() == ".zip":
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            content = zip_file.read(zip_file.infolist()[0])
        except (zipfile.BadZipFile, zlib.error, IndexError):
            return None
    records, fields = [], []
    for match in _CSV_FIELD_PATTERN.finditer(content.decode(errors="replace")):
        fields.append(
            match["plain"]
            if match["quoted"] is None
            else match["quoted"].replace('""', '"')
        )
        if match["end"] != ",":
            if len(fields) > 1 or match["plain"] != "":
                records.append(fields)
            fields = []
    return records


def iter_data_records(
    records: list[list[str]],
) -> Iterator[tuple[int, list[str], dict]]:
    """Yield ``(record number, header, fields by name)`` for each data record with a header. Missing fields are None."""
    headers = [
        (index, fields)
        for index, fields in enumerate(records)
        if fields[0] == "I" and len(fields) > 2
    ]
    for index, fields in enumerate(records):
        prior_headers = [
            header
            for header_index, header in headers
            if header_index < index and header[2:3] == fields[2:3]
        ]
        if fields[0] == "D" and prior_headers:
            padded = fields + [None] * len(prior_headers[-1])
            yield index + 1, prior_headers[-1], dict(
                list(zip(prior_headers[-1], padded))[4:]
            )


def parse_decimal(text: str, precision: int, scale: int) -> Decimal | None:
    if not _NUMBER_PATTERN.fullmatch(text) or abs(Decimal(text)) > 10**precision:
        return None
    value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return value if abs(value) < 10 ** (precision - scale) else None


def parse_market_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=MARKET_ZONE)
    except ValueError:
        return None


def parse_report(path: str, content: bytes) -> tuple[str, list[tuple]]:
    """Return a file's status and its non-intervention rows as ``(key, values)``."""
    if (records := parse_records(path, content)) is None:
        return "unreadable", []
    region_rows = [
        fields
        for _, header, fields in iter_data_records(records)
        if header[2] == "REGIONSOLUTION"
    ]
    rows = [
        fields for fields in region_rows if fields.get("INTERVENTION") in ("0", None)
    ]
    keys = [
        (parse_market_time(fields.get("INTERVAL_DATETIME")), fields.get("REGIONID"))
        for fields in rows
    ]
    has_missing_fields = any(
        fields.get(name) is None
        for fields in rows
        for name in ("INTERVENTION", *_DECIMAL_SPECS)
    )
    if has_missing_fields or any(None in key for key in keys):
        return "malformed", []
    values = [
        tuple(
            parse_decimal(fields[name], *spec) for name, spec in _DECIMAL_SPECS.items()
        )
        for fields in rows
    ]
    schema_violations = (
        len(fields["REGIONID"]) > 10
        or None in (decimals if fields["AVAILABLEGENERATION"] else decimals[:2])
        for fields, decimals in zip(rows, values)
    )
    return "blocking" if any(schema_violations) else "ok", list(zip(keys, values))


def list_may_folders(archive: dict[str, bytes]) -> dict[str, date]:
    """Map each May 2026 folder that directly contains a report to its date, sorted by folder name."""
    matches = (
        re.fullmatch(r"([^/]*_202605(0[1-9]|[12]\d|3[01]))/[^/]*", path)
        for path in archive
    )
    return dict(
        sorted((match[1], date(2026, 5, int(match[2]))) for match in matches if match)
    )


def pending(archive: dict[str, bytes], table: dict, region_count: int) -> list[str]:
    daily_counts = defaultdict(Counter)
    for ts, region in table:
        daily_counts[ts.astimezone(MARKET_ZONE).date()][region] += 1
    complete = {
        day
        for day, counts in daily_counts.items()
        if len(counts) == region_count and min(counts.values()) >= 288
    }
    return [
        folder
        for folder, day in list_may_folders(archive).items()
        if day not in complete
    ]


def load(
    archive: dict[str, bytes], table: dict, folders: list[str]
) -> tuple[list[tuple], dict]:
    """Insert new keys from the folders into ``table``. Returns per-folder counts and each new key's source file."""
    counts, source_paths = [], {}
    for folder in folders:
        reports = {
            path: parse_report(path, archive[path])
            for path in sorted(archive)
            if path.rpartition("/")[0] == folder
        }
        rows = [
            (key, values, path)
            for path, (_, report_rows) in reports.items()
            for key, values in report_rows
        ]
        initial_count = len(table)
        for key, values, path in rows:
            if key not in table:
                table[key], source_paths[key] = values, path
        rejected = sum(status != "ok" for status, _ in reports.values())
        counts.append(
            (folder, len(reports), rejected, len(rows), len(table) - initial_count)
        )
    return counts, source_paths


def isolation_score(nodes: list[dict], point: dict[str, float]) -> float:
    """Compute a point's negated isolation forest anomaly score by traversing every tree."""

    def average_path_length(n: int) -> float:
        return (
            n - 1 if n < 3 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}
    path_lengths = []
    for root in (node for node in nodes if node["node_no"] == 1):
        node = root
        while node["feature"]:
            node = nodes_by_id[
                node["tree_no"],
                2 * node["node_no"] + (point[node["feature"]] > node["threshold"]),
            ]
        path_lengths.append(
            (node["depth"] + average_path_length(node["sample_rows"]))
            / average_path_length(root["sample_rows"])
        )
    return -(2 ** -np.mean(path_lengths))


def build_design_matrices(
    days: np.ndarray, t: np.ndarray, changepoints
) -> tuple[np.ndarray, np.ndarray]:
    """Build the trend and seasonality design matrices from wall-clock days since 1970 and scaled times ``t``."""
    trend = np.column_stack(
        [
            np.ones(len(t)),
            t,
            *(np.maximum(t - changepoint, 0) for changepoint in changepoints),
        ]
    )
    frequencies = [1, 2, 3, 4, 1 / 7, 2 / 7, 3 / 7]
    return trend, np.column_stack(
        [
            func(2 * np.pi * freq * days)
            for freq in frequencies
            for func in (np.sin, np.cos)
        ]
    )
