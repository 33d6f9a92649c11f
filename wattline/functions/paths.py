"""Column expressions for parsing file paths relative to the archive root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import as_column


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def top_level_folder(path: Column | str) -> Column:
    """Return the folder of a ``<folder>/<file>`` path, or null for a path of any other depth."""
    return F.when(
        as_column(path).rlike(r"\A[^/]*/[^/]*\z"), F.substring_index(path, "/", 1)
    )


def folder_date(folder: Column | str) -> Column:
    """Parse the date from a folder name's ``_YYYYMMDD`` suffix, or return null if it has no valid date suffix."""
    digits = F.regexp_extract(folder, r"_(?!0000)(\d{8})\z", 1)
    return F.regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast("date")


def is_report(path: Column | str) -> Column:
    """Check whether a path ends in ``.zip`` or ``.csv`` (case-insensitive)."""
    return as_column(path).rlike(r"(?i)\.(?:zip|csv)\z")
