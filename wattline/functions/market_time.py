"""Market time and calendar expressions, computed from epoch offsets to be independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import as_column
from wattline.functions.numbers import floor_div
from wattline.market import DAY, HOUR, PEAK_HOURS, UTC_OFFSET

_LOCAL_EPOCH_SQL = f"TIMESTAMP_NTZ '{datetime(1970, 1, 1) + UTC_OFFSET}'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"
_REPORT_TIME_PATTERN = r"\A(?!0000)\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def to_market_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 market time."""
    return F.unix_micros(ts) + to_micros(UTC_OFFSET)


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp. Periods align to market midnight."""
    return floor_div(to_market_micros(ts), to_micros(duration))


def shift_timestamp(
    ts: Column | str, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Add ``num_steps * step`` to a timestamp. A day is always 24 hours."""
    steps = num_steps.cast("long") if isinstance(num_steps, Column) else num_steps
    return F.timestamp_micros(F.unix_micros(ts) + steps * to_micros(step))


def to_market_time(ts: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in market time."""
    return F.expr(_LOCAL_EPOCH_SQL) + F.expr(_MICROSECOND_SQL) * F.unix_micros(ts)


def from_market_time(local_ts: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in market time to a timestamp."""
    since_epoch = as_column(local_ts) - F.expr(_LOCAL_EPOCH_SQL)
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.expr(_MICROSECOND_SQL))
    )


def parse_market_time(text: Column | str) -> Column:
    """Parse ``Y/M/D H:M:S`` in market time, with optional zero padding. Invalid times and other formats yield null."""
    text = as_column(text)
    local_ts = F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")
    return F.when(text.rlike(_REPORT_TIME_PATTERN), from_market_time(local_ts))


def market_day(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp, with days running midnight to midnight in market time."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def month_label(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def market_month(ts: Column | str) -> Column:
    """Return the month of a timestamp in market time, as ``YYYY-MM``."""
    return month_label(market_day(ts))


def market_hour(ts: Column | str) -> Column:
    """Return the hour of day in market time, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), 24).cast("int")


def market_weekday(ts: Column | str) -> Column:
    """Return the ISO weekday in market time, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(market_day(ts)) + 1


def is_peak(ts: Column | str, peak_hours: tuple[int, int] = PEAK_HOURS) -> Column:
    """Return whether a timestamp falls within peak hours (start inclusive, end exclusive)."""
    start_hour, end_hour = peak_hours
    return market_hour(ts).between(start_hour, end_hour - 1)
