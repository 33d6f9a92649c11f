"""Market constants: time zone, trading slots and peak hours."""

from datetime import timedelta, timezone

# All regions trade in the same time zone, which has no daylight saving.
UTC_OFFSET = timedelta(hours=10)
MARKET_ZONE = timezone(UTC_OFFSET)

SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
SLOTS_PER_DAY = DAY // SLOT
SLOTS_PER_WEEK = WEEK // SLOT

# Start hour (inclusive) and end hour (exclusive). Applies to every day of the week.
PEAK_HOURS = (7, 22)

MAX_REGION_LENGTH = 10
