"""Tables shared by the batch and streaming jobs, each stored in its own directory under the warehouse root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType

from wattline import schemas
from wattline.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FORECAST_KEY,
    LONG,
    LONG_ARRAY,
    POWER,
    PRICE,
    PRICE_KEY,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from wattline.sources.tables import TableSpec, Table

# Each price records its lineage: its legacy table id, its feed sequence number, or its report file path.
PRICES = TableSpec(
    extend_schema(schemas.SPOT_PRICES, seq=LONG, path=STRING), keys=PRICE_KEY, time="ts"
)
ANALYTICS = TableSpec(schemas.PRICE_ANALYTICS, keys=PRICE_KEY, time="ts")
BACKTESTS = TableSpec(
    build_schema(
        run_ts=TIMESTAMP,
        region=STRING,
        skipped=BOOLEAN,
        train_rows=LONG,
        holdout_rows=LONG,
        matched_rows=LONG,
        mae=DOUBLE,
    ),
    keys=("run_ts", "region"),
    time="run_ts",
)
REJECTED_FILES = TableSpec(
    build_schema(folder_date=DATE, path=STRING, status=STRING, error=STRING),
    keys=("path",),
    time="folder_date",
)
FEED_QUARANTINE = TableSpec(
    extend_schema(schemas.PRICE_FEED, violation=STRING, bad_value=STRING),
    keys=("seq",),
    time="received_at",
)

# Upserts rewrite whole partitions, so large tables where only about a week changes at a time are partitioned by day.
FORECASTS = TableSpec(
    schemas.PRICE_FORECAST, keys=FORECAST_KEY, time="ds", partition="market_date"
)
ROLLING_METRICS = TableSpec(
    build_schema(
        region=STRING,
        ts=TIMESTAMP,
        price=PRICE,
        rolling_7d_avg=DecimalType(12, 4),
        rolling_7d_vol=DecimalType(13, 4),
    ),
    keys=PRICE_KEY,
    time="ts",
    partition="market_date",
    region_buckets=16,
)

BARS = TableSpec(
    schemas.PRICE_BARS, keys=("region", "period_start"), time="period_start"
)

# The counts are stored with the intervals they cover: a slot bitmap, and the times of day not aligned to a slot.
COMPLETENESS = TableSpec(
    build_schema(
        market_day=DATE,
        region=STRING,
        intervals=LONG,
        missing=LONG,
        is_complete=BOOLEAN,
        slots=LONG_ARRAY,
        off_grid=LONG_ARRAY,
    ),
    keys=("market_day", "region"),
    time="market_day",
)
SPIKE_ALERTS = TableSpec(
    build_schema(
        ts=TIMESTAMP, region=STRING, seq=LONG, price=PRICE, z_score=DecimalType(18, 2)
    ),
    keys=PRICE_KEY,
    time="ts",
)
LIVE_SCORES = TableSpec(
    build_schema(
        ts=TIMESTAMP,
        region=STRING,
        price=PRICE,
        demand=POWER,
        anomaly_score=DOUBLE,
        is_anomaly=BOOLEAN,
    ),
    keys=PRICE_KEY,
    time="ts",
)

# These rows hold running totals. Each records the last micro-batch that updated it so replays aren't double-counted.
NEGATIVE_SPELLS = TableSpec(
    build_schema(
        region=STRING,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
        intervals=LONG,
        min_price=PRICE,
        batch=STRING,
    ),
    keys=("region", "start_ts"),
    time="start_ts",
)
FORECAST_ERRORS = TableSpec(
    build_schema(
        region=STRING,
        run_ts=TIMESTAMP,
        matched_rows=LONG,
        mae=DOUBLE,
        last_ts=TIMESTAMP,
        error_total=DOUBLE,
        batch=STRING,
    ),
    keys=("region", "run_ts"),
    time="run_ts",
)

# Streaming state tables, used to deduplicate and join rows no matter how late they arrive.
SEEN_PRICES = TableSpec(
    build_schema(ts=TIMESTAMP, region=STRING, price=PRICE), keys=PRICE_KEY, time="ts"
)
SEEN_FILES = TableSpec(
    build_schema(folder_date=DATE, path=STRING), keys=("path",), time="folder_date"
)
SEEN_FORECASTS = TableSpec(
    build_schema(ts=TIMESTAMP, region=STRING, run_ts=TIMESTAMP, yhat=DOUBLE),
    keys=(*PRICE_KEY, "run_ts"),
    time="ts",
)

TABLE_SPECS = {
    "spot_prices": PRICES,
    "price_analytics": ANALYTICS,
    "price_forecast": FORECASTS,
    "forecast_backtests": BACKTESTS,
    "rejected_files": REJECTED_FILES,
    "feed_quarantine": FEED_QUARANTINE,
    "rolling_metrics": ROLLING_METRICS,
    "daily_completeness": COMPLETENESS,
    "spike_alerts": SPIKE_ALERTS,
    "live_scores": LIVE_SCORES,
    "negative_spells": NEGATIVE_SPELLS,
    "forecast_errors": FORECAST_ERRORS,
    "half_hour_bars": BARS,
    "day_bars": BARS,
    "month_bars": BARS,
}


class Warehouse:
    """Provides access to the tables under ``root`` by name: ``warehouse["spot_prices"].read()``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name), TABLE_SPECS[name])

    def path(self, name: str) -> str:
        """Return the storage path of a table or other output, such as the validation reports."""
        return f"{self.root}/{name}"
