"""Explicit schemas for all input and stored datasets. Schemas are never inferred from files."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wattline.functions.numbers import checked_cast

TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
STRING = StringType()
LONG = LongType()
LONG_ARRAY = ArrayType(LONG)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
PRICE = DecimalType(10, 2)
POWER = DecimalType(12, 3)
METRIC = DecimalType(10, 4)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Missing columns are filled with nulls and numbers are rounded to the target scale. A value that overflows its type
    fails the job rather than becoming null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField):
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if source_types[field.name] == field.dataType:
            return field.name
        return checked_cast(field.name, field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


# The raw archive as a table: each file's path relative to the archive root, modification time and binary content.
REPORT_FILES = build_schema(path=STRING, modified_at=TIMESTAMP, content=BinaryType())

# Unparsed price records from the live feed. ``seq`` is the delivery order; rows with the same ``seq`` are duplicates.
PRICE_FEED = build_schema(
    seq=LONG,
    received_at=TIMESTAMP,
    intervention=STRING,
    interval_datetime=STRING,
    regionid=STRING,
    rrp=STRING,
    totaldemand=STRING,
    availablegeneration=STRING,
)

# One row per interval and region: the price in $/MWh, and demand and available supply in MW.
PRICE_KEY = ("ts", "region")
PRICE_ROW = build_schema(
    ts=TIMESTAMP, region=STRING, price=PRICE, demand=POWER, available_gen=POWER
)
SPOT_PRICES = extend_schema(PRICE_ROW, id=LONG)

# The configured regions. A fully loaded day has the same number of regions as this table.
MARKET_REGIONS = build_schema(region=STRING, region_name=STRING)

# One row per price row, with its rolling seven-day metrics, monthly peak or off-peak mean, and anomaly score.
PRICE_ANALYTICS = build_schema(
    ts=TIMESTAMP,
    region=STRING,
    price=METRIC,
    demand=DecimalType(12, 4),
    rolling_7d_avg=METRIC,
    rolling_7d_vol=METRIC,
    is_peak=BOOLEAN,
    peak_period_avg=METRIC,
    anomaly_score=DecimalType(10, 6),
    is_anomaly=BOOLEAN,
)

# Half-hourly, daily or monthly OHLC bars per region. The five price columns are null if all input prices are null.
PRICE_BARS = build_schema(
    region=STRING,
    period_start=TIMESTAMP,
    row_count=LONG,
    priced_rows=LONG,
    open_price=PRICE,
    close_price=PRICE,
    low_price=PRICE,
    high_price=PRICE,
    avg_price=DecimalType(12, 4),
)

# The most recently stored forecast per interval ``ds`` and region, with its 95% prediction interval and run timestamp.
FORECAST_KEY = ("ds", "region")
PRICE_FORECAST = build_schema(
    ds=TIMESTAMP,
    region=STRING,
    yhat=METRIC,
    yhat_lower=METRIC,
    yhat_upper=METRIC,
    run_ts=TIMESTAMP,
)
# Unrounded output of any model, with ``ds`` in market wall-clock time. Forecast horizons may overlap between runs.
FORECAST_RUNS = build_schema(
    run_ts=TIMESTAMP,
    region=STRING,
    ds=TIMESTAMP_NTZ,
    yhat=DOUBLE,
    yhat_lower=DOUBLE,
    yhat_upper=DOUBLE,
)
