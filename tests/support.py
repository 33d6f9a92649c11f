"""Test data builders and assertion helpers. All market data built here is synthetic."""

import inspect
import io
import re
import zipfile
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from wattline import plans, schemas
from wattline.market import MARKET_ZONE, SLOT
from wattline.operators.joins import BROADCAST_SETTING
from wattline.sources.datasets import SCHEMAS

NO_BROADCAST_CONF = {BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
HEADER = "I,RUNS,REGIONSOLUTION,1,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"


def at(wall_time: str) -> datetime:
    """Parse an ISO wall-clock time as a timezone-aware datetime in the market time zone."""
    return datetime.fromisoformat(wall_time).replace(tzinfo=MARKET_ZONE)


MONDAY = at("2026-05-04 00:00")


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Omitted trailing values are null, and decimals may be given as plain numbers."""

    def coerce_value(field, value):
        return (
            Decimal(str(value))
            if isinstance(field.dataType, DecimalType) and value is not None
            else value
        )

    records = [
        {field.name: coerce_value(field, value) for field, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def prices(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a spot price DataFrame from ``(ts, region, price, demand, available_gen, id)``. Trailing fields are optional."""
    return make_df(spark, schemas.SPOT_PRICES, rows)


def series(
    region: str, values: Iterable, start: datetime = MONDAY, step: timedelta = SLOT
) -> list[tuple]:
    """Build evenly spaced price rows for one region, with a constant demand of 1,000."""
    return [
        (start + index * step, region, None if value is None else f"{value:.2f}", 1000)
        for index, value in enumerate(values)
    ]


def make_feed_row(
    seq: int,
    time="2026/05/04 00:05:00",
    region="A",
    rrp="10",
    demand="1000",
    supply="",
    flag="0",
) -> tuple:
    return seq, MONDAY + timedelta(seconds=seq), flag, time, region, rrp, demand, supply


def feed(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, schemas.PRICE_FEED, rows)


def make_solution_record(
    time="2026/05/11 00:05:00", region="A", rrp="10", demand="1000", supply="", flag="0"
) -> str:
    """Build a CSV data record matching ``HEADER``."""
    return f'D,RUNS,REGIONSOLUTION,1,{flag},"{time}",{region},{rrp},{demand},{supply}'


def report(*records: str) -> bytes:
    return "\n".join([HEADER, *records, ""]).encode()


def make_zip(*members: bytes, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for index, member in enumerate(members):
            zip_file.writestr(f"{9 - index}.csv", member)
    return buffer.getvalue()


def files(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return make_df(
        spark,
        schemas.REPORT_FILES,
        [(path, MONDAY, content) for path, content in contents.items()],
    )


def write_tree(root: Path, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_data_dir(root: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per table and return the directory. Unspecified tables are written empty."""
    root.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), root / f"{name}.parquet"
        )
    return str(root)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = _sort_table(table.select(columns) if columns else table, floats_last=False)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as database:
        database.sql("SET timezone = 'UTC'")
        for name in SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return database.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floating-point values may differ, within ``tolerance``."""
    actual, expected = (
        _sort_table(side if isinstance(side, pa.Table) else side.toArrow())
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name


def get_builtin_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each query name in ``wattline.plans`` to its function and its reference SQL, if any."""
    return {
        name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        for name, query in plans.catalog().items()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_generated_method_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest method that whole-stage codegen generated for a DataFrame."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())),
        default=0,
    )


def _sort_table(table: pa.Table, floats_last: bool = True) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: floats_last and pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
