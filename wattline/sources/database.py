"""JDBC access to the price, analytics and forecast tables in a relational database.

Spark tasks commit independently, and a retried task inserts its rows again. Tasks therefore write only to a staging
table, and the database moves the rows to the target table in a single transaction.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from wattline.runtime import reliable_checkpoint, is_local
from wattline.schemas import STRING, TIMESTAMP, conform_to_schema

URL_SETTING = "spark.wattline.databaseUrl"
CONNECTIONS_SETTING = "spark.wattline.databaseConnections"
ZONED_TIME_SETTING = "spark.wattline.databaseZonedTime"

# Wider than any valid region code, because files enforce no length limit and the database must not truncate values.
TEXT_TYPE = "varchar(4000)"
TEXT_KEY_TYPE = "varchar(64)"
JDBC_BATCH_SIZE = 10_000

Mode = Literal["append", "overwrite", "insert_absent", "upsert"]

_ROW_NUMBER_COLUMN = "staged_row"
# Derby inserts twice as fast with table-level locking, which avoids contention between writers on the last page.
_EMBEDDED_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """A database that every executor can reach at ``url``, with JDBC ``properties`` such as the username.

    Set ``zoned_time`` if its timestamps are time zone aware, as in PostgreSQL. Otherwise instants are stored as epoch
    microseconds, since a naive timestamp is converted through the local time zone and loses an hour when DST ends.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    zoned_time: bool = False

    def write(
        self,
        df: DataFrame,
        table: str,
        schema: StructType,
        mode: Mode = "append",
        keys: Sequence[str] = (),
    ) -> None:
        """Write ``df`` to a table atomically, creating the table from ``schema`` if it does not exist.

        ``insert_absent`` leaves an existing row with the same ``keys`` unchanged, and ``upsert`` replaces it; both
        require one input row per key. The keys become a new table's primary key. Databases often ignore case or
        trailing spaces in comparisons, so each string key is represented by an extra ``<name>_key`` column that
        encodes its bytes.
        """
        if mode in ("insert_absent", "upsert") and not keys:
            raise ValueError(f"Mode {mode} needs keys")
        encoded_keys = {
            f"{name}_key": _encode_text_key(name)
            for name in keys
            if schema[name].dataType == STRING
        }
        primary_key = [
            *(name for name in keys if schema[name].dataType != STRING),
            *encoded_keys,
        ]
        micros_columns = {
            name: F.unix_micros(name) for name in self._stored_as_micros(schema)
        }
        df = conform_to_schema(df, schema).withColumns(micros_columns | encoded_keys)
        column_types = _get_column_type_overrides(schema) | dict.fromkeys(
            encoded_keys, TEXT_KEY_TYPE
        )

        with closing(self._connect(df.sparkSession)) as connection:
            session = _Session(connection)
            with self._staged(session, df, table, column_types) as staging:
                key_condition = " AND ".join(
                    f'{table}."{name}" = staged."{name}"' for name in primary_key
                )
                columns = _format_column_list(df.columns)
                statements = [
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging.rows} staged"
                ]
                if not session.has_table(table):
                    column_types = session.column_types(staging.table) | column_types
                    statements.insert(
                        0,
                        _build_create_table_sql(
                            table,
                            {name: column_types[name] for name in df.columns},
                            primary_key,
                        ),
                    )
                elif mode == "overwrite":
                    statements.insert(0, f"DELETE FROM {table}")
                elif mode == "insert_absent":
                    statements[
                        0
                    ] += f" WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {key_condition})"
                elif mode == "upsert":
                    session.run(
                        f"CREATE INDEX by_key_{uuid.uuid4().hex} ON {staging.table} ({_format_column_list(primary_key)})"
                    )
                    match_subquery = (
                        f"SELECT 1 FROM {staging.table} staged WHERE {key_condition}"
                    )
                    statements.insert(
                        0, f"DELETE FROM {table} WHERE EXISTS ({match_subquery})"
                    )
                session.run(*statements)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a full table over parallel connections, range-partitioned on its first timestamp column."""
        partition_column = _get_timestamp_columns(schema)[0]
        bounds_query = f'SELECT MIN("{partition_column}") AS earliest, MAX("{partition_column}") AS latest FROM {table}'
        [(lower, upper)] = self._reader(spark).load(query=bounds_query).collect()
        partition_options = (
            {
                "partitionColumn": partition_column,
                "lowerBound": lower,
                "upperBound": upper,
            }
            if lower != upper
            else {}
        )
        df = self._reader(spark).load(
            dbtable=table, numPartitions=self.connections, **partition_options
        )
        df = df.withColumns(
            {name: F.timestamp_micros(name) for name in self._stored_as_micros(schema)}
        )
        return conform_to_schema(df, schema)

    @contextmanager
    def _staged(
        self,
        session: "_Session",
        df: DataFrame,
        table: str,
        column_types: dict[str, str],
    ) -> Iterator["_Staging"]:
        """Load a staging table and drop it on exit. Row IDs distinguish task retries from duplicates in the input."""
        numbered_df = reliable_checkpoint(
            df.withColumn(_ROW_NUMBER_COLUMN, F.monotonically_increasing_id())
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        try:
            self._fill(numbered_df, staging_table, column_types)
            has_retries = session.row_count(staging_table) != numbered_df.count()
            yield _Staging(
                staging_table,
                (
                    f"(SELECT DISTINCT * FROM {staging_table})"
                    if has_retries
                    else staging_table
                ),
            )
        finally:
            if session.has_table(staging_table):
                session.run(f"DROP TABLE {staging_table}")

    def _fill(self, df: DataFrame, table: str, column_types: dict[str, str]) -> None:
        (
            df.write.format("jdbc")
            .options(
                url=self.url,
                dbtable=table,
                createTableColumnTypes=", ".join(map(" ".join, column_types.items())),
            )
            .options(batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections)
            .options(**self.properties)
            .save(mode="append")
        )

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        # Use Spark's connection factory, which also finds JDBC drivers supplied with --jars.
        properties = jvm.PythonUtils.toScalaMap(self.properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        return (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=JDBC_BATCH_SIZE)
            .options(**self.properties)
        )

    def _stored_as_micros(self, schema: StructType) -> list[str]:
        return [] if self.zoned_time else _get_timestamp_columns(schema)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the session. Local sessions without a URL fall back to an embedded database."""
    options = {
        "connections": int(
            spark.conf.get(CONNECTIONS_SETTING, str(Database.connections))
        ),
        "zoned_time": spark.conf.get(ZONED_TIME_SETTING, "false").lower() == "true",
    }
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(url, **options)
    else:
        with embedded_database(spark) as embedded:
            yield Database(embedded.url, **options)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. It opens no port, so it only works in local mode."""
    if not is_local(spark):
        raise RuntimeError(
            "Executors can't reach an embedded database; give the address of a shared one"
        )
    java = spark.sparkContext._jvm.java
    url = f"jdbc:derby:memory:wattline_{uuid.uuid4().hex}"
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    statement = java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()

    def close_database(action: str) -> None:
        # Derby raises an exception even when a shutdown or drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};{action}=true")

    try:
        for name, value in _EMBEDDED_SETTINGS.items():
            statement.execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
            )
        # The settings take effect when the next connection restarts the database.
        close_database("shutdown")
        yield Database(url)
    finally:
        close_database("drop")


@dataclass(frozen=True)
class _Staging:
    """A staging table name and a SQL table expression that excludes duplicates inserted by task retries."""

    table: str
    rows: str


class _Session:
    """Runs SQL statements over the Spark driver's JDBC connection. No table data passes through it."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        self._connection.setAutoCommit(False)
        try:
            with closing(self._connection.createStatement()) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def has_table(self, table: str) -> bool:
        with suppress(Py4JJavaError):
            return bool(self.column_types(table))
        return False

    def column_types(self, table: str) -> dict[str, str]:
        with closing(self._connection.createStatement()) as jdbc_statement:
            metadata = jdbc_statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index): metadata.getColumnTypeName(index)
                for index in column_indexes
            }

    def row_count(self, table: str) -> int:
        with closing(self._connection.createStatement()) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if column.dataType == TIMESTAMP]


def _get_column_type_overrides(schema: StructType) -> dict[str, str]:
    return {
        column.name: (
            TEXT_TYPE if column.dataType == STRING else column.dataType.simpleString()
        )
        for column in schema
        if column.dataType == STRING or isinstance(column.dataType, DecimalType)
    }


def _encode_text_key(column: str) -> Column:
    return F.when(F.octet_length(column).between(1, 31), F.hex(column)).otherwise(
        F.sha2(column, 256)
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _build_create_table_sql(
    table: str, column_types: dict[str, str], primary_key: Sequence[str]
) -> str:
    definitions = [
        f'"{name}" {sql_type}{" NOT NULL" if name in primary_key else ""}'
        for name, sql_type in column_types.items()
    ]
    if primary_key:
        definitions.append(f"PRIMARY KEY ({_format_column_list(primary_key)})")
    return f"CREATE TABLE {table} ({', '.join(definitions)})"
