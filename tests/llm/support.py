"""Helpers for building small test corpora. All text generated here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row cuts lines rest size hash node root score rank shard host place section hits kept".split()


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named corpus table. Missing trailing values are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from ``(doc_id, text, lang, source)`` or a prefix of it, adding columns that could collide."""
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_words(seed: object, count: int, letters: str = "bcdfgjklqvxz") -> list[str]:
    """Generate seeded random words. In practice, different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def random_sentence(
    seed: object, count: int = 25, letters: str = "bcdfgjklqvxz"
) -> str:
    return " ".join(random_words(seed, count, letters))


def sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect the rows, or the values of ``column`` if given, into a dict keyed by the first column."""
    return {row[0]: row[column] if column else row for row in df.collect()}
