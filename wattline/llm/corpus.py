"""Corpus table schemas, and helpers for joining results computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOC_KEY_DDL = f"doc {DOC_KEY_TYPE}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its source integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build a non-null join key from the id and text hash, which distinguishes texts with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text")).cast(DOC_KEY_TYPE).alias("doc")


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join the documents to ``results``, which must have at most one row per ``doc_key``.

    Document columns are nested in the ``row`` struct to avoid name collisions. Texts are shuffled only if ``results``
    is too large to broadcast.
    """
    return docs.select(doc_key(), F.struct("*").alias("row")).join(
        broadcast_if_small(results), "doc", how
    )


def exclude_docs(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``doc`` column of ``excluded_keys``, preserving all document columns."""
    return join_doc_results(
        docs, excluded_keys.select("doc").distinct(), "left_anti"
    ).select("row.*")
