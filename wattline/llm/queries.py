"""Predefined queries that take ``(spark, data_dir)`` and apply an operator to a full table from ``corpus.SCHEMAS``.

Where part of a result can be expressed in SQL, a ``*_SQL`` constant provides a DuckDB reference query that is not
designed to scale. The tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    decontamination,
    html_extraction,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
)
from wattline.llm.corpus import read_table

SOURCE_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)
NEAR_DEDUP_CONFIG = near_dedup.SimilarityConfig(shingle_words=3, percent=85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
