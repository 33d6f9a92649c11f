"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's full output.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return the ``documents`` schema. Extra columns are passed through, empty input produces empty output, and each operator
documents how it handles null texts, null ids and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from wattline.llm.corpus import read_table
from wattline.llm.queries import SOURCE_MIX
from wattline.runtime import new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents that clearly match none of its languages.

    Texts that are null or contain no letters are dropped. If no document is labelled, all documents are dropped.
    """
    _use_small_batches(spark)
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks duplicated from an earlier document, drop documents this empties, and recompute ``n_chars``."""
    return line_dedup.remove_duplicate_blocks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    _use_small_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    _use_small_batches(spark)
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Returns one row per copy, numbered in ``copy``."""
    return mixing.mix_corpus(docs, SOURCE_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written below ``spark.checkpoint.dir`` and read back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it. Does not affect results.

    Each task holds several off-heap copies of a batch, so Spark's default causes memory pressure on small executors.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
