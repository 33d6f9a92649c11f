"""Detect license notices with MinHash LSH retrieval and exact containment checks, using only built-in Spark functions.

Each template is split into chunks of ``scale`` consecutive shingles, and each document into windows of twice that size
with 50% overlap, so every chunk of a notice falls entirely within some window. When a window and a chunk collide in a
MinHash band, the template becomes a candidate for that region of the document. Candidates are verified by computing the
exact fraction of the template's shingles that the region contains.

Shingles that appear in no template can only lower the similarity between a window and a chunk, so they are filtered out
during the scan. This leaves most windows empty, and only the few remaining hashes are shuffled. Only the templates are
broadcast, and their size is independent of the input.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import corpus
from wattline.llm.license_texts import CATEGORIES, LICENSES, License
from wattline.llm.sketching import min_bands_required
from wattline.runtime import reliable_checkpoint

SHINGLE_WORDS = 3
SCALES = (1, 4, 16)


@dataclass(frozen=True)
class RetrievalConfig:
    """Match threshold and LSH parameters.

    A region matches if it contains at least ``percent`` percent of a template's shingles. Each band has ``band_rows``
    hashes. The number of bands keeps the false negative rate below ``miss_rate`` for a chunk at that containment, even
    in the worst case where the rest of its window is filled with other license text.
    """

    percent: int = 80
    band_rows: int = 2
    miss_rate: float = 1e-4

    @property
    def least_similarity(self) -> float:
        """The worst-case Jaccard similarity: shared shingles / (window size + the chunk's missing shingles)."""
        return self.percent / (200 + 100 - self.percent)

    @property
    def bands(self) -> int:
        return min_bands_required(self.least_similarity, self.band_rows, self.miss_rate)


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return ``(doc_id, licenses, n_licenses, category, containment, matches)`` for each ``(doc_id, text)`` row.

    ``licenses`` is a sorted, comma-separated list of the detected names, and ``category`` is their most restrictive
    category, or ``none``. ``matches`` gives each license's best containment and its word span (0-based, end exclusive).
    When templates of two licenses match the same span, the higher containment wins, with ties going to the longer one.

    Matching ignores case, punctuation and line breaks. Null texts and texts under three words match no license.
    Duplicate rows each get the same result, and other columns are ignored.
    """
    templates = reliable_checkpoint(_build_templates(docs.sparkSession, licenses))
    scanned = reliable_checkpoint(_with_shingle_hits(docs, templates))
    hits = scanned.select("doc", F.inline("hits")).distinct()
    matches = _best_match_per_license(
        _verify_candidates(
            hits, _find_candidates(hits, templates, config), templates, config
        )
    )
    strictest_category = F.get(
        F.array_intersect(F.lit(list(CATEGORIES)), "matches.category"), 0
    )
    return (
        scanned.select("doc")
        .join(matches, "doc", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc.doc_id",
            F.array_join("matches.license", ",").alias("licenses"),
            F.size("matches").cast("long").alias("n_licenses"),
            F.coalesce(strictest_category, F.lit("none")).alias("category"),
            F.zeroifnull(F.array_max("matches.containment")).alias("containment"),
            "matches",
        )
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, the hashes of its word shingles in order."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    start_words = F.slice(
        "words", 1, F.greatest(F.array_size("words") - SHINGLE_WORDS + 1, F.lit(0))
    )
    hashes = F.transform(
        start_words,
        lambda word, i: F.xxhash64(
            word, *(F.get("words", i + offset) for offset in range(1, SHINGLE_WORDS))
        ),
    )
    return (
        df.withColumn("words", words)
        .withColumn("shingles", hashes)
        .drop("text", "words")
    )


def _build_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    rows_json = json.dumps(
        [(name, category, text) for name, category, texts in licenses for text in texts]
    )
    indexed_rows = F.posexplode(
        F.from_json(F.lit(rows_json), "array<array<string>>")
    ).alias("template", "row")
    raw_templates = spark.range(1, numPartitions=1).select(indexed_rows)
    templates = _with_shingles(
        raw_templates.selectExpr(
            "template", "row[0] license", "row[1] category", "row[2] text"
        )
    )
    scale = F.array_max(
        F.filter(F.lit(list(SCALES)), lambda size: size <= F.size("shingles"))
    )
    too_short_error = F.raise_error(
        F.concat(F.lit("A template has fewer words than a shingle: "), "license")
    )
    return templates.withColumn(
        "scale", F.coalesce(scale, too_short_error)
    ).withColumns(
        {
            "size": F.size(F.array_distinct("shingles")),
            "reach": F.size("shingles") + 2 * F.col("scale"),
        }
    )


def _with_shingle_hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(doc, hits)`` with the position and hash of each document shingle that appears in any template."""
    shingle_literals = ", ".join(
        f"{shingle}L"
        for (shingle,) in set(templates.select(F.explode("shingles")).collect())
    )
    hits_sql = f"transform(shingles, (shingle, at) -> if(shingle IN ({shingle_literals}), struct(at, shingle), NULL))"
    hits = F.array_compact(F.expr(hits_sql)).cast(
        "array<struct<at: int, shingle: long>>"
    )
    return _with_shingles(docs.select(corpus.doc_key(), "text")).select(
        "doc", hits.alias("hits")
    )


def _band_keys(shingles_col: str, config: RetrievalConfig) -> Column:
    def band_key(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    shingles_col, lambda shingle: F.xxhash64(band, F.lit(row), shingle)
                )
            )

        return F.xxhash64(band, *map(min_hash, range(config.band_rows)))

    return F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(config.bands)), band_key)
    ).alias("band_key")


def _find_candidates(
    hits: DataFrame, templates: DataFrame, config: RetrievalConfig
) -> DataFrame:
    """Return ``(doc, template, region)`` wherever a document window and a template chunk share an LSH band key."""
    scale = F.col("scale")
    last_start = F.size("shingles") - F.col("scale")
    starts = F.array_union(F.sequence(F.lit(0), last_start, scale), F.array(last_start))
    chunks = templates.withColumn("start", F.explode(starts))
    chunks = chunks.withColumn("piece", F.slice("shingles", F.col("start") + 1, scale))
    chunk_bands = chunks.select(
        "template", "reach", "scale", _band_keys("piece", config)
    )

    shingle_scales = templates.select(
        "scale", F.explode("shingles").alias("shingle")
    ).distinct()
    window_index = F.floor(F.col("at") / scale)
    window_hits = hits.join(F.broadcast(shingle_scales), "shingle").withColumn(
        "step", F.explode(F.array(window_index - 1, window_index))
    )
    windows = window_hits.groupBy("doc", "scale", "step").agg(
        F.collect_set("shingle").alias("window")
    )
    window_bands = windows.select("doc", "scale", "step", _band_keys("window", config))
    collisions = window_bands.join(F.broadcast(chunk_bands), ["scale", "band_key"])
    return collisions.selectExpr(
        "doc", "template", "floor(step * scale / reach) AS region"
    ).distinct()


def _verify_candidates(
    hits: DataFrame,
    candidates: DataFrame,
    templates: DataFrame,
    config: RetrievalConfig,
) -> DataFrame:
    """Keep candidates whose region, padded by the template's ``reach`` on each side, meets the containment threshold."""
    template_shingles = templates.withColumn(
        "shingle", F.explode(F.array_distinct("shingles"))
    ).drop("shingles")
    region = F.floor(F.col("at") / F.col("reach"))
    region_hits = hits.join(F.broadcast(template_shingles), "shingle").withColumn(
        "region", F.explode(F.sequence(region - 1, region + 1))
    )
    candidate_hits = region_hits.join(
        candidates, ["doc", "template", "region"], "left_semi"
    )
    region_stats = candidate_hits.groupBy(
        "doc", "template", "region", "license", "category", "size"
    ).agg(
        F.size(F.collect_set("shingle")).alias("contained"),
        F.min("at").alias("first_word"),
        (F.max("at") + SHINGLE_WORDS).alias("end_word"),
    )
    verified = region_stats.filter(
        100 * F.col("contained") >= config.percent * F.col("size")
    )
    return verified.withColumn("containment", F.col("contained") / F.col("size"))


def _best_match_per_license(verified: DataFrame) -> DataFrame:
    """Return ``(doc, matches)`` with each license's best match, dropping those outscored on roughly the same span."""
    score = F.struct("containment", "size").alias("merit")
    match = F.struct(
        "license", "category", "containment", "first_word", "end_word"
    ).alias("match")
    best_matches = verified.groupBy("doc", "license").agg(
        F.max(F.struct(score, match)).alias("best")
    )

    def suppresses(other: Column, current: Column) -> Column:
        (other_start, other_end), (start, end) = (
            (x["match"]["first_word"], x["match"]["end_word"]) for x in (other, current)
        )
        overlap = F.least(other_end, end) - F.greatest(other_start, start)
        return (other["merit"] > current["merit"]) & (
            2 * overlap > F.greatest(end - start, other_end - other_start)
        )

    unsuppressed = F.filter(
        "rivals",
        lambda current: ~F.exists("rivals", lambda other: suppresses(other, current)),
    )
    matches_by_doc = best_matches.groupBy("doc").agg(
        F.collect_list("best").alias("rivals")
    )
    return matches_by_doc.select(
        "doc", F.sort_array(unsuppressed["match"]).alias("matches")
    )
