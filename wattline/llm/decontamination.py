"""Detect benchmark contamination in documents, including copies with changed numbers, names and units.

Documents and benchmark items are split into token windows in two forms: templates with typed placeholders, and literal
lowercase tokens, which catch copies that differ in case. Windows are joined on their hash. Matches with the same offset
between document and item form an alignment, which is valid only if its placeholder bindings are consistent: a repeated
item value always maps to the same document value, and distinct names stay distinct. Literal matches are aligned
separately from those with placeholders, so an inconsistent binding can't mask an adjacent verbatim passage. A window of
mostly placeholders would match any list of names or table of numbers, so it can extend an alignment but not seed one.

A fixed-size Bloom filter drops most document windows before the shuffle. It is only a prefilter, so false positives
don't affect the result, whatever the size of the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus, templates, tokens
from wattline.runtime import reliable_checkpoint

# Each window sets three bits in one 64-bit Bloom filter word, indexed by the six-bit hash fields at these shifts.
_BLOOM_HASH_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and Bloom filter size for leak detection.

    Consistent windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter item. The Bloom
    filter has ``2 ** filter_bits`` 8-byte words and is effective up to about four benchmark windows per word.
    """

    window: int = 8
    min_tokens: int = 13
    filter_bits: int = 19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, matched_tokens, coverage, reparameterised)`` for each item found in a document.

    ``docs`` has ``(doc_id, text)`` and ``benchmark`` has ``(item_id, text)``; other columns are ignored. Null and empty
    texts never match, and duplicate rows count once. An item shorter than a window could occur anywhere by chance, so
    it only matches a document that contains nothing else.
    """
    leaks = _match_benchmark_items(docs, benchmark, config)
    return leaks.select(
        "doc.doc_id", "item_id", "matched_tokens", "coverage", "reparameterised"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, reparameterised)`` for every row of ``docs``.

    The last three columns describe the ``find_leaks`` match with the highest coverage, with ties broken by lowest item
    id. Clean documents have a null ``item_id`` and a coverage of 0.
    """
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    leaks_per_doc = (
        _match_benchmark_items(docs, benchmark, config)
        .groupBy("doc")
        .agg(F.count("*").alias("n"), F.min(ranked_match).alias("best"))
    )
    return (
        docs.select(corpus.doc_key())
        .join(leaks_per_doc, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no ``find_leaks`` match, preserving all columns."""
    return corpus.exclude_docs(docs, _match_benchmark_items(docs, benchmark, config))


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    last_position = F.least(F.col("item_at") + config.window, "item_tokens") - 1
    item_windows = _hash_windows(items, config).toDF(
        "item", "hash", "item_at", "item_tokens", "item_slots", "telling"
    )
    item_windows = reliable_checkpoint(item_windows).withColumn(
        "places", F.sequence("item_at", last_position)
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, config)
    )
    doc_windows = reliable_checkpoint(_hash_windows(docs, config, bloom_filter))
    seed_matches = doc_windows.filter("telling").join(
        item_windows.filter("telling"), "hash"
    )

    offset = F.col("at") - F.col("item_at")
    has_slots = F.exists("item_slots", lambda slot: slot != 0)
    alignments = reliable_checkpoint(
        seed_matches.withColumns({"offset": offset, "has_slots": has_slots})
        .groupBy("doc", "item", "item_tokens", "offset", "has_slots")
        .agg(
            _collect_distinct_values(F.col("places")).alias("covered"),
            _collect_distinct_values(_placeholder_bindings()).alias("fillings"),
        )
        .filter(_is_consistent_mapping(F.col("fillings")))
    )
    is_reparameterised = F.exists(
        "fillings", lambda binding: binding["item_slots"] != binding["slots"]
    )
    doc_item_pairs = (
        alignments.drop("has_slots")
        .unionByName(
            _extend_alignments(
                alignments.filter("has_slots"), doc_windows, item_windows
            )
        )
        .groupBy("doc", "item", "item_tokens")
        .agg(
            F.size(_collect_distinct_values(F.col("covered"))).alias("matched_tokens"),
            F.bool_or(is_reparameterised).alias("reparameterised"),
        )
    )
    return doc_item_pairs.filter(
        F.col("matched_tokens") >= F.least(F.lit(config.min_tokens), "item_tokens")
    ).selectExpr(
        "doc",
        "item.doc_id AS item_id",
        "matched_tokens",
        "matched_tokens / item_tokens AS coverage",
        "reparameterised",
    )


def _extend_alignments(
    alignments: DataFrame, doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the coverage that placeholder-heavy windows add to each alignment, if their bindings agree with it.

    The join key includes position as well as hash, so a table of numbers doesn't fan out to every benchmark list.
    """
    expected_windows = alignments.join(
        item_windows.filter("NOT telling"), ["item", "item_tokens"]
    )
    expected_windows = expected_windows.withColumn(
        "at", F.col("item_at") + F.col("offset")
    )
    bindings = F.array_union(
        F.first("fillings"), _collect_distinct_values(_placeholder_bindings())
    )
    return (
        expected_windows.join(doc_windows.filter("NOT telling"), ["doc", "at", "hash"])
        .groupBy("doc", "item", "item_tokens", "offset")
        .agg(
            _collect_distinct_values(F.col("places")).alias("covered"),
            bindings.alias("fillings"),
        )
        .filter(_is_consistent_mapping(F.col("fillings")))
    )


def _placeholder_bindings() -> Column:
    """Return the (item value, document value) pair for each placeholder in a window."""
    return F.filter(
        F.arrays_zip("item_slots", "slots"), lambda binding: binding["item_slots"] != 0
    )


def _collect_distinct_values(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. The number of distinct arrays is bounded by item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_consistent_mapping(bindings: Column) -> Column:
    """Check that the distinct bindings map each item value to one document value, and are one-to-one for names."""
    name_bindings = F.filter(
        bindings,
        lambda binding: binding["item_slots"].bitwiseAND(templates.KIND_MASK)
        == templates.NAME,
    )
    has_unique_keys = F.size(F.array_distinct(bindings["item_slots"])) == F.size(
        bindings
    )
    return has_unique_keys & (
        F.size(F.array_distinct(name_bindings["slots"])) == F.size(name_bindings)
    )


def _hash_windows(
    docs: DataFrame, config: MatchConfig, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Hash the literal and template windows of each text, keeping only those that pass ``bloom_filter`` if given."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slice_batches(batches):
            literal, template, slots, offsets = templates.canonicalise(batch["text"])
            for token_stream, slot_values in (
                (literal, np.zeros_like(slots)),
                (template, slots),
            ):
                hashes, starts, _ = tokens.windows(token_stream, offsets, config.window)
                if bloom_filter is not None:
                    is_candidate = _bloom_might_contain(bloom_filter.value, hashes)
                    hashes = hashes[is_candidate]
                    starts = starts[is_candidate]
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                positions = starts[:, None] + np.arange(config.window)
                window_slots = slot_values.take(positions, mode="clip") * (
                    positions < offsets[row_indices + 1, None]
                )
                token_counts = np.diff(offsets)[row_indices]
                is_seed = 3 * np.count_nonzero(window_slots, axis=1) <= 2 * np.minimum(
                    token_counts, config.window
                )
                columns = {
                    "doc": batch["doc"].take(row_indices),
                    "hash": hashes.view(np.int64),
                    "at": starts - offsets[row_indices],
                    "tokens": token_counts,
                    "slots": tokens.to_long_list_array(window_slots),
                    "telling": is_seed,
                }
                yield pa.record_batch(columns)

    schema = f"{corpus.DOC_KEY_DDL}, hash long, at long, tokens long, slots array<long>, telling boolean"
    return docs.select(
        corpus.doc_key(), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(hash_partition, schema)


def _build_bloom_filter(windows: DataFrame, config: MatchConfig) -> np.ndarray:
    filter_words = np.zeros(1 << config.filter_bits, np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_words = (
        windows.groupBy(F.col("hash").bitwiseAND(len(filter_words) - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    filter_words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(
        1
    ).to_numpy()
    return filter_words.view(np.uint64)


def _bloom_might_contain(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    probed_words = filter_words[hashes.view(np.int64) & len(filter_words) - 1]
    all_bits_set = np.ones_like(hashes)
    for shift in _BLOOM_HASH_SHIFTS:
        all_bits_set &= probed_words >> (hashes >> shift & 63)
    return all_bits_set > 0
