"""Remove blocks of lines that a document shares with an earlier document.

Candidate pairs are found through shared line hashes and aligned with patience diff. Aligned blocks that meet the
minimum length are removed from the document with the higher id. Each line pairs its document with the first document
containing that line (the partner). The short lines of a block may each first appear in a different document, so a
short line also generates pairs from the minimal blocks that start and end at it. Patience diff can't anchor on
repeated lines, so unaligned lines are looked up in the partner's minimal blocks. Every longer block is a union of
minimal blocks, so none is missed. Each line generates at most three pairs, and the first occurrence of every line is
kept. Only hashes and lengths are shuffled to find the blocks.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus, tokens
from wattline.llm.patience import find_common_blocks
from wattline.operators.joins import broadcast_if_small
from wattline.runtime import reliable_checkpoint

MIN_BLOCK_CHARS = 100
MAX_RARE_DOC_FREQ = 20


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    max_rare_doc_freq: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Remove duplicate line blocks from each ``(doc_id, text)`` row and report what was removed.

    Returns ``(doc_id, text, n_lines, removed_lines, removed_chars, copied_from)``, where ``copied_from`` lists the ids
    of the earlier documents that contain the removed blocks.

    One shared line makes a candidate pair if it occurs in at most ``max_rare_doc_freq`` documents. More frequent lines
    make a pair only if their combined length could fill a block, so repeated passages and full copies are found at any
    frequency, while a boilerplate phrase alone creates no pairs. Blocks shorter than ``min_block_chars`` characters
    are kept, unless the block is the entire document.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines neither split a block nor count
    towards its length, and are removed only from inside a block. A null text stays null and has no lines. Duplicates
    within a text or between rows with the same id are kept, as are rows with a null id. Other columns are ignored.
    """
    deduped = _with_removed_spans(
        docs.select(corpus.doc_id(), "text"), min_block_chars, max_rare_doc_freq
    )
    return deduped.select(
        "row.doc_id",
        F.col("rest").alias("text"),
        F.zeroifnull(F.array_size(F.split("row.text", "\n")))
        .cast("long")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("cuts")).cast("long").alias("removed_lines"),
        F.zeroifnull(F.length("row.text") - F.length("rest"))
        .cast("long")
        .alias("removed_chars"),
        F.coalesce("copied_from", F.array().cast("array<long>")).alias("copied_from"),
    )


def remove_duplicate_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    max_rare_doc_freq: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines``, preserving all columns and dropping documents that become blank."""
    deduped = _with_removed_spans(docs, min_block_chars, max_rare_doc_freq).filter(
        F.col("cuts").isNull() | F.col("rest").rlike(r"\S")
    )
    return deduped.select(
        F.col("row").withField("text", F.col("rest")).alias("row")
    ).select("row.*")


def _with_removed_spans(
    docs: DataFrame, min_block_chars: int, max_rare_doc_freq: int
) -> DataFrame:
    hashed_docs = reliable_checkpoint(
        _hash_lines(docs).withColumn("runs", _minimal_block_hashes(min_block_chars))
    )
    partners = hashed_docs.selectExpr(
        "doc.doc_id AS partner", "hashes AS partner_hashes", "runs AS partner_runs"
    )
    pairs = (
        _find_candidate_pairs(hashed_docs, min_block_chars, max_rare_doc_freq)
        .join(hashed_docs, "doc")
        .join(partners, "partner")
    )
    spans = pairs.select("doc", "partner", F.inline(_duplicate_spans(min_block_chars)))
    spans = spans.unionByName(_find_short_duplicates(hashed_docs, min_block_chars))
    duplicate_lines = spans.select(
        "doc", "partner", F.explode(F.sequence("first", "last")).alias("line")
    )
    removals = duplicate_lines.groupBy("doc").agg(
        F.collect_set("line").alias("cuts"),
        F.sort_array(F.collect_set("partner")).alias("copied_from"),
    )
    joined = corpus.join_doc_results(docs, removals, "left")
    joined = joined.withColumn(
        "lines", F.when(F.col("cuts").isNotNull(), F.split("row.text", "\n"))
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "cuts"
    )
    remaining_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    return joined.withColumn("rest", F.coalesce(remaining_text, "row.text"))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the hash, length and line number of each non-blank line, with one row per distinct document."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hashes"),
            F.length(line).alias("lengths"),
            line_number.alias("numbers"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["lengths"] > 0
    )
    doc_lines = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        corpus.doc_key(), lines.alias("lines")
    )
    return doc_lines.select(
        "doc", "lines.hashes", "lines.lengths", "lines.numbers"
    ).distinct()


def _minimal_block_hashes(min_block_chars: int) -> Column:
    """Return a column with the hashes of each document's minimal blocks (see ``_find_minimal_blocks``)."""

    @F.arrow_udf("array<long>")
    def hash_minimal_blocks(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        return _find_minimal_blocks(hashes, lengths, min_block_chars)[0]

    return hash_minimal_blocks("hashes", "lengths")


def _find_minimal_blocks(
    hashes: pa.Array, lengths: pa.Array, min_block_chars: int
) -> list[pa.Array]:
    """Find the shortest blocks of at least ``min_block_chars`` that start or end at each line below that length.

    Returns three list arrays with one entry per document: block hashes, start indices and exclusive end indices.
    """
    offsets = tokens.lengths_to_offsets(lengths.value_lengths().to_numpy())
    char_offsets = tokens.lengths_to_offsets(lengths.flatten().to_numpy())
    doc_indices = tokens.offsets_to_row_indices(offsets)
    is_short = np.diff(char_offsets) < min_block_chars
    min_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_block_chars)
    max_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_block_chars, "right") - 1
    )
    start_lines = np.flatnonzero(is_short & (min_ends <= offsets[doc_indices + 1]))
    end_lines = np.flatnonzero(is_short & (max_starts >= offsets[doc_indices]))
    end_lines = end_lines[min_ends[max_starts[end_lines]] != end_lines + 1]
    starts, ends = np.append(start_lines, max_starts[end_lines]), np.append(
        min_ends[start_lines], end_lines + 1
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    block_hashes = tokens.hash_spans(
        hashes.flatten().to_numpy().view(np.uint64), starts, ends
    )
    doc_starts = offsets[doc_indices[starts]]
    block_offsets = np.searchsorted(starts, offsets)
    return [
        tokens.to_long_list_array(values, block_offsets)
        for values in (block_hashes, starts - doc_starts, ends - doc_starts)
    ]


def _find_candidate_pairs(
    hashed_docs: DataFrame, min_block_chars: int, max_rare_doc_freq: int
) -> DataFrame:
    """Pair each document with its earlier partners. A minimal block counts as one line of ``min_block_chars``."""
    block_lengths = F.array_repeat(F.lit(min_block_chars), F.array_size("runs"))
    fingerprints = hashed_docs.withColumns(
        {
            "hashes": F.concat("hashes", "runs"),
            "lengths": F.concat("lengths", block_lengths),
        }
    )
    postings = fingerprints.select(
        "doc.doc_id", F.explode(F.array_distinct("hashes")).alias("hash")
    )
    hash_stats = postings.groupBy("hash").agg(
        F.min("doc_id").alias("partner"), F.count("*").alias("holders")
    )
    lines = fingerprints.select(
        "doc", F.inline(F.arrays_zip("hashes", "lengths")).alias("hash", "length")
    )
    # Checkpoint between the aggregation and the join so that AQE can split partitions skewed by very common lines.
    matches = lines.join(
        reliable_checkpoint(hash_stats.filter("holders > 1")), "hash"
    ).filter("partner < doc.doc_id")
    pair_stats = matches.groupBy("doc", "partner").agg(
        F.min("holders").alias("rarest"), F.sum("length").alias("chars")
    )
    is_candidate = (F.col("rarest") <= max_rare_doc_freq) | (
        F.col("chars") >= min_block_chars
    )
    return pair_stats.filter(is_candidate).select("doc", "partner")


def _find_short_duplicates(hashed_docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Find documents shorter than a block whose lines appear consecutively in an earlier document.

    Returns ``(doc, partner, first, last)``.
    """

    @F.arrow_udf("long")
    def hash_document(hashes: pa.Array) -> pa.Array:
        offsets = tokens.lengths_to_offsets(hashes.value_lengths().to_numpy())
        doc_hashes = tokens.hash_spans(
            hashes.flatten().to_numpy().view(np.uint64), offsets[:-1], offsets[1:]
        )
        return pa.array(doc_hashes.view(np.int64))

    @F.arrow_udf("array<long>")
    def hash_short_spans(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        offsets = tokens.lengths_to_offsets(lengths.value_lengths().to_numpy())
        char_offsets = tokens.lengths_to_offsets(lengths.flatten().to_numpy())
        max_ends = (
            np.searchsorted(char_offsets, char_offsets[:-1] + min_block_chars) - 1
        )
        max_ends = np.minimum(
            max_ends, offsets[tokens.offsets_to_row_indices(offsets) + 1]
        )
        span_offsets = tokens.lengths_to_offsets(
            np.maximum(max_ends - np.arange(len(max_ends)), 0)
        )
        starts = tokens.offsets_to_row_indices(span_offsets)
        ends = starts + np.arange(len(starts)) - span_offsets[starts] + 1
        span_hashes = tokens.hash_spans(
            hashes.flatten().to_numpy().view(np.uint64), starts, ends
        )
        return tokens.to_long_list_array(span_hashes, span_offsets[offsets])

    total_chars = F.aggregate("lengths", F.lit(0), lambda acc, length: acc + length)
    short_docs = hashed_docs.filter(
        total_chars.between(1, min_block_chars - 1)
    ).withColumn("run", hash_document("hashes"))
    short_docs = reliable_checkpoint(
        short_docs.selectExpr(
            "doc", "run", "array_min(numbers) AS first", "array_max(numbers) AS last"
        )
    )
    postings = hashed_docs.select(
        "doc.doc_id", F.explode(hash_short_spans("hashes", "lengths")).alias("run")
    )
    matches = postings.join(
        broadcast_if_small(short_docs.select("run").distinct()), "run", "left_semi"
    )
    first_occurrences = reliable_checkpoint(
        matches.groupBy("run").agg(F.min("doc_id").alias("partner"))
    )
    return (
        short_docs.join(first_occurrences, "run")
        .filter("partner < doc.doc_id")
        .drop("run")
    )


def _duplicate_spans(min_block_chars: int) -> Column:
    """Return the first and last line number of each block of ``min_block_chars`` or more shared with the partner."""

    def find_pair_spans(*pair: list[int]) -> list[tuple]:
        (
            hashes,
            lengths,
            line_numbers,
            partner_hashes,
            partner_block_hashes,
            block_hashes,
            starts,
            ends,
        ) = pair
        aligned = find_common_blocks(hashes, partner_hashes)
        blocks = [
            block
            for block in aligned
            if sum(lengths[block.start : block.stop]) >= min_block_chars
        ]
        covered = set().union(*blocks)
        partner_keys = {*partner_hashes, *partner_block_hashes}
        long_lines = (
            (hashes[i], i, i + 1)
            for i, length in enumerate(lengths)
            if length >= min_block_chars
        )
        shared = (
            range(start, end)
            for key, start, end in chain(long_lines, zip(block_hashes, starts, ends))
            if key in partner_keys
        )
        blocks += [block for block in shared if not covered.issuperset(block)]
        # Bridge adjacent blocks that are also adjacent in the partner, so blank lines between them are removed too.
        block_starts = {block.start for block in blocks}
        partner_bigrams = set(pairwise(partner_hashes))
        boundaries = block_starts.intersection(block.stop for block in blocks)
        blocks += [
            range(i - 1, i + 1)
            for i in boundaries
            if (hashes[i - 1], hashes[i]) in partner_bigrams
        ]
        return [(line_numbers[block[0]], line_numbers[block[-1]]) for block in blocks]

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def find_duplicate_spans(
        hashes: pa.Array,
        lengths: pa.Array,
        line_numbers: pa.Array,
        partner_hashes: pa.Array,
        partner_block_hashes: pa.Array,
    ) -> pa.Array:
        minimal_blocks = _find_minimal_blocks(hashes, lengths, min_block_chars)
        pairs = zip(
            hashes,
            lengths,
            line_numbers,
            partner_hashes,
            partner_block_hashes,
            *minimal_blocks
        )
        spans = [
            find_pair_spans(*(cell.values.to_numpy().tolist() for cell in pair))
            for pair in pairs
        ]
        return pa.array(
            spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        )

    return find_duplicate_spans(
        "hashes", "lengths", "numbers", "partner_hashes", "partner_runs"
    )
