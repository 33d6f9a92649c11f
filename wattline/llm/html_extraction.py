"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings shared by distinct pages.
Blocks covered by these repeats are boilerplate; the unique runs between them are kept. Repetition alone cannot
distinguish a republished article from a template, or detect a comment or the menu on a single-page host, so markup
determines how much repetition is allowed in a block: see ``html_blocks``.

A host too large for one suffix array is hash-partitioned by page into shards of bounded size. Every repeat is a union
of minimum-length token windows, so each shard counts the pages containing each window, and the counts are summed by
window hash. The totals are exact for the whole host, so results do not depend on shard size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattline.llm import tokens
from wattline.llm.html_blocks import ARTICLE, CHROME, UNMARKED, Block, parse_blocks
from wattline.llm.suffix_array import repeat_counts
from wattline.operators.joins import LookupTable

_BYTES_PER_PAGE = 256
_BLOCK_END = -1
_MIN_COVERAGE_RATIO = 0.8
_REPEATED_TEXT_WEIGHT = 0.1
_BLOCKS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Block._fields, pa.int32()) | {"text": pa.string()})
)


class _Shard(NamedTuple):
    """A subset of one host's pages.

    ``originals`` holds each page's content hash, which is equal for pages that differ only in chrome. ``texts``,
    ``roles`` and each array in ``containers`` have one entry per block.
    """

    host: int
    page_offsets: np.ndarray
    originals: np.ndarray
    texts: pa.Array
    roles: np.ndarray
    containers: list[np.ndarray]


class _TokenStream(NamedTuple):
    """The concatenated tokens of a shard.

    Each page starts with a unique sentinel, which stops repeats from crossing pages, followed by a block-end marker.
    ``owners`` maps each token to its page's index in ``originals``. ``block_offsets`` counts only the tokens selected
    by the ``in_block`` mask.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    originals: np.ndarray
    owners: np.ndarray
    in_block: np.ndarray
    block_offsets: np.ndarray


class _BlockFeatures(NamedTuple):
    """Per-block features, stored as one array per feature."""

    roles: np.ndarray
    outer_containers: np.ndarray
    containers: np.ndarray
    lengths: np.ndarray
    is_repeated: np.ndarray
    is_template: np.ndarray


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A repeat has at least ``min_tokens`` tokens, including block-end markers. It is part of the host's template if it
    occurs in at least ``template_share`` of the distinct pages and in at least ``template_pages`` pages; template text
    is removed even from articles. Outside the article and the main content, the threshold drops to ``loose_share`` of
    the pages, with a minimum of two. Each shard holds about ``shard_bytes`` of HTML.
    """

    min_tokens: int = 6
    template_share: float = 0.7
    template_pages: int = 6
    loose_share: float = 0.005
    shard_bytes: int = 2 << 20

    def least_pages(self, num_pages: int) -> tuple[float, float]:
        """Return the minimum page counts for repeated text and for template text, given ``num_pages`` distinct pages."""
        return max(2, self.loose_share * num_pages), max(
            self.template_pages, self.template_share * num_pages
        )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without ``www.`` or port, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    return F.coalesce(host, F.lit(""))


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars, repeated_chars)`` for each ``(page_id, url, html)`` row.

    ``text`` is the retained blocks in page order, joined by spaces, and is empty for null HTML. ``repeated_chars`` is
    the number of removed characters that are repeated on other pages of the host. Duplicates of a page or its article
    count as one page, and each keeps its text. Pages without a host are grouped together. Other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", extract_host("url").alias("host")
    )
    host_bytes = F.sum(F.zeroifnull(F.octet_length("html")) + _BYTES_PER_PAGE)
    shard_counts = LookupTable(
        pages.groupBy("host").agg(
            F.ceil(host_bytes / config.shard_bytes).alias("shards")
        ),
        ["host"],
    )
    sharded = shard_counts.attach_to(pages, salt_by="html").select(
        "page_id",
        "url",
        F.xxhash64("host").alias("host"),
        F.xxhash64(
            "host", F.pmod(F.xxhash64("page_id", "url", "html"), "shards")
        ).alias("shard"),
        F.make_valid_utf8("html").alias("text"),
    )

    def clean_shard(shard: pa.Table, stats: pa.Table) -> pa.Table:
        texts, repeated_chars = zip(
            *_extract_shard_texts(_unpack_shard(shard), stats, config)
        )
        return pa.table(
            {
                "page_id": shard["page_id"],
                "url": shard["url"],
                "text": texts,
                "repeated": repeated_chars,
            }
        )

    schema = f"page_id long, url string, host long, shard long, blocks {from_arrow_type(_BLOCKS_TYPE).simpleString()}"
    shards = sharded.mapInArrow(_parse_pages, schema).groupBy("shard")
    # Counting and cleaning reuse the same shuffle output, so each page is parsed only once.
    host_stats = _compute_host_stats(shards)
    cogrouped = shards.cogroup(
        host_stats.join(
            _count_host_windows(shards, host_stats, config), "shard", "left"
        ).groupBy("shard")
    )
    cleaned = cogrouped.applyInArrow(
        clean_shard, "page_id long, url string, text string, repeated long"
    )
    return cleaned.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "repeated AS repeated_chars",
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tokens.slice_batches(batches):
        blocks = pa.array(
            [parse_blocks(html or "") for html in batch["text"].to_pylist()],
            _BLOCKS_TYPE,
        )
        yield batch.drop_columns("text").append_column("blocks", blocks)


def _compute_host_stats(shards: GroupedData) -> DataFrame:
    """Return one row per shard with its host's distinct page count and shard count.

    ``spread`` lists the shard's content hashes that also occur in other shards.
    """

    def list_content_hashes(table: pa.Table) -> pa.Table:
        content_hashes = np.unique(_unpack_shard(table).originals)
        return table.select(["host", "shard"])[: len(content_hashes)].append_column(
            "original", pa.array(content_hashes)
        )

    by_content = Window.partitionBy("host", "original")
    by_host = Window.partitionBy("host")
    content_hashes = shards.applyInArrow(
        list_content_hashes, "host long, shard long, original long"
    ).withColumns(
        {
            "is_spread": F.count("*").over(by_content) > 1,
            "is_first": F.min("shard").over(by_content) == F.col("shard"),
        }
    )
    shard_stats = content_hashes.groupBy("host", "shard").agg(
        F.collect_list(F.when(F.col("is_spread"), F.col("original"))).alias("spread"),
        F.count_if("is_first").alias("pages"),
    )
    host_totals = shard_stats.select(
        "shard",
        F.sum("pages").over(by_host).alias("host_pages"),
        F.count("*").over(by_host).alias("host_shards"),
    )
    return shard_stats.drop("pages").join(host_totals, "shard")


def _pruning_thresholds(stats: pa.Table, config: BoilerplateConfig) -> tuple[int, int]:
    """Return the per-shard and host-wide page-count thresholds for pruning windows.

    Each shard may subtract up to the per-shard threshold from a window's page count, and a repeat's remaining counts
    still sum to at least the host-wide threshold. At least a third of a repeat's count remains, so a host has at most
    three times as many candidates as its average shard has windows.
    """
    num_pages = stats["host_pages"][0].as_py()
    num_shards = stats["host_shards"][0].as_py()
    min_pages = ceil(min(config.least_pages(num_pages)))
    shard_threshold = 2 * min_pages // (3 * num_shards)
    return shard_threshold, min_pages - shard_threshold * num_shards


def _find_candidate_windows(
    shards: GroupedData, host_stats: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return the candidate windows of each host with a nonzero per-shard threshold (see ``_pruning_thresholds``).

    A window is a candidate if it would be a repeat assuming every shard subtracted the full threshold. The candidates
    include all repeats, while the many windows of unique text are pruned before the shuffle.
    """

    def find_frequent_windows(table: pa.Table, stats: pa.Table) -> pa.Table:
        shard_threshold, host_threshold = _pruning_thresholds(stats, config)
        keys = counts = np.zeros(0, np.int64)
        if shard_threshold and stats["host_shards"][0].as_py() > 1:
            keys, counts = np.unique(
                _find_window_occurrences(_unpack_shard(table), config.min_tokens)[0],
                return_counts=True,
            )
        keys = keys[counts > shard_threshold]
        counts = counts[counts > shard_threshold]
        hosts = pa.repeat(table["host"][0], len(keys))
        return pa.table(
            {
                "host": hosts,
                "key": keys,
                "pages": counts - shard_threshold,
                "needed": np.full(len(keys), host_threshold),
            }
        )

    frequent_windows = shards.cogroup(host_stats.groupBy("shard")).applyInArrow(
        find_frequent_windows, "host long, key long, pages long, needed long"
    )
    totals = frequent_windows.groupBy("host", "key", "needed").agg(
        F.sum("pages").alias("pages")
    )
    return (
        totals.where("pages >= needed")
        .groupBy("host")
        .agg(F.collect_list("key").alias("candidates"))
    )


def _count_host_windows(
    shards: GroupedData, host_stats: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return ``(shard, keys, pages)``: host-wide distinct page counts for the shared windows of multi-shard hosts.

    Each shard pre-aggregates the pages exclusive to it and emits content hashes for cross-shard duplicates, so every
    page is counted once. If pages are so large that the per-shard pruning threshold is 0, every window is a candidate.
    """

    def count_windows(table: pa.Table, stats: pa.Table) -> pa.Table:
        keys = content_hashes = np.zeros(0, np.int64)
        if stats["host_shards"][0].as_py() > 1:
            candidate_keys = (
                pc.list_flatten(stats["candidates"])
                if _pruning_thresholds(stats, config)[0]
                else None
            )
            keys, content_hashes = _find_window_occurrences(
                _unpack_shard(table), config.min_tokens, candidate_keys
            )
        is_cross_shard = np.isin(
            content_hashes, pc.list_flatten(stats["spread"]).to_numpy()
        )
        local_counts = pa.table(
            [*np.unique(keys[~is_cross_shard], return_counts=True)], ["key", "pages"]
        )
        cross_shard_rows = pa.table(
            {"key": keys[is_cross_shard], "original": content_hashes[is_cross_shard]}
        )
        rows = pa.concat_tables(
            [local_counts, cross_shard_rows], promote_options="default"
        ).combine_chunks()
        return rows.append_column("shard", pa.repeat(table["shard"][0], len(rows)))

    stats_with_candidates = host_stats.join(
        _find_candidate_windows(shards, host_stats, config), "host", "left"
    )
    partial_counts = shards.cogroup(
        stats_with_candidates.groupBy("shard")
    ).applyInArrow(count_windows, "key long, pages long, original long, shard long")
    page_count = F.zeroifnull(F.sum("pages")) + F.count_distinct("original")
    counts = partial_counts.groupBy("key").agg(
        page_count.alias("pages"), F.collect_set("shard").alias("shards")
    )
    exploded = counts.where("pages > 1").select(
        F.explode("shards").alias("shard"), F.struct("key", "pages").alias("held")
    )
    counts_by_shard = exploded.groupBy("shard").agg(
        F.collect_list("held").alias("held")
    )
    return counts_by_shard.selectExpr(
        "shard", "held.key AS keys", "held.pages AS pages"
    )


def _unpack_shard(table: pa.Table) -> _Shard:
    pages = table["blocks"].combine_chunks()
    host = table["host"][0].as_py()
    page_offsets = tokens.lengths_to_offsets(pages.value_lengths().to_numpy())
    texts, *markup = pages.flatten().flatten()
    roles, *containers = (column.to_numpy() for column in markup)
    block_hashes = tokens.hash_strings(texts).view(np.int64) ^ host
    contents = (
        block_hashes[start:end][roles[start:end] != CHROME].tobytes()
        for start, end in pairwise(page_offsets)
    )
    content_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(pages)
    ).view(np.int64)
    return _Shard(host, page_offsets, content_hashes, texts, roles, containers)


def _build_token_stream(shard: _Shard) -> _TokenStream:
    words = tokens.words(shard.texts)
    codes = np.insert(words.codes.astype(np.int64), words.offsets[1:], _BLOCK_END)
    block_offsets = words.offsets + np.arange(len(words.offsets))
    positions = np.repeat(block_offsets[shard.page_offsets[:-1]], 2)
    sentinels = np.full(len(positions), _BLOCK_END)
    sentinels[::2] -= np.arange(1, len(shard.originals) + 1)
    codes, in_block = np.insert(codes, positions, sentinels), np.insert(
        np.ones(len(codes), bool), positions, False
    )
    content_hashes, hash_indices = np.unique(shard.originals, return_inverse=True)
    page_indices = hash_indices[np.cumsum(codes < _BLOCK_END) - 1]
    return _TokenStream(
        words.vocabulary, codes, content_hashes, page_indices, in_block, block_offsets
    )


def _hash_windows(
    stream: _TokenStream, host: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and start of every token window within a page. Keys are consistent across a host's shards."""
    hashes = np.append(tokens.hash_strings(stream.vocabulary), np.uint64(1))[
        np.maximum(stream.codes, _BLOCK_END)
    ]
    pages_before = tokens.lengths_to_offsets(stream.codes < _BLOCK_END)
    starts = np.flatnonzero(pages_before[window_size:] == pages_before[:-window_size])
    return (
        tokens.hash_spans(hashes, starts, starts + window_size).view(np.int64) ^ host,
        starts,
    )


def _find_window_occurrences(
    shard: _Shard, window_size: int, candidate_keys: pa.ChunkedArray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (window key, page content hash) pairs, restricted to ``candidate_keys`` if given."""
    stream = _build_token_stream(shard)
    keys, starts = _hash_windows(stream, shard.host, window_size)
    if candidate_keys is not None:
        is_candidate = pc.is_in(keys, candidate_keys).to_numpy(zero_copy_only=False)
        keys = keys[is_candidate]
        starts = starts[is_candidate]
    keys, key_indices = np.unique(keys, return_inverse=True)
    pairs = np.sort(key_indices * len(stream.originals) + stream.owners[starts])
    key_indices, page_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(stream.originals)
    )
    return keys[key_indices], stream.originals[page_indices]


def _extract_shard_texts(
    shard: _Shard, stats: pa.Table, config: BoilerplateConfig
) -> Iterator[tuple[str, int]]:
    """Yield each page's main text and the character count of the repeated blocks removed from it."""
    texts = shard.texts.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    features = (
        shard.roles,
        *shard.containers,
        lengths,
        *_flag_repeated_blocks(shard, stats, config),
    )
    for start, end in pairwise(shard.page_offsets):
        page = _BlockFeatures(*(feature[start:end] for feature in features))
        keep_mask = (
            _select_article_blocks(page)
            if ARTICLE in page.roles
            else _select_unmarked_blocks(page)
        )
        yield " ".join(compress(texts[start:end], keep_mask)), int(
            page.lengths[page.is_repeated & ~keep_mask].sum()
        )


def _flag_repeated_blocks(
    shard: _Shard, stats: pa.Table, config: BoilerplateConfig
) -> tuple[np.ndarray, ...]:
    """Return ``(is_repeated, is_template)``: masks of the blocks covered by repeats at each page-count threshold."""
    if not len(shard.texts):
        return np.zeros(0, bool), np.zeros(0, bool)
    stream = _build_token_stream(shard)
    window_size = config.min_tokens
    if stats["host_shards"][0].as_py() == 1:
        token_counts = repeat_counts(stream.codes, stream.owners, window_size)
    else:
        keys, starts = _hash_windows(stream, shard.host, window_size)
        key_indices = pc.index_in(keys, pc.list_flatten(stats["keys"]))
        starts = starts[key_indices.is_valid().to_numpy(zero_copy_only=False)]
        page_counts = (
            pc.list_flatten(stats["pages"]).take(key_indices.drop_null()).to_numpy()
        )
        token_counts = np.ones(len(stream.codes), np.int64)
        for offset in range(window_size):
            token_counts[starts + offset] = np.maximum(
                token_counts[starts + offset], page_counts
            )

    def is_covered(min_pages: float) -> np.ndarray:
        covered_tokens = np.add.reduceat(
            token_counts[stream.in_block] >= min_pages, stream.block_offsets[:-1]
        )
        return covered_tokens >= _MIN_COVERAGE_RATIO * np.diff(stream.block_offsets)

    return tuple(map(is_covered, config.least_pages(stats["host_pages"][0].as_py())))


def _select_article_blocks(page: _BlockFeatures) -> np.ndarray:
    """Select the article blocks, excluding template text unless the article is a near-duplicate of most pages."""
    is_article = page.roles == ARTICLE
    return (
        is_article
        if _is_mostly_marked(page, is_article, page.is_template)
        else is_article & ~page.is_template
    )


def _select_unmarked_blocks(page: _BlockFeatures) -> np.ndarray:
    """Select the unique blocks and the main content between them, or all main content if the page is a near-duplicate.

    The main content is in the container with the most text, with repeated text down-weighted.
    """
    is_content = (page.roles == UNMARKED) & ~page.is_template
    weights = (
        is_content * page.lengths * np.where(page.is_repeated, _REPEATED_TEXT_WEIGHT, 1)
    )
    main_container = np.bincount(page.containers, weights, minlength=1).argmax()
    is_main = is_content & (
        (page.containers == main_container) | (page.outer_containers == main_container)
    )
    is_unique = is_content & ~page.is_repeated
    if _is_mostly_marked(page, is_main, page.is_repeated):
        return is_main | is_unique
    return is_unique | (
        is_main
        & np.logical_or.accumulate(is_unique)
        & np.logical_or.accumulate(is_unique[::-1])[::-1]
    )


def _is_mostly_marked(
    page: _BlockFeatures, block_mask: np.ndarray, is_marked: np.ndarray
) -> bool:
    return (
        2 * page.lengths[block_mask & is_marked].sum() > page.lengths[block_mask].sum()
    )
