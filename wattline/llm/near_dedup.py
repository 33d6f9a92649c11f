"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact Jaccard verification.

1. Sketch every text without a shuffle. Texts with identical shingle sets collapse into one node.
2. Bucket nodes that match in a band. Each node is verified only against its bucket's pivot, which resolves a group
   of near-duplicates with one comparison per member.
3. If a bucket's members are still in different groups, compare those that could still have a match in tiles of
   bounded size. A tile emits at most one link per member instead of all pairs. Bucket sizes are not capped.
4. Compute the connected components of the links to get the final groups.

Shingles are shuffled only for nodes that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus, sketching, tokens
from wattline.llm.components import connected_components
from wattline.runtime import reliable_checkpoint

# Per-set overhead in a tile, measured in shingles. Accounts for the set's row and column in the intersection matrix.
_SHINGLES_PER_MEMBER = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. The number of bands, each of ``band_rows`` bins, is chosen to keep the false negative rate at
    the threshold below ``miss_rate``. ``block_shingles`` is the approximate number of shingles on each side of a tile
    and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 600_000

    @property
    def sketch_size(self) -> int:
        return self.band_rows * sketching.min_bands_required(
            self.percent / 100, self.band_rows, self.miss_rate
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. A text shorter
    than the shingle width forms a single shingle. Null texts, texts without words and rows with a null id are never
    linked. Rows with the same id are treated as one document with several texts and share a component. Other columns
    are ignored.
    """
    return _assign_components(docs, config).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns, deduplicated by id and text."""
    doc_counts = _assign_components(docs, config).groupBy("doc", "kept").count()
    duplicates = reliable_checkpoint(doc_counts.filter("NOT kept OR count > 1"))
    unaffected_docs = corpus.exclude_docs(docs, duplicates)
    repeated_keys = duplicates.filter("kept").select("doc")
    if repeated_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        corpus.join_doc_results(docs, repeated_keys, "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = reliable_checkpoint(_compute_sketches(docs, config))
    linkable = sketches.filter("n_shingles > 0 AND doc.doc_id IS NOT NULL")
    nodes = reliable_checkpoint(
        linkable.groupBy("set_hash").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    members = reliable_checkpoint(_bucket_members(nodes))
    shingle_sets = reliable_checkpoint(
        _shingle_sets(docs, members.select("doc").distinct(), config)
    )
    non_pivots = members.filter("doc != pivot")
    pivot_links = reliable_checkpoint(_pivot_links(non_pivots, shingle_sets, config))
    links = pivot_links.select("doc", "pivot").union(
        _tile_links(non_pivots, pivot_links, shingle_sets, config)
    )
    exact_matches = linkable.join(
        nodes.filter("copies > 1").select("set_hash", F.col("doc").alias("pivot")),
        "set_hash",
    )
    links = links.union(exact_matches.select("doc", "pivot"))
    roots = connected_components(
        links.selectExpr("doc.doc_id AS one", "pivot.doc_id AS other")
    )
    labeled = sketches.join(roots, F.col("doc.doc_id") == F.col("node"), "left")
    return labeled.selectExpr(
        "doc",
        "n_shingles",
        "coalesce(root, doc.doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slice_batches(batches):
            shingles, offsets = sketching.shingle_sets(
                batch["text"], config.shingle_words
            )
            signatures = sketching.minhash_signatures(
                shingles, offsets, config.sketch_size
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": np.diff(offsets),
                    "set_hash": [
                        xxhash.xxh3_128_digest(doc_shingles)
                        for doc_shingles in np.split(shingles, offsets[1:-1])
                    ],
                    "buckets": tokens.to_long_list_array(
                        sketching.band_keys(signatures, config.band_rows)
                    ),
                }
            )

    schema = (
        f"{corpus.DOC_KEY_DDL}, n_shingles long, set_hash binary, buckets array<long>"
    )
    return docs.select(corpus.doc_key(), "text").mapInArrow(sketch_texts, schema)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with at least two nodes, along with the bucket's pivot.

    The pivot is the text with the most copies, since it is the most likely original. Buckets are rekeyed by their
    membership, so identical buckets from different bands are processed once.
    """
    band_entries = nodes.select(
        F.explode("buckets").alias("band_key"),
        F.xxhash64("doc").alias("node"),
        "copies",
    )
    pivot_priority = F.col("copies") + F.col("node") / 2.0**64
    buckets = band_entries.groupBy("band_key").agg(
        F.count("*").alias("size"),
        F.bit_xor("node").alias("bucket"),
        F.max_by("node", pivot_priority).alias("node"),
    )
    buckets = (
        buckets.filter("size > 1")
        .groupBy("bucket", "node")
        .agg(F.min("band_key").alias("band_key"))
    )
    pivots = nodes.select(
        F.xxhash64("doc").alias("node"), F.col("doc").alias("pivot"), "copies"
    )
    buckets = reliable_checkpoint(
        buckets.join(pivots, "node")
        .withColumn("standing", pivot_priority)
        .drop("node", "copies")
    )
    return (
        nodes.select("doc", F.explode("buckets").alias("band_key"))
        .join(buckets, "band_key")
        .drop("band_key")
    )


def _shingle_sets(
    docs: DataFrame, doc_keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slice_batches(batches):
            shingles = tokens.to_long_list_array(
                *sketching.shingle_sets(batch["text"], config.shingle_words)
            )
            yield pa.record_batch({"doc": batch["doc"], "shingles": shingles})

    texts = corpus.join_doc_results(
        docs.select("doc_id", "text"), doc_keys, "left_semi"
    ).select("doc", "row.text")
    return texts.dropDuplicates(["doc"]).mapInArrow(
        shingle_texts, f"{corpus.DOC_KEY_DDL}, shingles array<long>"
    )


def _pivot_links(
    non_pivots: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = non_pivots.select("doc", "pivot", "standing").distinct()
    pairs = pairs.join(shingle_sets, "doc").join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    is_similar = (
        100 + config.percent
    ) * intersection_size >= config.percent * total_size
    return pairs.filter(is_similar).select("doc", "pivot", "standing")


def _tile_links(
    non_pivots: DataFrame,
    pivot_links: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find links between bucket members that are not already connected through a pivot.

    Each node is assigned to a cluster (the ``camp`` column): its highest-priority linked pivot, or itself if it has
    none. Members of the same cluster need no comparison. Buckets with the same largest cluster are merged into one
    pool, so a large group is compared once instead of once per band.
    """
    clusters = reliable_checkpoint(
        pivot_links.groupBy("doc").agg(
            F.max_by(F.xxhash64("pivot"), "standing").alias("camp")
        )
    )
    cluster_id = F.coalesce("camp", F.xxhash64("doc")).alias("camp")
    clustered = reliable_checkpoint(
        non_pivots.join(clusters, "doc", "left").select("bucket", "doc", cluster_id)
    )
    cluster_sizes = clustered.groupBy("bucket", "camp").count()
    largest_cluster = F.max_by(
        "camp", F.col("count") + F.col("camp") / 2.0**64
    ).alias("pool")
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(F.count("*").alias("camps"), largest_cluster)
        .filter("camps > 1")
    )
    unresolved = clustered.join(
        reliable_checkpoint(mixed_buckets), "bucket"
    ).selectExpr("pool", "doc", "camp = pool AS in_main")
    unresolved = reliable_checkpoint(unresolved.distinct())
    candidates = _filter_matchable_sets(
        shingle_sets.join(unresolved, "doc", "left_semi"), config
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        shingle_lists = tile["shingles"].combine_chunks()
        doc_keys = tile["doc"]
        offsets = tokens.lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
        roots = sketching.cluster_similar_sets(
            shingle_lists.flatten().to_numpy(), offsets, config.percent
        )
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"doc": doc_keys.take(linked), "pivot": doc_keys.take(roots[linked])}
        )

    tiles = _build_tiles(
        reliable_checkpoint(unresolved.join(candidates, "doc")), config
    ).join(shingle_sets, "doc")
    schema = f"{corpus.DOC_KEY_DDL}, pivot {corpus.DOC_KEY_TYPE}"
    return tiles.groupBy("pool", "low_block", "high_block").applyInArrow(
        link_tile, schema
    )


def _filter_matchable_sets(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(doc, size)`` for sets that share enough shingles with all other sets combined to reach the threshold.

    This prunes, in linear time, the large buckets that form when otherwise unrelated texts share a common passage.
    """
    shingle_sets = reliable_checkpoint(shingle_sets).withColumn(
        "node", F.xxhash64("doc")
    )
    by_shingle = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    sizes = shingle_sets.select(
        "doc", "node", F.size("shingles").cast("long").alias("size")
    )
    sizes = sizes.join(
        unique_shingles.groupBy("node").agg(F.count("*").alias("private")),
        "node",
        "left",
    )
    shared_count = F.col("size") - F.zeroifnull("private")
    return sizes.filter(100 * shared_count >= config.percent * F.col("size")).select(
        "doc", "size"
    )


def _build_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each pool into blocks and pair the blocks into tiles.

    Blocks of the pool's main cluster are not paired with each other because their members are already linked.
    """

    def count_blocks(condition):
        load = F.sum(
            F.when(condition, F.col("size") + _SHINGLES_PER_MEMBER).otherwise(0)
        )
        return F.ceil(load / config.block_shingles)

    in_main = F.col("in_main")
    doc_hash = F.xxhash64("doc")
    block_counts = members.groupBy("pool").agg(
        count_blocks(~in_main).alias("outer"), count_blocks(in_main).alias("main")
    )
    n_outer, n_main = F.col("outer"), F.col("main")
    block_pairs = members.join(
        reliable_checkpoint(block_counts.filter(n_outer > 0)), "pool"
    ).select(
        "pool",
        "doc",
        F.when(in_main, n_outer + F.pmod(doc_hash, n_main))
        .otherwise(F.pmod(doc_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_main, n_outer).otherwise(n_outer + n_main) - 1
            )
        ).alias("other"),
    )
    return block_pairs.selectExpr(
        "pool",
        "doc",
        "least(block, other) low_block",
        "greatest(block, other) high_block",
    )
