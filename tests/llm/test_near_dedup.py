import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, documents, random_words, random_sentence
from tests.support import NO_BROADCAST_CONF, assert_tables_equal
from wattline.llm import queries, sketching, tokens
from wattline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_components(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    shingles = {
        doc_id: set(zip(*(text.split()[i:] for i in range(shingle_size))))
        for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


@pytest.mark.parametrize("size", [1, 2, 30, 5000])
def test_minhash_signature_has_no_empty_bins(size):
    shingles = tokens.mix_hashes(np.arange(size, dtype=np.uint64))
    assert (
        sketching.minhash_signatures(shingles, np.array([0, size]), 128)
        != sketching.EMPTY_BIN
    ).all()


@pytest.mark.parametrize("size", [20, 2000])
def test_minhash_estimates_jaccard_as_accurately_as_independent_hashes(size):
    hashes = np.random.default_rng(3).integers(0, 2**63, (300, size), np.uint64)
    set_size = size * 9 // 10
    sides = hashes[:, :set_size], hashes[:, -set_size:]
    left, right = (
        sketching.minhash_signatures(side.ravel(), np.arange(301) * set_size, 128)
        for side in sides
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / 128) ** 0.5


def test_shingle_sets_lowercase_only_ascii_and_deduplicate():
    shingles, offsets = sketching.shingle_sets(
        pa.array(["A b C", "a B c", "É b c", "é b c", "a b c a b c", None]), 3
    )
    assert offsets.tolist() == [0, 1, 2, 3, 4, 7, 7]
    assert shingles[0] == shingles[1] and shingles[2] != shingles[3]


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as database:
        database.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = database.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_tables_equal(queries.near_duplicates(spark, sample_dir), expected)


def test_tiled_cluster_near_threshold_matches_brute_force(spark, configure):
    configure(NO_BROADCAST_CONF)
    rng = random.Random(4)
    variants = [random_words("crowd", 120)]
    for variant_index in range(220):
        words = list(rng.choice(variants[:40]))
        for edit in range(rng.randint(1, 5)):
            words[rng.randrange(120)] = f"edit{variant_index}x{edit}"
        variants.append(words)
    texts = dict(zip(rng.sample(range(1000), 220), map(" ".join, variants[1:])))
    expected = brute_force_components(texts, 3, 85)
    assert 20 < len(set(expected.values())) < 150
    groups = near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(3, 85, block_shingles=20_000)
    )
    assert collect_by_id(groups, "component_id") == expected


def test_handles_nulls_duplicate_ids_and_extreme_lengths(spark):
    long_words = random_words("long", 60_000)
    text = random_sentence("text", 60)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
        (None, text),
        (8, text),
    ]
    rows += [
        (8, text),
        (9, text),
        (9, random_sentence("other")),
        (10, random_sentence("other")),
    ]
    rows += [
        (11, " ".join(long_words)),
        (12, " ".join(long_words[:-50])),
        (13, " ".join(long_words[:30_000] + random_words("tail", 30_000))),
    ]
    actual = map(
        tuple,
        near_duplicate_groups(documents(spark, rows)).drop("n_shingles").collect(),
    )
    roots = {6: 5, 9: 8, 10: 8, 12: 11}
    expected = [
        (doc_id, roots.get(doc_id, doc_id), doc_id not in roots) for doc_id, _ in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_full_row_with_lowest_id_per_group(spark):
    docs = documents(
        spark,
        [
            (2, random_sentence("a", 99)),
            (1, random_sentence("a", 100)),
            (3, random_sentence("b")),
            (4, None),
        ],
    )
    assert_tables_equal(
        drop_near_duplicates(docs.union(docs.filter("doc_id > 1"))),
        docs.filter("doc_id != 2"),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
