import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, random_sentence
from wattline.llm import digests, tokens
from wattline.llm.digests import WINDOW_BYTES
from wattline.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    compute_entropy_histogram,
)

ENTROPY_RANKS = digests.precedence_ranks(digests.default_entropy_frequencies())


def compute_digests(*texts: str | None) -> list[bytes]:
    return digests.digest_texts(pa.array(texts, pa.string()), ENTROPY_RANKS)


def test_entropy_scores_match_shannon_entropy():
    data = f"{'a' * 40}{random_sentence('text', 30)} é".encode() + bytes(range(40))
    windows = (data[i : i + WINDOW_BYTES] for i in range(len(data) - WINDOW_BYTES + 1))
    distributions = (
        [count / WINDOW_BYTES for count in Counter(window).values()]
        for window in windows
    )
    expected = [
        -sum(p * math.log(p, WINDOW_BYTES) for p in probs) * digests.MAX_ENTROPY_SCORE
        for probs in distributions
    ]
    assert digests.entropy_scores(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1.01
    )


def test_feature_selection_matches_naive_voting_across_blocks_and_texts():
    data, offsets = tokens.get_utf8_buffers(
        pa.array(
            [
                random_sentence(1, 6),
                "",
                random_sentence(2, 12_000),
                random_sentence(3, 40),
            ]
        )
    )
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        ranks = ENTROPY_RANKS[digests.entropy_scores(data[start:end])].tolist()
        windows = (
            range(max(i, 0), min(i + WINDOW_BYTES, len(ranks)))
            for i in range(1 - WINDOW_BYTES, len(ranks))
        )
        votes = Counter(
            min(window, key=ranks.__getitem__) for window in windows if window
        )
        expected += [
            start + position
            for position, count in votes.items()
            if count >= digests.MIN_VOTES
        ]
    assert digests.select_features(data, offsets, ENTROPY_RANKS).tolist() == expected


def test_digest_is_independent_of_other_texts_in_batch():
    texts = [
        random_sentence(1, 700),
        "",
        "x",
        None,
        random_sentence(2, 15_000),
        "short text",
        random_sentence(1, 700),
    ]
    assert compute_digests(*texts) == [compute_digests(text)[0] for text in texts]


@pytest.mark.parametrize("words", [300, 3000, 30_000])
def test_similarity_reflects_content_overlap(words):
    first, second, other = (random_sentence(seed, words // 2) for seed in range(3))
    original, swapped, half_overlap, unrelated = compute_digests(
        first + second, second + first, first + other, other
    )
    assert digests.digest_similarity(original, original) == 1
    assert digests.digest_similarity(original, swapped) > 0.8
    assert digests.digest_similarity(original, half_overlap) == pytest.approx(
        0.5, abs=0.1
    )
    assert digests.digest_similarity(original, unrelated) < 0.01


def test_edge_case_rows(spark):
    long_text = random_sentence("long", 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (4, "x"),
        (4, "x"),
        (5, "y"),
        (6, long_text),
        (7, f"{long_text} {random_sentence('end')}"),
    ]
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(documents(spark, rows)).collect()
    ]
    assert (
        fingerprints[:2] == ["", ""]
        and fingerprints[2] == fingerprints[3] == fingerprints[4]
        and len(set(fingerprints)) == 5
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()

    pairs = [
        (None, ""),
        ("", fingerprints[2]),
        (fingerprints[2], fingerprints[5]),
        (fingerprints[6], fingerprints[7]),
        (fingerprints[7], fingerprints[6]),
    ]
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    scores = [score for (score,) in similarity_df.collect()]
    assert scores[:3] == [1, 0, 0] and 0.99 < scores[3] == scores[4] < 1


def test_entropy_histogram_counts_every_window_and_changes_fingerprint(spark):
    texts = [random_sentence(1, 500, "01"), "a" * 40, "short", None]
    docs = documents(spark, enumerate(texts))
    frequencies = compute_entropy_histogram(docs)
    assert (frequencies.sum(), frequencies[0]) == (
        len(texts[0]) - WINDOW_BYTES + 1 + 9,
        9,
    )
    assert docs.select(
        fingerprint("text", frequencies) != fingerprint(F.col("text"))
    ).first()[0]
