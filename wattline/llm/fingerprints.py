"""Fingerprints for estimating text similarity without the original texts. See ``digests`` for the algorithm.

A fingerprint is about a twelfth the size of its text, at least 256 bytes, and is Base64-encoded. Each text is processed
whole within its partition, with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import corpus, digests, tokens


def fingerprint(text: Column | str, frequencies: np.ndarray | None = None) -> Column:
    """Compute the fingerprint of a text column. Null and empty texts yield an empty fingerprint.

    The result depends only on the text and ``frequencies``. The default suits prose and keeps fingerprints comparable
    across corpora; for other content, use ``compute_entropy_histogram`` and store its result with the fingerprints.
    """
    ranks = digests.precedence_ranks(
        digests.default_entropy_frequencies() if frequencies is None else frequencies
    )

    @F.arrow_udf("binary")
    def digest_udf(texts: pa.Array) -> pa.Array:
        digest_batches = (
            digests.digest_texts(texts[start:end], ranks)
            for start, end in tokens.iter_slice_bounds(texts)
        )
        return pa.array(
            [digest for batch in digest_batches for digest in batch], pa.binary()
        )

    return F.replace(F.base64(digest_udf(text)), F.lit("\r\n"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the symmetric similarity of two fingerprints: 1 if equal, 0 if unrelated. Nulls are treated as empty."""

    @F.arrow_udf("double")
    def similarity_udf(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(
            left_digests.fill_null(b"").to_pylist(),
            right_digests.fill_null(b"").to_pylist(),
        )
        return pa.array(
            [digests.digest_similarity(*sorted(pair)) for pair in pairs], pa.float64()
        )

    return similarity_udf(F.unbase64(left), F.unbase64(right))


def fingerprint_documents(
    docs: DataFrame, frequencies: np.ndarray | None = None
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each ``(doc_id, text)`` row, keeping duplicates and ignoring other columns."""
    return docs.select(
        corpus.doc_id(), fingerprint("text", frequencies).alias("fingerprint")
    )


def compute_entropy_histogram(docs: DataFrame) -> np.ndarray:
    """Count the windows in the ``text`` column by entropy score. Each task emits one fixed-size partial histogram."""
    scores = np.arange(digests.MAX_ENTROPY_SCORE + 1)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(scores)
        for batch in tokens.slice_batches(batches):
            data, offsets = tokens.get_utf8_buffers(batch["text"])
            window_scores = digests.entropy_scores(data)
            row_indices = tokens.offsets_to_row_indices(offsets)
            counts += np.bincount(
                window_scores[
                    row_indices[: len(window_scores)]
                    == row_indices[digests.WINDOW_BYTES - 1 :]
                ],
                minlength=len(scores),
            )
        yield pa.record_batch({"score": scores, "windows": counts})

    histogram_df = (
        docs.select("text")
        .mapInArrow(count_windows, "score long, windows long")
        .groupBy("score")
        .sum("windows")
    )
    counts_by_score = dict(histogram_df.collect())
    return np.array([counts_by_score.get(score, 0) for score in scores])
