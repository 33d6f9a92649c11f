"""Similarity digests based on statistically improbable features (Roussev, "Data Fingerprinting", 2010).

Each window of ``WINDOW_BYTES`` bytes gets an entropy score, which determines its precedence: the rarer the score is in
text, the higher the precedence. Each run of ``WINDOW_BYTES`` windows votes for its leftmost highest-precedence window,
and windows with at least ``MIN_VOTES`` votes become features. Both steps use only nearby bytes, so a passage yields the
same features regardless of its position. The digest is a chain of small Bloom filters, filled with features in order.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wattline.llm import tokens

WINDOW_BYTES = 32
MIN_VOTES = 8
MAX_ENTROPY_SCORE = 1000
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# The peak of the roughly bell-shaped score distribution of prose, and the score below which a window counts as padding.
_USUAL_SCORE, _PADDING_SCORE = 700, 100
_INVALID_WINDOW_SCORE = MAX_ENTROPY_SCORE + 1
_BLOCK_BYTES = 1 << 16
_POSITION_BITS = 17
_CHANCE_OVERLAP_STDDEVS = 4.5
_FIXED_POINT_SCALE = 1 << 12


def default_entropy_frequencies() -> np.ndarray:
    """Return fallback entropy score frequencies for when none have been measured. Only their relative order matters."""
    return MAX_ENTROPY_SCORE - np.abs(np.arange(MAX_ENTROPY_SCORE + 1) - _USUAL_SCORE)


def precedence_ranks(frequencies: np.ndarray) -> np.ndarray:
    """Rank the entropy scores, with 0 for the rarest. Padding is also rare but uninformative, so it ranks last."""
    order = np.lexsort((frequencies, np.arange(MAX_ENTROPY_SCORE + 1) < _PADDING_SCORE))
    return np.argsort(order).astype(np.int32)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy of each window of ``data``, scaled to integers from 0 to ``MAX_ENTROPY_SCORE``.

    Sliding the window changes the sum of ``count * log2(count)`` by an amount that depends only on the counts of the
    incoming and outgoing bytes. The running sum uses fixed-point integers to avoid accumulating rounding error.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    counts = np.arange(WINDOW_BYTES + 1)
    terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE
    ).astype(np.int32)
    deltas = np.diff(terms).take(matches_before)
    deltas[WINDOW_BYTES:] -= np.diff(terms).take(matches_after[:-WINDOW_BYTES])
    return (
        MAX_ENTROPY_SCORE
        - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
        * MAX_ENTROPY_SCORE
        // terms[-1]
    )


def digest_texts(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """Build each text's Bloom filter chain. Empty texts have no filters; texts shorter than a window are zero-padded."""
    data, offsets = _pad_texts(texts)
    feature_starts = select_features(data, offsets, ranks)
    if not len(feature_starts):
        return [b""] * len(texts)
    row_indices = np.searchsorted(offsets, feature_starts, "right") - 1
    hashes = tokens.hash_rows(
        sliding_window_view(data, WINDOW_BYTES)[feature_starts].view("<u8")
    )
    unique_indices = np.sort(
        np.unique(
            hashes + tokens.mix_hashes(row_indices.view(np.uint64)), return_index=True
        )[1]
    )
    row_indices = row_indices[unique_indices]
    hashes = hashes[unique_indices]

    feature_counts = np.bincount(row_indices, minlength=len(texts))
    chain_offsets = tokens.lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        chain_offsets[row_indices]
        + (
            np.arange(len(row_indices))
            - tokens.lengths_to_offsets(feature_counts)[row_indices]
        )
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        bits[filter_indices, hashes & FILTER_BITS - 1] = True
        hashes //= FILTER_BITS
    return [
        chain.tobytes()
        for chain in np.split(np.packbits(bits, axis=1), chain_offsets[1:-1])
    ]


def select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start positions of windows with at least ``MIN_VOTES`` votes, excluding any that span two texts."""
    is_valid_window = np.ones(len(data), bool)
    is_valid_window[
        (offsets[offsets > 0, None] - np.arange(1, WINDOW_BYTES)).ravel()
    ] = False
    feature_starts = [np.empty(0, np.int64)]
    for block_start in range(0, len(data), _BLOCK_BYTES):
        read_start = max(block_start - WINDOW_BYTES, 0)
        origin = block_start - WINDOW_BYTES
        window_ranks = ranks.take(
            entropy_scores(
                data[read_start : block_start + _BLOCK_BYTES + 2 * WINDOW_BYTES - 1]
            )
        )
        keys = np.full(
            read_start - origin + len(window_ranks) + WINDOW_BYTES,
            _INVALID_WINDOW_SCORE,
            np.int32,
        )
        np.copyto(
            keys[read_start - origin : -WINDOW_BYTES],
            window_ranks,
            where=is_valid_window[read_start : read_start + len(window_ranks)],
        )
        positions = _select_popular_positions(
            keys << _POSITION_BITS | np.arange(len(keys), dtype=np.int32)
        ) + np.int64(origin)
        feature_starts.append(
            positions[
                (positions >= block_start) & (positions < block_start + _BLOCK_BYTES)
            ]
        )
    return np.concatenate(feature_starts)


def digest_similarity(left: bytes, right: bytes) -> float:
    """Estimate the fraction of features that two digests share. Equal digests score 1.

    The overlap of two filters is normalised between the overlap expected by chance and the bit count of the sparser
    filter, and counts only if statistically significant. Edits shift features along the chain, so each filter's matches
    are summed over all filters of the other digest.
    """
    if left == right or not left or not right:
        return float(left == right)
    left_filters, right_filters = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in (left, right)
    )
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (left_filters, right_filters)
    )
    left_features = _estimate_feature_count(left_bits)
    right_features = _estimate_feature_count(right_bits)
    left_matched = 0.0
    right_matched = np.zeros(len(right_filters))
    for filter_words, set_bits, num_features in zip(
        left_filters, left_bits, left_features
    ):
        expected_overlap = set_bits / FILTER_BITS * right_bits
        excess_overlap = (
            np.bitwise_count(right_filters & filter_words).sum(axis=1)
            - expected_overlap
        )
        noise_threshold = _CHANCE_OVERLAP_STDDEVS * np.sqrt(
            expected_overlap
            * (1 - set_bits / FILTER_BITS)
            * (1 - right_bits / FILTER_BITS)
        )
        if (
            is_significant := excess_overlap
            > np.maximum(noise_threshold, BITS_PER_FEATURE - 1)
        ).any():
            overlap_ratio = (
                is_significant
                * excess_overlap
                / (np.minimum(set_bits, right_bits) - expected_overlap)
            )
            shared_features = overlap_ratio * np.minimum(num_features, right_features)
            left_matched += min(shared_features.sum(), num_features)
            right_matched += shared_features
    total_shared = min(left_matched, np.minimum(right_matched, right_features).sum())
    return min(
        1.0, float(2 * total_shared / (left_features.sum() + right_features.sum()))
    )


def _estimate_feature_count(set_bits: np.ndarray) -> np.ndarray:
    return -FILTER_BITS / BITS_PER_FEATURE * np.log1p(-set_bits / FILTER_BITS)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tokens.get_utf8_buffers(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(WINDOW_BYTES - lengths, 0), 0)
    return np.insert(
        data, np.repeat(offsets[1:], padding), 0
    ), tokens.lengths_to_offsets(lengths + padding)


def _select_popular_positions(keys: np.ndarray) -> np.ndarray:
    """Return the positions whose packed (rank, position) key is the minimum of at least ``MIN_VOTES`` runs."""
    for level in range(WINDOW_BYTES.bit_length() - 1):
        keys = np.minimum(keys[: -(1 << level)], keys[1 << level :])
    boundaries = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    selected_keys = keys[boundaries[:-1][np.diff(boundaries) >= MIN_VOTES]]
    return (
        selected_keys[selected_keys >> _POSITION_BITS != _INVALID_WINDOW_SCORE]
        & (1 << _POSITION_BITS) - 1
    )
