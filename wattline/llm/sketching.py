"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.llm import tokens

EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_COLUMNS_PER_BATCH = 2048


def min_bands_required(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the fewest LSH bands that miss a pair with the given similarity with probability at most ``miss_rate``."""
    band_match_prob = similarity**rows_per_band
    return (
        1
        if band_match_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes and offsets, after ASCII lowercasing."""
    words = tokens.words(pc.ascii_lower(texts))
    shingles, _, offsets = tokens.windows(
        tokens.hash_strings(words.vocabulary)[words.codes], words.offsets, width
    )
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], tokens.lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a signature of ``num_bins`` bins for each set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.

    Each pass hashes every shingle to a bin, and each bin keeps its minimum value, with earlier passes taking
    precedence. A set is complete once all its bins are filled, which usually takes one or two passes. After
    ``num_bins`` passes, each further pass targets a single bin, which guarantees that every bin is filled.
    """
    signatures = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    set_indices = tokens.offsets_to_row_indices(offsets)
    has_empty_bins = np.diff(offsets) > 0
    for pass_index, seed in enumerate(
        tokens.mix_hashes(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(set_indices):
            break
        hashes = tokens.mix_hashes(shingles ^ seed)
        bin_indices = (
            ((hashes >> _VALUE_BITS) * num_bins >> 64 - _VALUE_BITS).view(np.int64)
            if pass_index < num_bins
            else pass_index - num_bins
        )
        values = hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
            pass_index << _VALUE_BITS
        )
        np.minimum.at(signatures.ravel(), set_indices * num_bins + bin_indices, values)
        has_empty_bins[has_empty_bins] = (signatures[has_empty_bins] == EMPTY_BIN).any(
            axis=1
        )
        is_active = has_empty_bins[set_indices]
        shingles = shingles[is_active]
        set_indices = set_indices[is_active]
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of ``rows_per_band`` bins to an LSH key, salted with the band index to keep bands distinct."""
    keys = tokens.hash_rows(signatures.reshape(len(signatures), -1, rows_per_band))
    return tokens.mix_hashes(keys + np.arange(keys.shape[1], dtype=np.uint64))


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_percent`` percent.
    """
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    adjacency = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.full(len(sizes), -1)
    for start in range(len(sizes)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shingles that occur in at least two sets are counted.
    """
    num_sets = len(offsets) - 1
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[codes] > 1
    set_indices = tokens.offsets_to_row_indices(offsets)[is_shared]
    batch_ids, columns = np.divmod(
        tokens.lengths_to_offsets(doc_freqs > 1)[codes[is_shared]], _COLUMNS_PER_BATCH
    )
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((num_sets, _COLUMNS_PER_BATCH), np.float32)
        in_batch = batch_ids == batch_id
        incidence[set_indices[in_batch], columns[in_batch]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
