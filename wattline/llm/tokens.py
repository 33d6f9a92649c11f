"""Vectorised tokenisation and n-gram hashing for batches of texts.

A batch is one flat array plus ``offsets``: the values of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Each code is an index into the batch's vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class NgramHashes(NamedTuple):
    """N-gram hashes, with the index in the batch of each n-gram's first token."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``SLICE_BYTES`` each, so memory use is independent of Spark's batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch at the ranges that ``iter_slice_bounds`` yields for its ``text`` column."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in iter_slice_bounds(batch["text"])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts. Nulls are treated as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: np.ndarray,
    offsets: np.ndarray,
    token_mask: np.ndarray,
    break_mask: np.ndarray | None = None,
) -> TokenBatch:
    """Extract each run of bytes set in ``token_mask`` as a token. A byte set in ``break_mask`` starts a new token."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:] = ~token_mask
    is_start[offsets] = True
    is_start = token_mask & (
        is_start[:-1] if break_mask is None else is_start[:-1] | break_mask
    )
    token_bytes = data[token_mask]
    token_offsets = np.append(np.flatnonzero(is_start[token_mask]), len(token_bytes))
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(token_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def words(texts: pa.Array) -> TokenBatch:
    """Split texts on ASCII whitespace."""
    data, offsets = get_utf8_buffers(texts)
    return cut(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each 64-bit value, so every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Combine the 64-bit values along the last axis into one hash per row."""
    hashes = np.zeros(matrix.shape[:-1], np.uint64)
    for column in np.moveaxis(matrix, -1, 0):
        hashes = mix_hashes(hashes + column + _HASH_MULTIPLIER)
    return hashes


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent hash of each ``hashes[start:end]``, using polynomial prefix sums modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base)) for base in (_HASH_MULTIPLIER, inverse)
    )
    prefix_sums = np.insert(np.cumsum(hashes * powers), 0, 0)
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def windows(hashes: np.ndarray, offsets: np.ndarray, ngram_size: int) -> NgramHashes:
    """Hash every n-gram of ``ngram_size`` tokens. A shorter text yields one n-gram, or none if it has no tokens."""
    lengths = np.diff(offsets)
    padded = np.zeros(len(hashes) + (len(lengths) + 1) * ngram_size, np.uint64)
    padded[np.arange(len(hashes)) + offsets_to_row_indices(offsets) * ngram_size] = (
        hashes
    )
    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for step in range(ngram_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    ngram_offsets = lengths_to_offsets(
        np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    )
    row_indices = offsets_to_row_indices(ngram_offsets)
    starts = np.arange(len(row_indices)) + (offsets - ngram_offsets)[row_indices]
    return NgramHashes(
        mix_hashes(rolling_hashes[starts + row_indices * ngram_size]),
        starts,
        ngram_offsets,
    )


def to_long_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.Array:
    """Convert 64-bit hashes to Spark's ``array<long>``, split at ``offsets`` if given, otherwise by matrix row."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.ravel().view(np.int64)
    )
