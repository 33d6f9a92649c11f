"""Suffix array construction and repeated substring detection for token streams."""

import numpy as np


def suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an integer sequence, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane): each pass sorts only the suffixes that are still tied, by the rank of
    the suffix that follows the prefix compared so far. In natural language, few ties remain after the first passes.
    """
    order = np.arange(len(token_ids))
    ranks = np.full(len(token_ids) + 1, -1)
    tied = order.copy()
    keys, prefix_length = token_ids, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = order[tied]
        keys = (
            ranks[starts] * (len(token_ids) + 1)
            + ranks.take(starts + prefix_length, mode="clip")
            + 1
        )
        prefix_length *= 2
    return order


def repeat_counts(
    token_ids: np.ndarray, doc_indices: np.ndarray, min_length: int
) -> np.ndarray:
    """For each token, return the highest document frequency of any covering substring of ``min_length`` or more.

    ``doc_indices`` identifies the document each token belongs to. Suffixes that share their first ``min_length`` tokens
    are adjacent in the suffix array. Longer repeats are unions of such prefixes, so they need no extra handling.
    """
    if len(token_ids) < min_length:
        return np.ones(len(token_ids), np.int64)
    order = suffix_array(token_ids)
    order = order[order <= len(token_ids) - min_length]
    matching = np.arange(1, len(order))
    for offset in range(min_length):
        matching = matching[
            token_ids[order[matching] + offset]
            == token_ids[order[matching - 1] + offset]
        ]
    is_group_start = np.ones(len(order), bool)
    is_group_start[matching] = False
    group_ids = np.cumsum(is_group_start) - 1
    num_docs = doc_indices.max() + 1
    group_doc_keys = np.sort(group_ids * num_docs + doc_indices[order])
    doc_freqs = np.bincount(
        group_doc_keys[np.diff(group_doc_keys, prepend=-1) > 0] // num_docs
    )

    doc_freqs_by_start = np.empty(len(order), np.int64)
    doc_freqs_by_start[order] = doc_freqs[group_ids]
    max_doc_freqs = np.ones(len(token_ids), np.int64)
    for offset in range(min_length):
        window = max_doc_freqs[offset : offset + len(order)]
        np.maximum(window, doc_freqs_by_start, out=window)
    return max_doc_freqs
