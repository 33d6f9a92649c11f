"""Patience diff of two sequences of line hashes."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(later: Sequence[int], earlier: Sequence[int]) -> list[range]:
    """Return the index ranges of ``later`` that match contiguous blocks of ``earlier``, including moved blocks."""
    alignment = align(later, earlier)
    for i, j in _find_unique_matches(
        later, earlier, range(len(later)), range(len(earlier))
    ):
        if i not in alignment:
            _extend_match(later, earlier, alignment, i, j, 1)
            _extend_match(later, earlier, alignment, i - 1, j - 1, -1)
    indexed = enumerate(sorted(alignment))
    runs = groupby(
        indexed, lambda entry: (entry[1] - entry[0], alignment[entry[1]] - entry[0])
    )
    return [
        range(run[0][1], run[-1][1] + 1)
        for run in (list(entries) for _, entries in runs)
    ]


def align(later: Sequence[int], earlier: Sequence[int]) -> dict[int, int]:
    """Map indices of ``later`` to indices of ``earlier`` with the same value, preserving the order of both.

    The common prefix and suffix are matched first. Among values that occur exactly once on each side, the longest
    common subsequence provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    alignment: dict[int, int] = {}
    gaps = [(range(len(later)), range(len(earlier)))]
    while gaps:
        later_range, earlier_range = gaps.pop()
        while (
            later_range
            and earlier_range
            and later[later_range[0]] == earlier[earlier_range[0]]
        ):
            alignment[later_range[0]], later_range, earlier_range = (
                earlier_range[0],
                later_range[1:],
                earlier_range[1:],
            )
        while (
            later_range
            and earlier_range
            and later[later_range[-1]] == earlier[earlier_range[-1]]
        ):
            alignment[later_range[-1]], later_range, earlier_range = (
                earlier_range[-1],
                later_range[:-1],
                earlier_range[:-1],
            )
        if (
            later_range
            and earlier_range
            and (
                anchors := _longest_increasing_subsequence(
                    _find_unique_matches(later, earlier, later_range, earlier_range)
                )
            )
        ):
            alignment.update(anchors)
            boundaries = [
                (later_range.start - 1, earlier_range.start - 1),
                *anchors,
                (later_range.stop, earlier_range.stop),
            ]
            gaps += [
                (range(i1 + 1, i2), range(j1 + 1, j2))
                for (i1, j1), (i2, j2) in pairwise(boundaries)
            ]
    return alignment


def _find_unique_matches(
    later: Sequence[int],
    earlier: Sequence[int],
    later_range: range,
    earlier_range: range,
) -> list[Match]:
    later_positions = _unique_value_positions(later, later_range)
    earlier_positions = _unique_value_positions(earlier, earlier_range)
    return [
        (i, earlier_positions[value])
        for value, i in later_positions.items()
        if value in earlier_positions
    ]


def _unique_value_positions(values: Sequence[int], indices: range) -> dict[int, int]:
    counts = Counter(values[indices.start : indices.stop])
    return {values[i]: i for i in indices if counts[values[i]] == 1}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches whose second index is increasing, using patience sorting.

    Each match goes on the first pile with a larger top and stores a back-pointer to the top of the previous pile.
    """
    pile_tops: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda node: node[0][1])
        pile_tops[pile : pile + 1] = [(match, pile_tops[pile - 1] if pile else None)]
    subsequence, node = [], pile_tops[-1] if pile_tops else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]


def _extend_match(
    later: Sequence[int],
    earlier: Sequence[int],
    alignment: dict,
    i: int,
    j: int,
    step: int,
) -> None:
    while 0 <= i < len(later) and 0 <= j < len(earlier):
        if i in alignment or later[i] != earlier[j]:
            break
        alignment[i] = j
        i, j = i + step, j + step
