"""Estimate password strength as the minimum-cost segmentation into patterns that an attacker tries first.

Costs are in bits (the base-2 logarithm of the number of guesses), so a segmentation costs the sum of its segments.
The model follows Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016).
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from math import comb, log2
from typing import NamedTuple

# Common passwords, placeholders and dictionary words, ordered from most to least likely.
COMMON_WORDS = tuple("""
    password 123456 qwerty admin secret test changeme example letmein welcome default pass root user guest login
    your my the here none null true false empty todo sample dummy placeholder redacted hidden string value token key api
    abc123 iloveyou monkey dragon master hello love sunshine princess football baseball shadow superman batman trustno1
    required incorrect invalid expired missing protected optional unknown correct wrong strong weak stored changed reset
    new old temp demo change me enter insert replace with not set foo bar baz super secure access private public
    spring summer autumn winter monday friday january december home office company server database oracle system
    cat dog horse tiger flower apple orange banana cookie coffee cheese pepper silver golden purple blue green red black
    """.split())

# US keyboard rows, unshifted and shifted. Leading spaces align the columns.
KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)

# Maps uppercase letters and leetspeak substitutions to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@31!05$7", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

FIRST_YEAR, LAST_YEAR = 1930, 2049
BITS_PER_SEGMENT = 1.0
MAX_REPEAT_UNIT_LENGTH = 32

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_DATE_PATTERNS = [
    re.compile(rf"(?=({pattern}))", re.ASCII)
    for pattern in (
        r"(?P<year>\d{4})(?P<mark>[-/._]?)(?P<one>\d\d)(?P=mark)(?P<other>\d\d)",
        r"(?P<one>\d\d?)(?P<mark>[-/._]?)(?P<other>\d\d?)(?P=mark)(?P<year>\d{4})",
        r"(?P<one>\d\d?)(?P<mark>[-/._]?)(?P<other>\d\d?)(?P=mark)(?P<year>\d\d)",
    )
]


class Segment(NamedTuple):
    """A password span (end exclusive) and its pattern: ``word``, ``date``, ``repeat``, ``walk`` or ``brute_force``."""

    start: int
    end: int
    pattern: str
    bits: float


class GuessModel:
    """Estimates guessing cost for an attacker who tries the dictionary ``words`` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self.ranks: Mapping[str, tuple[int, str]] = {
            word.translate(LEET_TRANSLATION): (rank, word)
            for rank, word in reversed(list(enumerate(words, 1)))
        }
        self.longest_word = max(map(len, self.ranks), default=0)

    def bits(self, password: str) -> float:
        """Return the cost in bits of the minimum-cost segmentation, or 0 for an empty password."""
        return sum(
            segment.bits + BITS_PER_SEGMENT for segment in self.segments(password)
        )

    def segments(self, password: str) -> list[Segment]:
        """Find the minimum-cost segmentation by dynamic programming over prefixes, in time linear in the match count.

        Brute force has a constant cost per character, so the best brute-force span ending at a position either starts
        there or extends the best span of the previous position. Positions where no match is chosen store only two
        numbers, which keeps a multi-megabyte input within task memory.
        """
        matches_by_end: dict[int, list[Segment]] = defaultdict(list)
        for match in self.matches(password):
            matches_by_end[match.end].append(match)
        bits_per_char = brute_force_bits(password)
        min_costs = array("d", [0])
        backpointers = array("q", [0])
        best_matches = {}
        brute_force_start = 0

        def make_brute_force_segment(start: int, end: int) -> Segment:
            return Segment(start, end, "brute_force", bits_per_char * (end - start))

        for end in range(1, len(password) + 1):
            if min_costs[end - 1] < min_costs[brute_force_start] + bits_per_char * (
                end - 1 - brute_force_start
            ):
                brute_force_start = end - 1
            candidates = [
                *matches_by_end.pop(end, ()),
                make_brute_force_segment(brute_force_start, end),
            ]
            best_segment = min(
                candidates, key=lambda segment: min_costs[segment.start] + segment.bits
            )
            min_costs.append(
                min_costs[best_segment.start] + best_segment.bits + BITS_PER_SEGMENT
            )
            backpointers.append(best_segment.start)
            if best_segment is not candidates[-1]:
                best_matches[end] = best_segment
        segmentation, end = [], len(password)
        while end:
            segmentation.append(
                best_matches.get(end)
                or make_brute_force_segment(backpointers[end], end)
            )
            end = backpointers[end]
        return segmentation[::-1]

    def matches(self, password: str) -> Iterator[Segment]:
        """Iterate over all pattern matches in the password. Matches may overlap."""
        return chain(
            self._words(password),
            _find_dates(password),
            self._repeats(password),
            _find_walks(password),
        )

    def _words(self, password: str) -> Iterator[Segment]:
        normalised = password.translate(LEET_TRANSLATION)
        for start in range(len(normalised)):
            for end in range(
                start + 2, min(start + self.longest_word, len(normalised)) + 1
            ):
                for direction, reversal_bits in ((1, 0), (-1, 1)):
                    if entry := self.ranks.get(normalised[start:end][::direction]):
                        bits = (
                            log2(entry[0])
                            + reversal_bits
                            + _variation_bits(
                                password[start:end][::direction], entry[1]
                            )
                        )
                        yield Segment(start, end, "word", bits)

    def _repeats(self, password: str) -> Iterator[Segment]:
        for period in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1):
            repeat_mask = bytes(map(str.__eq__, password, password[period:]))
            for run in re.finditer(b"\x01{%d,}" % period, repeat_mask):
                start = run.start()
                repeat_count = len(run[0]) // period + 1
                unit_bits = (
                    self.bits(password[start : start + period]) - BITS_PER_SEGMENT
                )
                yield Segment(
                    start,
                    start + repeat_count * period,
                    "repeat",
                    unit_bits + log2(repeat_count),
                )


def brute_force_bits(password: str) -> float:
    """Return the bits per character of the smallest standard character set that covers the password."""
    if re.fullmatch(r"[0-9]+", password):
        return log2(10)
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", password):
        return log2(16)
    char_classes = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))
    return log2(
        sum(size for pattern, size in char_classes if re.search(pattern, password)) or 1
    )


def _variation_bits(variant: str, word: str) -> float:
    """Return one bit per leetspeak substitution, plus the cost of guessing the capitalisation."""
    num_substitutions = sum(
        character.lower() != letter.lower() for character, letter in zip(variant, word)
    )
    num_uppercase = sum(map(str.isupper, variant))
    has_common_casing = variant.isupper() or variant.istitle()
    return num_substitutions + (
        1 if has_common_casing else log2(comb(len(variant), num_uppercase))
    )


def _find_dates(password: str) -> Iterator[Segment]:
    year_bits = log2(LAST_YEAR - FIRST_YEAR + 1)
    for year in re.finditer(r"(?=([0-9]{4}))", password):
        if FIRST_YEAR <= int(year[1]) <= LAST_YEAR:
            yield Segment(*year.span(1), "date", year_bits)
    for date in chain.from_iterable(
        pattern.finditer(password) for pattern in _DATE_PATTERNS
    ):
        month, day = sorted((int(date["one"]), int(date["other"])))
        if (
            1 <= month <= 12
            and day <= 31
            and (len(date["year"]) == 2 or FIRST_YEAR <= int(date["year"]) <= LAST_YEAR)
        ):
            yield Segment(
                *date.span(1), "date", year_bits + log2(365) + 2 * len(date["mark"])
            )


def _find_walks(password: str) -> Iterator[Segment]:
    """Find keyboard walks and alphabetic sequences of three or more characters. Turns and shift changes cost extra."""
    for step_fn, num_directions in (
        (_key_step, len(_ADJACENT_KEY_OFFSETS)),
        (_alphabet_step, 2),
    ):
        start = 0
        for is_walk, run in groupby(
            (step_fn(*keys) for keys in pairwise(password)), bool
        ):
            steps = list(run)
            if is_walk and len(steps) > 1:
                keys = password[start : start + len(steps) + 1]
                turns = sum(prev != curr for prev, curr in pairwise(steps))
                shift_changes = sum(
                    _is_shifted(prev) != _is_shifted(curr)
                    for prev, curr in pairwise(f"a{keys}")
                )
                bits = (
                    log2(len(_KEY_POSITIONS) / 2)
                    + (turns + 1) * log2(num_directions * len(steps))
                    + shift_changes
                )
                yield Segment(start, start + len(keys), "walk", bits)
            start += len(steps)


def _key_step(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[one], _KEY_POSITIONS[other]
    step = (next_row - row, next_column - column)
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(one: str, other: str) -> int | None:
    step = ord(other) - ord(one)
    return step if abs(step) == 1 else None


def _is_shifted(key: str) -> bool:
    return any(key in row for row in SHIFTED_KEYBOARD_ROWS)
