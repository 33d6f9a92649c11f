"""Convert texts to templates: lower-case words, with typed placeholders for numbers, units and names."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattline.llm import tokens

NUMBER, UNIT, NAME = 1, 2, 3
KIND_MASK = 3

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money, speed, energy and proportion. Plurals ending in "s" also match.
UNITS = """
mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft yard mile
mg kg milligram gram kilogram ton tonne ounce oz pound lb
ml milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year
cent dollar euro yen rupee peso usd eur gbp
mph kph watt kilowatt kwh mwh joule calorie volt
percent degree celsius fahrenheit kelvin
""".split()

# English words that often start a sentence, so their capitalisation does not indicate a name.
SENTENCE_OPENERS = """
a after all an and are as at before but by calculate can did do does each every find for from given how if in is it
of on since so suppose that the then there these this to what when where which while who why with
""".split()

# Pronouns vary with the name they refer to, so all are normalised to the first entry.
PRONOUNS = "they them their he him his she her".split()

_IS_WORD_BYTE_LOOKUP = np.array(
    [chr(byte).isalnum() or byte >= 0x80 for byte in range(256)]
)


class CanonicalTokens(NamedTuple):
    """Token hashes for a batch of texts.

    ``literal`` hashes the lower-case token, and ``template`` does the same after placeholder substitution. ``slots``
    holds the hash of each replaced value, with its token type in the ``KIND_MASK`` bits, or 0 for a plain word.
    """

    literal: np.ndarray
    template: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


def canonicalise(texts: pa.Array) -> CanonicalTokens:
    """Tokenise the texts and classify each token. Any otherwise unclassified capitalised word counts as a name."""
    vocabulary, codes, offsets = _tokenise(texts)
    original = vocabulary.cast(pa.large_string())
    lower = pc.utf8_lower(original)

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(word_list: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(lower, pa.array(word_list, pa.large_string())))

    first_char = pc.utf8_slice_codeunits(original, 0, 1)
    is_pronoun = is_in(PRONOUNS)
    conditions = [
        to_mask(pc.utf8_is_decimal(first_char)) | is_in(NUMBER_WORDS),
        is_in(UNITS + [f"{unit}s" for unit in UNITS]),
        to_mask(pc.utf8_is_upper(first_char)) & ~is_in(SENTENCE_OPENERS) & ~is_pronoun,
    ]
    kinds = np.select(conditions, [NUMBER, UNIT, NAME]).astype(np.uint64)
    literal = tokens.hash_strings(lower)
    normalised = np.where(
        is_pronoun, tokens.hash_strings(pa.array(PRONOUNS[:1])), literal
    )
    template = np.where(kinds > 0, tokens.mix_hashes(kinds), normalised)
    slots = np.where(kinds > 0, literal & ~np.uint64(KIND_MASK) | kinds, kinds)
    return CanonicalTokens(literal[codes], template[codes], slots[codes], offsets)


def _tokenise(texts: pa.Array) -> tokens.TokenBatch:
    """Split texts into words, numbers (keeping inner points and commas) and single ideographs. Drops punctuation."""
    data, offsets = tokens.get_utf8_buffers(texts)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    continues_text = np.ones(len(data) + 1, bool)
    continues_text[offsets] = False
    inner_idx = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    is_digit[inner_idx] |= (
        np.isin(data[inner_idx], list(b".,"))
        & continues_text[inner_idx]
        & continues_text[inner_idx + 1]
    )
    token_mask = _IS_WORD_BYTE_LOOKUP[data] | is_digit

    # Exclude the UTF-8 sequences for Latin-1 symbols, general punctuation through arrows and symbols, and CJK
    # punctuation.
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    symbol_idx = lead_idx[(data[lead_idx] != 0xE3) | (data[lead_idx + 1] == 0x80)]
    token_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, symbol_idx[data[symbol_idx] != 0xC2] + 2]
        )
    ] = False

    break_mask = (data >= 0xE3) & (data <= 0xE9)
    break_mask[1:] |= is_digit[1:] != is_digit[:-1]
    return tokens.cut(data, offsets, token_mask, break_mask)
