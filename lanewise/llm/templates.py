"""Convert texts to templates: case-folded words with typed placeholders for numbers, names and units."""

import unicodedata
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm import arrays

# English numerals, units of measure, unit symbols that only count as units after a number, and common sentence
# openers that should not be treated as names.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNITS = """second minute hour day week month year millimeter centimeter meter metre kilometer kilometre yard mile gram
    kilogram ton ounce pound milliliter liter litre cup gallon acre hectare degree watt volt joule cent dollar
    euro""".split()
IRREGULAR_UNITS = "inch inches foot feet percent yen celsius fahrenheit".split()
UNIT_SYMBOLS = "ms s min h hr mm cm m km ft yd mi mg g kg oz lb lbs ml l mph kph kw usd eur".split()
SENTENCE_OPENERS = """the an this that these those there each every all some it he she they we you his her their what
    which who when where why how if and but or so then after before in on at for of to with by from is are was were do
    does did find calculate compute given suppose""".split()


class TokenKind(IntEnum):
    WORD, NUMBER, NAME, UNIT = range(4)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: each token's source ``row``, :class:`TokenKind` and text hash."""

    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def window_keys(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, treating placeholders of the same kind as equal."""
        return arrays.window_hashes(
            np.where(
                self.kind == TokenKind.WORD,
                self.value,
                _PLACEHOLDER_HASHES.take(self.kind),
            ),
            width,
        )

    def within_texts(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Filter ``starts`` to the windows that do not cross a text boundary."""
        return starts[self.row[starts] == self.row[starts + width - 1]]


def readings(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal and template tokenizations of ``texts``. Punctuation and whitespace are only delimiters.

    A name is a capitalized word other than a common sentence opener. Adjacent names, or adjacent numbers, merge into
    one placeholder. Name detection relies on capitalization, so the literal tokens are needed to match duplicates
    that differ in case.
    """
    code_points, offsets = arrays.flatten_code_points(
        arrays.append_terminator(pc.replace_substring(texts, "ß", "ss"), "\n")
    )
    # The lookup tables cover the Basic Multilingual Plane (BMP). The rare non-BMP characters are handled individually.
    bmp_points = code_points.astype(np.uint16)
    non_bmp_indices = np.flatnonzero(code_points > 0xFFFF)
    bmp_points[non_bmp_indices] = 0xFFFF
    unique_non_bmp, inverse_indices = np.unique(
        code_points[non_bmp_indices], return_inverse=True
    )
    char_classes = _CHAR_CLASS_TABLE.take(bmp_points)
    char_classes[non_bmp_indices] = np.array(
        [_classify_character(chr(point)) for point in unique_non_bmp], np.uint8
    )[inverse_indices]
    starts, ends = _find_token_bounds(code_points, char_classes)
    rows = arrays.parent_indices(np.diff(np.searchsorted(starts, offsets)))
    hashes = arrays.span_hashes(
        _CASEFOLD_TABLE.take(bmp_points).view(np.uint8), 2 * starts, 2 * ends
    )
    in_token = char_classes[non_bmp_indices] != _GAP
    casefolded = np.array(list(map(_casefold_code_point, unique_non_bmp)), np.int64)[
        inverse_indices
    ]
    token_indices = np.searchsorted(starts, non_bmp_indices[in_token], "right") - 1
    np.add.at(
        hashes,
        token_indices,
        arrays.mix64(
            (
                casefolded[in_token] << 32
                | non_bmp_indices[in_token] - starts[token_indices]
            ).view(np.uint64)
        ),
    )

    lexicon_indices = _LEXICON_SLOTS.take((hashes >> _LEXICON_SHIFT).view(np.int64))
    in_lexicon = _LEXICON_VALUES.take(lexicon_indices) == hashes
    kinds = np.zeros(len(starts), np.uint8)
    kinds[(char_classes[starts] == _UPPER) & (char_classes[starts + 1] == _LOWER)] = (
        TokenKind.NAME
    )
    kinds[char_classes[starts] == _DIGIT] = TokenKind.NUMBER
    kinds[in_lexicon] = _LEXICON_KINDS[lexicon_indices[in_lexicon]]
    symbol_indices = np.flatnonzero(kinds == _UNIT_AFTER_NUMBER)
    follows_number = (
        (symbol_indices > 0)
        & (kinds[symbol_indices - 1] == TokenKind.NUMBER)
        & (rows[symbol_indices - 1] == rows[symbol_indices])
    )
    kinds[symbol_indices] = np.where(follows_number, TokenKind.UNIT, TokenKind.WORD)

    merge_candidates = 1 + np.flatnonzero(
        (kinds[1:] == kinds[:-1]) & (kinds[1:] != TokenKind.WORD)
    )
    merge_indices = merge_candidates[
        (starts[merge_candidates] == ends[merge_candidates - 1] + 1)
        & np.isin(code_points[ends[merge_candidates - 1]], list(b" -"))
    ]
    group_starts = np.delete(np.arange(len(starts)), merge_indices)
    group_hashes = (
        np.add.reduceat(hashes, group_starts) if len(group_starts) else hashes
    )
    return Tokens(rows, np.zeros_like(kinds), hashes), Tokens(
        rows[group_starts], kinds[group_starts], group_hashes
    )


def _find_token_bounds(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of letter runs, digit runs (with inner periods and commas) and single ideographs."""
    run_classes = np.minimum(char_classes, _LOWER)
    between_digits = 1 + np.flatnonzero(
        (char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT)
    )
    run_classes[between_digits[np.isin(code_points[between_digits], list(b".,"))]] = (
        _DIGIT
    )
    boundaries = np.flatnonzero(
        (np.diff(run_classes, prepend=np.uint8(_GAP)) != 0)
        | (run_classes == _IDEOGRAPH)
    )
    start_indices = np.flatnonzero(run_classes[boundaries] != _GAP)
    return boundaries[start_indices], boundaries[start_indices + 1]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"Nd": _DIGIT, "Lu": _UPPER, "Lt": _UPPER}.get(
        category, _LOWER if category[0] in "LM" else _GAP
    )


def _casefold_code_point(point: int) -> int:
    return ord(chr(point).casefold()[0])


def _build_lexicon(
    word_kinds: dict[str, int],
) -> tuple[np.uint64, np.ndarray, np.ndarray, np.ndarray]:
    """Build a perfect hash table keyed on the high bits of each word's hash. Return (shift, slots, hashes, kinds)."""
    offsets = 2 * arrays.counts_to_offsets([len(word) for word in word_kinds])
    hashes = arrays.span_hashes(
        np.frombuffer("".join(word_kinds).encode("utf-16-le"), np.uint8),
        offsets[:-1],
        offsets[1:],
    )
    shift = next(
        bits
        for bits in np.arange(56, 0, -1).astype(np.uint64)
        if len(set(hashes >> bits)) == len(hashes)
    )
    slots = np.zeros(2 ** (64 - int(shift)), np.min_scalar_type(len(hashes)))
    slots[hashes >> shift] = np.arange(len(hashes))
    return shift, slots, hashes, np.array(list(word_kinds.values()), np.uint8)


_GAP, _DIGIT, _IDEOGRAPH, _LOWER, _UPPER = range(5)
_UNIT_AFTER_NUMBER = len(TokenKind)
_PLACEHOLDER_HASHES = arrays.mix64(np.arange(len(TokenKind), dtype=np.uint64))
_CHAR_CLASS_TABLE = np.array(
    [_classify_character(chr(point)) for point in range(2**16)], np.uint8
)
_CASEFOLD_TABLE = np.array(list(map(_casefold_code_point, range(2**16))), "<u2")
_LEXICON_SHIFT, _LEXICON_SLOTS, _LEXICON_VALUES, _LEXICON_KINDS = _build_lexicon(
    dict.fromkeys(SENTENCE_OPENERS, TokenKind.WORD)
    | dict.fromkeys(NUMBER_WORDS, TokenKind.NUMBER)
    | dict.fromkeys(
        [*UNITS, *(f"{unit}s" for unit in UNITS), *IRREGULAR_UNITS], TokenKind.UNIT
    )
    | dict.fromkeys(UNIT_SYMBOLS, _UNIT_AFTER_NUMBER)
)
