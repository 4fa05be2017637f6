"""Encode documents as token ids, using a tokenizer file in the ``tokenizers`` library format."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lanewise.llm import arrays

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 1_500_000

_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_BATCH = 10_000

# Preprocessing used by word-level BPE tokenizers. It lowercases, drops whitespace and splits letters from
# punctuation, so a word's token ids are independent of its context and case.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Latin-1 letters, which Unicode normalization leaves unchanged, and the most common trailing punctuation marks.
_LETTERS, _MARKS = "".join(filter(str.isalpha, map(chr, range(256)))), ".,;:!?*#$%&)"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_MARKS}]*$"
_WHITESPACE = " \t\r\n"


def default_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"pass a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With a word-level or byte-level tokenizer, each distinct word is encoded once, and up to ``remembered_words`` words
    are cached across calls. Broadcast the encoder to keep the cache for the worker's lifetime. Other tokenizers encode
    whole texts. With ``special_as_text``, special token strings in the input are treated as ordinary text.
    """

    def __init__(
        self,
        path: str,
        remembered_words: int = WORD_CACHE_SIZE,
        special_as_text: bool = False,
    ):
        self._definition = Path(path).read_text("utf-8")
        self._memory = WordCache(remembered_words)
        config = json.loads(self._definition)
        self._by_word = _is_word_level(config)
        self._special_as_text = special_as_text
        self._cutter = _WordSplitter() if _is_byte_level(config) else None
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of token ids per text. ``texts`` must not contain nulls."""
        if self._cutter:
            return encode_deduplicated_words(self._cutter.cut(texts), self._recall)
        if not self._by_word:
            return self._encode_whole(texts)
        return _encode_by_word(
            texts.cast(pa.string()),
            lambda words: _encode_by_word(_normalize_words(words), self._recall),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            self._tokenizer = _load_tokenizer(self._definition)
            self._tokenizer.encode_special_tokens = self._special_as_text
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        return self._memory.recall(distinct_words, self._encode_whole)


class WordCache:
    """Token id cache for up to ``remembered_words`` words. On overflow, it keeps only the latest request's words."""

    def __init__(self, remembered_words: int = WORD_CACHE_SIZE):
        self._remembered_words = remembered_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS_TYPE)

    def recall(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of ``distinct_words``, calling ``encode`` only for cache misses."""
        if not len(distinct_words):
            return pa.array([], _IDS_TYPE)
        request_indices = pc.index_in(self._known_words, distinct_words)
        is_miss = pc.inverse_permutation(
            request_indices, max_index=len(distinct_words) - 1
        ).is_null()
        uncached_words = distinct_words.filter(is_miss)
        encoded_batches = [
            encode(uncached_words[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(uncached_words), _WORDS_PER_BATCH)
        ]
        words = pa.concat_arrays([self._known_words, uncached_words])
        ids = pa.concat_arrays([self._known_ids, *encoded_batches])
        request_indices = pa.concat_arrays(
            [request_indices, pc.indices_nonzero(is_miss).cast(request_indices.type)]
        )
        requested_ids = ids.take(
            pc.inverse_permutation(request_indices, max_index=len(distinct_words) - 1)
        )
        within_capacity = len(words) <= self._remembered_words
        self._known_words, self._known_ids = (
            (words, ids) if within_capacity else (distinct_words, requested_ids)
        )
        return requested_ids


class _WordSplitter:
    """Splits texts only where a byte-level tokenizer always splits, regardless of context.

    These boundaries fall between a visible character and whitespace, and between a letter and a punctuation mark.
    The preceding character is classified by its last two bytes; if they could belong to whitespace, no split is made.
    """

    _OTHER, _VISIBLE, _LETTER, _NEVER = range(4)

    def __init__(self):
        self._ending = np.full((256, 256), self._VISIBLE, np.uint8)
        # There is no whitespace above U+3000, and U+180E was whitespace in older versions of Unicode.
        whitespace_chars = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]
        for char_class, characters in (
            (self._OTHER, whitespace_chars),
            (self._LETTER, _LETTERS),
        ):
            for *leading_bytes, last_byte in map(str.encode, characters):
                self._ending[
                    leading_bytes[-1] if leading_bytes else slice(None), last_byte
                ] = char_class
        self._cuts_after = np.full(256, self._NEVER, np.uint8)
        self._cuts_after[list(_WHITESPACE.encode())] = self._VISIBLE
        self._cuts_after[list(_MARKS.encode())] = self._LETTER

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of words that concatenate back to the original text."""
        data, offsets = arrays.flatten_bytes(texts)
        required_classes = self._cuts_after[data]
        candidates = np.flatnonzero(required_classes[2:] != self._NEVER) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._ending[data[candidates - 2], data[candidates - 1]]
            >= required_classes[candidates]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).view(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), words
        )


def _load_tokenizer(config_json: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_word_level(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    added_tokens_are_tags = all(
        token.startswith("<") and token.split() == [token] for token in added_tokens
    )
    return (
        normalizers == _WORD_LEVEL_NORMALIZERS
        and pre_tokenizers == [_WORD_LEVEL_SPLIT]
        and added_tokens_are_tags
    )


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_cross_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_WHITESPACE + _MARKS)
        for token in config["added_tokens"]
    )
    return (
        is_standard_byte_level
        and not config["normalizer"]
        and not added_tokens_cross_boundaries
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    return encode_deduplicated_words(pc.ascii_split_whitespace(texts), encode_distinct)


def encode_deduplicated_words(
    words: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of texts given as lists of words, encoding each distinct word only once."""
    dictionary_array = words.flatten().dictionary_encode()
    ids = encode_distinct(dictionary_array.dictionary).take(dictionary_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` for the same ids with far fewer variants. Non-Latin-1 words are unchanged."""
    letters = pc.ascii_rtrim(words, _MARKS)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    normalized = pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " ")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )
