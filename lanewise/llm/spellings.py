"""Tokenizer wrappers that map token ids back to the bytes they represent."""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lanewise.llm import arrays
from lanewise.llm.tokens import Encoder, WordCache, encode_deduplicated_words

SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"

# Bytes that a byte-level vocabulary maps to themselves. All others map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SENTENCEPIECE_SPACE = "▁"
# A worker holds two tokenizers, so each caches fewer words than a standalone encoder.
_WORD_CACHE_SIZE = 750_000


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated token ``ids`` of a batch of texts, their per-text ``offsets``, and each token's end byte offset."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class Speller(ABC):
    """A tokenizer whose tokens should decode to the input text with a prefix space.

    The tokenizer file is only needed at construction time.
    """

    def __init__(self, token_bytes: list[bytes]):
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @staticmethod
    def load(path: str) -> "Speller":
        """Load a byte-level ``tokenizers`` file if ``path`` ends in ``.json``, otherwise a SentencePiece model."""
        return (
            _ByteLevelBackend(path)
            if str(path).endswith(".json")
            else _SentencePieceBackend(path)
        )

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids, treating special token strings as ordinary text."""

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_offsets = arrays.flatten_bytes(self._spellings.take(ids.values))
        return arrays.to_binary_array(data, token_offsets[ids.offsets.to_numpy()])

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose token ids decode to the original text with a prefix space."""
        return pc.equal(
            self.spell(ids), _add_prefix_space(texts).cast(pa.binary())
        ).to_numpy(zero_copy_only=False)

    def locate(self, ids: pa.ListArray, mask: np.ndarray) -> TokenizedTexts:
        """Return the token ids and byte offsets of the texts selected by ``mask``. Other texts get no tokens."""
        counts = np.diff(ids.offsets.to_numpy())
        selected_ids = ids.values.to_numpy()[np.repeat(mask, counts)]
        ends = np.cumsum(arrays.byte_lengths(self._spellings).take(selected_ids))
        return TokenizedTexts(
            selected_ids, arrays.counts_to_offsets(counts * mask), ends
        )


class _ByteLevelBackend(Speller):
    def __init__(self, path: str):
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(Path(path).read_bytes())["model"][
                "vocab"
            ].items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        super().__init__(
            [token.translate(byte_decoder).encode("latin-1") for token in tokens]
        )
        self._encoder = Encoder(path, _WORD_CACHE_SIZE, special_as_text=True)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(_add_prefix_space(texts))


class _SentencePieceBackend(Speller):
    """SentencePiece adds the prefix space itself. If words tokenize independently, each distinct one is encoded once."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        super().__init__(
            [
                self._spelling(token_id)
                for token_id in range(self._model.get_piece_size())
            ]
        )
        self._memory = (
            WordCache(_WORD_CACHE_SIZE) if self._words_are_independent() else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memory is None:
            return self._encode_whole(texts)
        return encode_deduplicated_words(
            _split_on_spaces(texts),
            partial(self._memory.recall, encode=self._encode_whole),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            self._model.encode(texts.to_numpy(False).tolist(), num_threads=1),
            pa.list_(pa.uint32()),
        )

    def _words_are_independent(self) -> bool:
        """Return whether the model merges pairs by rank (BPE), preserves spaces, and has no piece that spans words."""
        is_bpe = all(
            self._model.get_score(token_id).is_integer()
            for token_id in range(len(self._spellings))
        )
        preserves_spaces = self._model.normalize(" a  b ") == "  a  b ".replace(
            " ", _SENTENCEPIECE_SPACE
        )
        spans_words = any(
            b" " in piece.lstrip(b" ") for piece in self._spellings.to_pylist()
        )
        return is_bpe and preserves_spaces and not spans_words

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()


def _split_on_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text on the first space of every run of spaces, dropping that space. Splits never create empty parts."""
    data, offsets = arrays.flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    follows_space = np.isin(
        data[spaces - 1], [ord(" "), _SENTENCEPIECE_SPACE.encode()[-1]]
    )
    splits = spaces[~(follows_space | is_boundary[spaces] | is_boundary[spaces + 1])]
    n_prior_splits = np.searchsorted(splits, offsets)
    word_offsets = np.insert(
        splits - np.arange(len(splits)), n_prior_splits, offsets - n_prior_splits
    )
    words = arrays.to_binary_array(np.delete(data, splits), word_offsets).view(
        pa.string()
    )
    return pa.ListArray.from_arrays(
        (n_prior_splits + np.arange(len(offsets))).astype(np.int32), words
    )


def _add_prefix_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
    )
