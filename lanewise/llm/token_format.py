"""Binary format of a token file. Integers are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four bytes. One control byte holds the lengths of four integers, and control bytes are stored
separately from the data. The decoder therefore uses a lookup table instead of branching on each length.

Each file is self-contained and holds consecutive documents. All integers are little-endian.

    header       magic, global token offset (8 bytes), and the rank, document and token counts (8 bytes each)
    doc ids      8 bytes each, followed by a null bitmap (a set bit means null)
    lengths      encoded: the token count of each document
    ranking      encoded: the token id of each rank, most frequent first
    tokens       encoded: the rank of each token
    footer       the CRC-32 of all preceding bytes, and a line feed
"""

import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ID_DTYPE = np.dtype("<u4")
LAST_BYTE = b"\n"

_MAGIC = b"TOKRANK1"
_HEADER, _END = "<8s4Q", "<Ic"

# Lookup tables indexed by control byte: the lengths of its four integers, and which of their 16 bytes are stored.
_VALUE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _VALUE_LENGTHS.sum(axis=1)


class CorruptTokenFileError(ValueError):
    """Raised when a file is truncated, modified or not a token file."""


def encode_numbers(numbers: np.ndarray) -> bytes:
    """Encode uint32 values as control bytes followed by data bytes, zero-padding the input to a multiple of four."""
    quads = np.pad(
        numbers.astype(ID_DTYPE, copy=False), (0, -len(numbers) % 4)
    ).reshape(-1, 4)
    length_codes = sum((quads >= 256**n_bytes).view(np.uint8) for n_bytes in (1, 2, 3))
    control_bytes = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return (
        control_bytes.tobytes()
        + np.compress(
            _STORED_BYTE_MASKS.take(control_bytes, axis=0).ravel(), quads.view(np.uint8)
        ).tobytes()
    )


def decode_numbers(content: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``count`` integers from the start of ``content`` and return them with the remaining bytes."""
    control_bytes, remaining = np.split(content, [-(-count // 4)])
    data_bytes, remaining = np.split(remaining, [_DATA_BYTES.take(control_bytes).sum()])
    decoded_bytes = np.zeros(16 * len(control_bytes), np.uint8)
    decoded_bytes[np.flatnonzero(_STORED_BYTE_MASKS.take(control_bytes, axis=0))] = (
        data_bytes
    )
    return decoded_bytes.view(ID_DTYPE)[:count], remaining


@dataclass(frozen=True)
class TokenFile:
    """The ``doc_ids``, ``lengths`` and token ``ids`` of consecutive documents, beginning at token offset ``start``."""

    start: int
    doc_ids: pa.Int64Array
    lengths: np.ndarray
    ids: np.ndarray

    def serialize(self, ranking: np.ndarray) -> bytes:
        """Serialize the file to bytes. ``ranking`` must list every token id that occurs, most frequent first."""
        rank_by_id = np.zeros(ranking.max(initial=0) + 1, ID_DTYPE)
        rank_by_id[ranking] = np.arange(len(ranking))
        sections = [
            struct.pack(
                _HEADER,
                _MAGIC,
                self.start,
                len(ranking),
                len(self.doc_ids),
                len(self.ids),
            ),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            np.packbits(
                self.doc_ids.is_null().to_numpy(zero_copy_only=False)
            ).tobytes(),
            *map(encode_numbers, (self.lengths, ranking, rank_by_id.take(self.ids))),
        ]
        body = b"".join(sections)
        return body + _build_footer(body)

    @classmethod
    def parse(cls, content: bytes | pa.Buffer) -> "TokenFile":
        """Deserialize ``content``, raising :class:`CorruptTokenFileError` if the magic bytes or footer do not match."""
        body, footer = np.split(
            np.frombuffer(content, np.uint8), [-struct.calcsize(_END)]
        )
        if body[: len(_MAGIC)].tobytes() != _MAGIC or footer.tobytes() != _build_footer(
            body
        ):
            raise CorruptTokenFileError("not a whole token file")
        _, start, n_ranks, n_documents, n_tokens = struct.unpack_from(_HEADER, body)
        section_sizes = [
            struct.calcsize(_HEADER),
            8 * n_documents,
            -(-n_documents // 8),
        ]
        _, doc_ids, null_bitmap, remaining = np.split(body, np.cumsum(section_sizes))
        lengths, remaining = decode_numbers(remaining, n_documents)
        ranking, remaining = decode_numbers(remaining, n_ranks)
        ranks, _ = decode_numbers(remaining, n_tokens)
        is_null = np.unpackbits(null_bitmap, count=n_documents).view(bool)
        return cls(
            start,
            pa.array(doc_ids.copy().view("<i8"), mask=is_null),
            lengths,
            ranking.take(ranks),
        )


def _build_footer(body: bytes | np.ndarray) -> bytes:
    return struct.pack(_END, zlib.crc32(body), LAST_BYTE)
