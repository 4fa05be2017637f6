"""WARC 1.1 record serialization and framing for Zstandard-compressed WARC files.

A file starts with a skippable frame containing the compression dictionary. Each record is stored in its own frame,
which allows random access by offset. Other skippable frames may follow any record and are ignored.
"""

import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Skippable frame magic numbers: the first of the 16 valid values, and the one reserved for the WARC dictionary.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**14

# A line feed wrapped in a skippable frame so that readers ignore it.
LINE_FEED_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE, 1) + b"\n"


class Record(NamedTuple):
    """WARC header fields and a content block. Serialization computes ``Content-Length`` and omits null fields."""

    fields: Mapping[str, object]
    block: bytes

    def serialize(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        return (
            _LINE_END.join(["WARC/1.1", *lines]).encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )

    @classmethod
    def parse(cls, serialized: bytes) -> "Record":
        header, _, body = serialized.partition(_BLANK_LINE)
        version, *lines = header.decode().split(_LINE_END)
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", -1))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=level, dict_data=compression_dict, write_checksum=True
    )


def read_records(archive: memoryview) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, compressed_length, record)`` for each record. Raises if the file is truncated or corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic >> 4 == _SKIPPABLE >> 4:
            offset += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if offset > len(archive):
                raise ValueError("the file ends inside a skippable frame")
            if magic == _DICTIONARY:
                content = bytes(archive[offset - size : offset])
                dictionary = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            serialized, length = _read_frame(decompressor, archive[offset:])
            yield offset, length, Record.parse(serialized)
            offset += length


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, int]:
    """Decompress the first frame in ``data`` and return its content and compressed length."""
    stream, parts = decompressor.decompressobj(), []
    for offset in range(0, len(data), _READ_CHUNK_BYTES):
        chunk = data[offset : offset + _READ_CHUNK_BYTES]
        parts.append(stream.decompress(chunk))
        if stream.eof:
            return b"".join(parts), offset + len(chunk) - len(stream.unused_data)
    raise ValueError("the file ends inside a record")
