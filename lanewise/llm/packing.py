"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Pieces are hash-partitioned into streams, and each stream is packed by one task in a single pass. The number of open
sequences is capped, so memory usage does not depend on the length of the stream.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lanewise.llm import arrays
from lanewise.llm.rows import hash_bucket, share, repartition_and_sort, sanitize_text
from lanewise.llm.tokens import Encoder, default_tokenizer_path
from lanewise.operators.frames import prevent_broadcast
from lanewise.sources.workspace import materialize

CAPACITY = 2048
MAX_OPEN_SEQUENCES = 4096
PIECES_PER_STREAM = 50_000


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open`` open bins. When another is needed, the fullest closes permanently.

    Bit ``n`` of a bitmask is set if an open bin has exactly ``n`` free slots. An item's best fit is then the lowest set
    bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.n_bins = self.n_open = self._free_bits = 0
        self._bins_with_free = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must hold 1 to {self.capacity} tokens, not {length}"
            )
        if fit_mask := self._free_bits >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        if free_space > length:
            if self.n_open == self.max_open:
                self._take(_lowest_set_bit(self._free_bits))
            self._put(bin_id, free_space - length)
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with_free[free_space].append(bin_id)
        self._free_bits |= 1 << free_space
        self.n_open += 1


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` encoded
    as little-endian uint32. Null or empty text produces only ``end_id``. Rows with null or duplicate ids are included.
    Other columns are ignored, and empty input produces empty output. The tokenizer file is needed only on the
    submitting machine, and its size does not depend on the data.
    """
    encoder = share(
        documents.sparkSession, Encoder(tokenizer_path or default_tokenizer_path())
    )
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_split_into_pieces, encoder, capacity, end_id), schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    pieces_per_stream: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Reads ``doc_id``, ``piece`` and ``length``, overwrites the two output columns, and passes all others through. Each
    stream is processed in chunks of about ``2 * open_sequences`` pieces, each sorted longest first, so short pieces can
    fill the gaps left by long ones while those sequences are still open. Ties are broken by id, and duplicate rows are
    each packed. A length that is null or not between 1 and ``capacity`` raises an error.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    # Materialize to make the row ids stable. The packer needs only row ids and lengths, so token ids bypass it.
    materialized = materialize(
        rows.withColumn("number", monotonically_increasing_id()), "pieces"
    )
    n_pieces = max(materialized.count(), 1)
    n_streams = math.ceil(n_pieces / pieces_per_stream)
    chunks_per_stream = math.ceil(n_pieces / n_streams / (2 * open_sequences))
    chunk_id = hash_bucket(n_streams * chunks_per_stream, "doc_id", "piece", "length")
    with_stream = materialized.select(
        "number", "row.doc_id", "row.piece", "row.length"
    ).withColumn("stream", chunk_id % n_streams)
    sorted_pieces = repartition_and_sort(
        with_stream, "stream", chunk_id, desc("length"), "doc_id", "piece", "number"
    )
    pack_partition = partial(_assign_to_sequences, capacity, open_sequences, n_streams)
    assignments = sorted_pieces.mapInArrow(
        pack_partition, "number long, sequence_id long, offset long"
    )
    return materialized.join(prevent_broadcast(assignments), "number").select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents with :func:`token_pieces` and assign the pieces to sequences with :func:`pack_pieces`."""
    return pack_pieces(token_pieces(documents, tokenizer_path, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, and collect the ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 2**23):
        encoded = encoder.value.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        n_tokens = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-n_tokens // capacity)
        row_idx = arrays.parent_indices(n_pieces)
        piece_idx = arrays.ragged_ranges(0, n_pieces)
        lengths = np.minimum(n_tokens[row_idx] - piece_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(arrays.counts_to_offsets(lengths * ids.itemsize)),
            pa.py_buffer(ids),
        ]
        columns = {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers).cast(
                pa.binary()
            ),
        }
        yield pa.record_batch(columns)
        # Arrow's allocator would otherwise retain about 200 MB for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def _assign_to_sequences(
    capacity: int, max_open: int, n_streams: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = current_stream = None
    for batch in batches:
        assignments = []
        for stream, length in zip(
            batch["stream"].to_pylist(), batch["length"].fill_null(0).to_pylist()
        ):
            if stream != current_stream:
                packer = BestFitPacker(capacity, max_open)
                current_stream = stream
            bin_id, offset = packer.place(length)
            assignments.append((bin_id * n_streams + stream, offset))
        sequence_id, offset = np.array(assignments, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {"number": batch["number"], "sequence_id": sequence_id, "offset": offset}
        )
