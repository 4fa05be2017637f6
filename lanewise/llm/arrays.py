"""Task-local Arrow and NumPy utilities: size-bounded batching, ragged arrays and 64-bit hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is at most ``limit``."""
    prefix_sums = np.cumsum(weights) - weights
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(prefix_sums // limit).tolist(), len(weights)]
        )
    )


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to roughly ``max_bytes`` in the given string or binary column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_weight(byte_lengths(batch[column]), max_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` to a weight of roughly ``limit`` per batch, never splitting a group."""

    def split_batches(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combined = pa.concat_batches(buffered)
        bounds = np.append(run_starts(combined[key].to_numpy()), len(combined))
        weights = np.diff(counts_to_offsets(weight_fn(combined))[bounds])
        return (
            combined[bounds[groups.start] : bounds[groups.stop]]
            for groups in slices_by_weight(weights, limit)
        )

    pending = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield from split_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield from split_batches(pending)


def append_terminator(texts: pa.Array, terminator: str) -> pa.Array:
    """Append ``terminator`` to each text so that words do not merge when the texts are concatenated."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(terminator, texts.type)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_numbers(
    binaries: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and return it with the element offsets of the values."""
    data, offsets = flatten_bytes(binaries)
    return data.view(dtype), offsets // dtype.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the numbers between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets. Nulls are treated as empty."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * ragged_ranges(1, n_extra_blocks)
    blocks = (
        block_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(mix64(blocks) + offsets.astype(np.uint64)))
    return mix64(hashes)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` well-mixed symbols by repeated width doubling."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(int(_GOLDEN_RATIO_64), current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN_RATIO_64 + symbols[current_width:]
            current_width += 1
    return hashes
