"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The high bits of a shingle's hash select a bucket. A 16-bit register encodes each bucket's minimum hash like a
floating-point number: the leading-zero count plus one, then the ten bits after the first set bit. Zero means empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm import arrays

BUCKET_BITS, MANTISSA_BITS = 7, 10
N_REGISTERS = 2**BUCKET_BITS

# Each bucket's minimum hash is truncated to double precision.
_VALUE_BITS = 53
# For each bucket, the fixed pseudorandom order in which other buckets are probed to fill it when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    arrays.mix64(np.arange(N_REGISTERS**2, dtype=np.uint64)).reshape(N_REGISTERS, -1)
)


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles from ASCII-lowercased texts.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        data, byte_offsets = arrays.flatten_bytes(
            arrays.append_terminator(pc.ascii_lower(texts), " ")
        )
        starts, ends = arrays.true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        word_offsets = np.searchsorted(starts, byte_offsets)
        n_words = np.diff(word_offsets)
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        words = np.insert(
            arrays.span_hashes(data, starts, ends),
            np.repeat(word_offsets[1:], padding),
            0,
        )

        counts = np.maximum(n_words + padding - width + 1, 0)
        positions = arrays.ragged_ranges(
            arrays.counts_to_offsets(n_words + padding)[:-1], counts
        )
        hashes = arrays.mix64(arrays.window_hashes(words, width)[positions])
        offsets = arrays.counts_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_indices = arrays.run_starts(hashes, arrays.parent_indices(counts))
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set, made of two 64-bit hash sums."""
        terms = np.zeros((2, len(self.hashes) + 1), np.uint64)
        terms[:, 1:] = self.hashes, arrays.mix64(self.hashes)
        return np.diff(np.cumsum(terms, axis=1)[:, self.offsets]).T

    def registers(self) -> np.ndarray:
        """Return each set's sketch as a row of :data:`N_REGISTERS` registers."""
        row = arrays.parent_indices(self.sizes)
        bucket = (self.hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        min_indices = arrays.run_starts(row, bucket)
        value = (
            self.hashes[min_indices]
            << np.uint64(BUCKET_BITS)
            >> np.uint64(64 - _VALUE_BITS)
        )
        fraction, n_bits = np.frexp(np.maximum(value, 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
        registers = np.zeros((len(self.sizes), N_REGISTERS), np.uint16)
        registers[row[min_indices], bucket[min_indices]] = (
            _VALUE_BITS - n_bits + 1
        ) << MANTISSA_BITS | mantissa
        return registers

    def overlap(self, left_row: int, right_row: int) -> tuple[int, int]:
        """Return the intersection and union sizes of two sets."""
        left, right = (
            self.hashes[self.offsets[row] : self.offsets[row + 1]]
            for row in (left_row, right_row)
        )
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return intersection_size, len(left) + len(right) - intersection_size


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    return max(
        (
            rows
            for rows in range(1, 17)
            if (1 - threshold**rows) ** (N_REGISTERS // rows) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH key per band of registers for each non-empty sketch.

    Short texts leave some buckets empty. Densification fills each from a non-empty bucket, using the same probe order
    for all sketches, so two registers still match with probability equal to the Jaccard similarity.
    """
    densified = registers | np.arange(N_REGISTERS, dtype=np.uint64) << np.uint64(16)
    row, bucket = np.nonzero(registers == 0)
    for probe_buckets in _DENSIFICATION_ORDER.T:
        source_bucket = probe_buckets[bucket]
        can_fill = registers[row, source_bucket] != 0
        densified[row[can_fill], bucket[can_fill]] = densified[
            row[can_fill], source_bucket[can_fill]
        ]
        row, bucket = row[~can_fill], bucket[~can_fill]

    n_bands = N_REGISTERS // band_size
    keys = np.arange(n_bands, dtype=np.uint64)
    for band_row in np.split(densified[:, : n_bands * band_size], band_size, axis=1):
        keys = arrays.mix64(keys) ^ band_row
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count per pair of non-empty sketches."""
    n_matching = np.count_nonzero((left == right) & (left != 0), axis=1)
    n_occupied = np.count_nonzero(left | right, axis=1)
    return (
        n_matching - expected_collisions(left_sizes, right_sizes)
    ) / n_occupied, n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. Each leading-zero count covers a range ``[low, 2 * low)``,
    quantized into bins of width ``low / 2 ** MANTISSA_BITS``. Two registers collide if both hashes fall in one bin.
    """
    rates, rate_indices = np.unique(
        (left_sizes + right_sizes) / N_REGISTERS, return_inverse=True
    )
    low = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    tail_prob = np.exp(-rates[:, None] * low)
    mean_bin_width = (tail_prob - tail_prob**2) @ low / 2**MANTISSA_BITS
    return (
        left_sizes
        / (left_sizes + right_sizes)
        * right_sizes
        * mean_bin_width[rate_indices]
    )
