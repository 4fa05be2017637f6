"""Per-shard suffix array construction with the difference-cover algorithm (DC3) of Kärkkäinen and Sanders."""

import numpy as np

from lanewise.llm.arrays import run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of non-negative integers, in lexicographic order.

    Positions 1 and 2 modulo 3 form a difference cover: any two positions both reach sampled positions after the same
    shift of at most two. Once the sample is ranked, any two suffixes can be compared using two symbols and a rank.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1

    sample, is_mod1 = _sort_sample_suffixes(text, n)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    non_sample = sample[is_mod1] - 1
    non_sample = non_sample[_stable_argsort(text[non_sample])]
    if sample[0] == n:
        sample, is_mod1 = sample[1:], is_mod1[1:]

    pair_keys = _pack_sort_keys(text[:n], rank[1 : n + 1])
    triple_keys = _pack_sort_keys(text[:n], text[1 : n + 1], rank[2 : n + 2])
    merge_indices = np.arange(len(non_sample))
    merge_indices += np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[non_sample])
    merge_indices += np.searchsorted(
        triple_keys[sample[~is_mod1]], triple_keys[non_sample]
    )

    merged = np.empty(n, np.int64)
    is_sampled = np.ones(n, bool)
    merged[merge_indices], is_sampled[merge_indices] = non_sample, False
    merged[np.flatnonzero(is_sampled)] = sample
    return merged


def find_equal_prefix_runs(
    text: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the start index of each run of sorted ``suffixes`` that share their first ``prefix_length`` bytes."""
    step = 8 if prefix_length >= 8 else 1
    word_view = np.ndarray(len(text) - step + 1, f"<u{step}", text, strides=1)
    match_indices = np.arange(1, len(suffixes))
    # Adjacent sorted suffixes are most likely to share their leading bytes, so compare from the end of the prefix.
    for offset in [*range(prefix_length - step, 0, -step), 0]:
        words = word_view[offset:]
        match_indices = match_indices[
            words[suffixes[match_indices]] == words[suffixes[match_indices - 1]]
        ]
    return np.delete(np.arange(len(suffixes)), match_indices)


def _sort_sample_suffixes(text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted sample suffixes and a mask of those that start at 1 modulo 3.

    If ``n`` is itself 1 modulo 3, the empty suffix is included to separate the two halves of the reduced text.
    """
    mod1_positions = np.arange(1, n + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, n, 3)])
    triples = _pack_sort_keys(text[sample], text[sample + 1], text[sample + 2])
    order = _stable_argsort(triples)
    group_starts = run_starts(triples[order])
    if len(group_starts) < len(sample):
        reduced_text = np.empty(len(sample), np.int64)
        reduced_text[order] = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(sample))
        )
        order = build_suffix_array(reduced_text)
    return sample[order], order < len(mod1_positions)


def _pack_sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer sort key per row, preserving lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base > 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Packing the index into each key's low bits is several times faster when both fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)
