"""Tag full texts by decoding overlapping windows in batches and merging their spans per text."""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm import arrays
from lanewise.llm.pii.network import OUTSIDE_TAG, PADDING, Tagger, to_symbols
from lanewise.llm.pii.patterns import Span

WINDOW, OVERLAP = 384, 48
MIN_CONFIDENCE = 0.9

_WINDOWS_PER_BATCH = 1024


class _CandidateSpan(NamedTuple):
    """A span predicted by one window.

    ``votes`` counts its characters within the window's core, and ``belief`` sums their probabilities of being PII.
    """

    start: int
    end: int
    tag: int
    votes: int
    belief: float


def tag_texts(
    tagger: Tagger,
    texts: pa.Array,
    min_confidence: float = MIN_CONFIDENCE,
    window_size: int = WINDOW,
    overlap: int = OVERLAP,
) -> dict[int, list[Span]]:
    """Return each text's disjoint spans, keyed by row index. Texts without spans are omitted.

    Every character lies in the core of exactly one window, which has half the overlap as context on either side.
    A window's span is a candidate if it overlaps the core. Overlapping or adjacent candidates are merged, and the kind
    is chosen by a vote of their core characters, with ties going to the kind that starts first. A merged span is kept
    if its characters' mean CRF probability of being PII is at least ``min_confidence``.
    """
    code_points, offsets = arrays.flatten_code_points(texts)
    if not len(code_points):
        return {}
    lengths = np.diff(offsets)
    core_size = window_size - overlap
    margin = overlap // 2
    n_windows = -(-lengths // core_size)
    # Concatenate all texts into one symbol array, with enough padding that no window covers two texts.
    padded_offsets = arrays.counts_to_offsets(n_windows * core_size + overlap)
    segment_lengths = np.column_stack(
        [
            np.full_like(lengths, margin),
            lengths,
            np.diff(padded_offsets) - margin - lengths,
        ]
    )
    symbols = np.full(padded_offsets[-1], PADDING, np.uint8)
    symbols[
        np.repeat(np.tile([False, True, False], len(lengths)), segment_lengths.ravel())
    ] = to_symbols(code_points)

    rows = arrays.parent_indices(n_windows)
    core_starts = arrays.ragged_ranges(0, n_windows) * core_size
    windows = np.lib.stride_tricks.sliding_window_view(symbols, window_size)
    tagged_windows = []
    for batch in np.array_split(
        np.arange(len(rows)), -(-len(rows) // _WINDOWS_PER_BATCH)
    ):
        tags = tagger.network.decode(
            windows[padded_offsets[rows[batch]] + core_starts[batch]].T
        )
        tagged_windows += [
            (batch[column], tags[:, column])
            for column in np.flatnonzero(tags.any(axis=0))
        ]

    # Compute marginal probabilities only for the few windows that contain a span.
    candidates_by_row = {}
    for batch_start in range(0, len(tagged_windows), _WINDOWS_PER_BATCH):
        batch, paths = map(
            np.array,
            zip(*tagged_windows[batch_start : batch_start + _WINDOWS_PER_BATCH]),
        )
        pii_probs = (
            1
            - tagger.network.chances(
                windows[padded_offsets[rows[batch]] + core_starts[batch]].T
            )[:, OUTSIDE_TAG].T
        )
        for row, core_start, tags, probs in zip(
            rows[batch].tolist(), core_starts[batch].tolist(), paths, pii_probs
        ):
            core = range(core_start, min(core_start + core_size, lengths[row]))
            candidates_by_row.setdefault(row, []).extend(
                _extract_candidate_spans(
                    tags, probs, core_start - margin, core, int(lengths[row])
                )
            )
    return {
        row: spans
        for row, candidates in candidates_by_row.items()
        if (spans := _merge_candidate_spans(candidates, tagger.kinds, min_confidence))
    }


def _extract_candidate_spans(
    tags: np.ndarray, probs: np.ndarray, offset: int, core: range, text_length: int
) -> Iterator[_CandidateSpan]:
    run_starts = arrays.run_starts(tags)
    for (start, end), tag in zip(
        pairwise((offset + np.append(run_starts, len(tags))).tolist()),
        tags[run_starts].tolist(),
    ):
        clipped_start = max(start, core.start) - offset
        clipped_end = min(end, core.stop) - offset
        if tag != OUTSIDE_TAG and clipped_start < clipped_end:
            yield _CandidateSpan(
                max(start, 0),
                min(end, text_length),
                tag,
                clipped_end - clipped_start,
                probs[clipped_start:clipped_end].sum(),
            )


def _merge_candidate_spans(
    candidates: list[_CandidateSpan], kinds: tuple[str, ...], min_confidence: float
) -> list[Span]:
    groups, ends = [], []
    for candidate in sorted(candidates):
        if not ends or candidate.start > ends[-1]:
            groups.append([])
            ends.append(candidate.end)
        groups[-1].append(candidate)
        ends[-1] = max(ends[-1], candidate.end)
    spans = []
    for group, end in zip(groups, ends):
        votes_by_tag = sum(
            (Counter({candidate.tag: candidate.votes}) for candidate in group),
            Counter(),
        )
        if (
            sum(candidate.belief for candidate in group)
            >= min_confidence * votes_by_tag.total()
        ):
            spans.append(
                Span(kinds[votes_by_tag.most_common(1)[0][0] - 1], group[0].start, end)
            )
    return spans
