"""Exact substring deduplication with a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Only suffixes with equal windows need to be adjacent in a
suffix array, so the array is partitioned into shards that are sorted independently:

1. Each window has an *anchor* (minimizer), the minimum hash of its short substrings. Equal windows have equal anchors,
   so a window whose anchor occurs once in the corpus is unique and needs no sorting.
2. All other windows are sharded by the first occurrence of their anchor. Adjacent windows usually share that location
   and are shuffled as one text fragment, which keeps the shuffle size close to the size of the repeated text.
3. Each shard is sorted with the difference-cover algorithm. Adjacent suffixes are compared byte by byte, and in each
   run of equal windows all but the earliest are duplicates.
4. A shard larger than ``shard_bytes``, e.g. for a passage found in millions of documents, is split into sub-shards. The
   first occurrences within each sub-shard are then deduplicated across sub-shards by their 128-bit digests.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from lanewise.llm import arrays
from lanewise.llm.rows import (
    hash_bucket,
    deduplicate_by_id,
    repartition_and_sort,
    text_or_empty,
)
from lanewise.llm.suffix_array import find_equal_prefix_runs, build_suffix_array
from lanewise.operators.frames import prevent_broadcast, union_all
from lanewise.sources.workspace import Materializer, intermediates, materialize

MIN_LENGTH = 100
SHARD_BYTES = 2**16

_ANCHOR_BYTES = 32
# Long documents are divided into blocks of 2 ** _BLOCK_BITS bytes, each with its own home shard.
_BLOCK_BITS = 12
# Text is hashed and sorted in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 2**16
_BYTE_HASHES = arrays.mix64(np.arange(256, dtype=np.uint64))


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings may overlap, never cross documents, and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``,
    exclusive ``end``) and the ``kept`` bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the lexicographically greatest text.
    Rows with a null id cannot be ordered, so they are returned intact and do not affect other rows. A task's memory
    usage is a small multiple of its longest text. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    texts = texts.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    with intermediates(documents.sparkSession, "suffix-shards") as keep:
        repeats = _find_repeated_ranges(
            texts.filter(col("doc_id").isNotNull()), min_length, shard_bytes, keep
        )
        spans = materialize(_merge_overlapping_ranges(repeats), "repeated-spans")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    with_spans = texts.join(prevent_broadcast(spans), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return with_spans.mapInArrow(_remove_spans, schema)


def _find_repeated_ranges(
    texts: DataFrame, min_length: int, shard_bytes: int, keep: Materializer
) -> DataFrame:
    """Return possibly overlapping byte ranges (``doc_id, start, end``) that cover exactly the repeated windows."""
    fragments = _assign_fragment_shards(
        keep(_find_candidate_fragments(texts, min_length, keep)), shard_bytes, keep
    )
    by_doc = fragments.groupBy("doc_id").agg(
        collect_list(struct("shard", "split", "start", "end")).alias("wanted")
    )
    schema = "doc_id long, shard long, split boolean, start long, text binary"
    shards = repartition_and_sort(
        texts.join(prevent_broadcast(by_doc), "doc_id").mapInArrow(
            _extract_fragments, schema
        ),
        "shard",
    )
    schema = "doc_id long, start long, end long, contender binary"
    shard_ranges = keep(
        shards.mapInArrow(partial(_find_shard_repeats, min_length), schema)
    )

    is_local_repeat = col("contender").isNull()
    position = struct("doc_id", "start")
    candidates = shard_ranges.filter(~is_local_repeat)
    digest_stats = candidates.groupBy("contender").agg(
        F.min(position).alias("earliest"), count("*").alias("n_parts")
    )
    cross_shard_matches = candidates.join(
        prevent_broadcast(keep(digest_stats.filter(col("n_parts") > 1))), "contender"
    )
    cross_shard_repeats = cross_shard_matches.filter(position != col("earliest"))
    return union_all(
        [shard_ranges.filter(is_local_repeat), cross_shard_repeats]
    ).select("doc_id", "start", "end")


def _find_candidate_fragments(
    texts: DataFrame, min_length: int, keep: Materializer
) -> DataFrame:
    """Return ``doc_id, start, end, home`` for each fragment of consecutive windows that may be duplicates.

    All anchors in a fragment first occur in the same document block, identified by ``home``.
    """
    schema = "anchor long, doc_id long, start int, n_windows int, occurrences int"
    runs = texts.mapInArrow(partial(_find_anchor_runs, min_length), schema)
    block = shiftright("start", _BLOCK_BITS)
    block_key = shiftleft("doc_id", 31 - _BLOCK_BITS).bitwiseOR(block)
    anchors = runs.groupBy("anchor").agg(
        F.min(block_key).alias("home"), F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = keep(anchors.filter(col("occurrences") > 1).drop("occurrences"))

    running_window = (
        Window.partitionBy("doc_id", "block", "home")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = runs.join(prevent_broadcast(repeated_anchors), "anchor").withColumn(
        "block", block
    )
    candidates = candidates.withColumn(
        "skipped",
        col("start") + col("n_windows") - F.sum("n_windows").over(running_window),
    )
    end = F.max(col("start").cast("long") + col("n_windows")) + (min_length - 1)
    grouped_runs = candidates.groupBy("doc_id", "block", "home", "skipped")
    return grouped_runs.agg(
        F.min("start").cast("long").alias("start"), end.alias("end")
    ).drop("block", "skipped")


def _assign_fragment_shards(
    fragments: DataFrame, shard_bytes: int, keep: Materializer
) -> DataFrame:
    """Add each fragment's ``shard`` and a ``split`` flag, set when an oversized home shard is salted into several."""
    part_counts = fragments.groupBy("home").agg(
        ceil(F.sum(col("end") - col("start")) / shard_bytes).alias("n_parts")
    )
    with_part_counts = fragments.join(
        keep(part_counts.filter(col("n_parts") > 1)), "home", "left"
    )
    shard = xxhash64("home", hash_bucket("n_parts", "doc_id", "start"))
    return with_part_counts.withColumns(
        {"shard": shard, "split": col("n_parts").isNotNull()}
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted list of spans per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("span", count_if("opens").over(doc_window))
    spans = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _find_anchor_runs(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor, with the anchor's occurrence count in each run."""
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        is_window_start = _window_start_mask(offsets, min_length)
        for slice_start in range(0, len(data) - min_length + 1, _SLICE_BYTES):
            hashes, anchor_pos = _choose_anchors(
                data[slice_start : slice_start + _SLICE_BYTES + min_length - 1],
                min_length,
            )
            is_valid = is_window_start[slice_start : slice_start + len(anchor_pos)]
            change_points = arrays.run_starts(anchor_pos, is_valid)
            run_indices = arrays.run_starts(
                hashes[anchor_pos[change_points]], is_valid[change_points]
            )
            starts = change_points[run_indices]
            row_indices = np.searchsorted(offsets, slice_start + starts, "right") - 1
            runs = {
                "anchor": hashes[anchor_pos[starts]].view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (slice_start + starts - offsets[row_indices]).astype(np.int32),
                "n_windows": np.diff(starts, append=len(anchor_pos)).astype(np.int32),
                "occurrences": np.diff(run_indices, append=len(change_points)).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(runs).filter(is_valid[starts])


def _choose_anchors(data: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all short substrings and the position of the leftmost minimum hash in each window."""
    width = min(_ANCHOR_BYTES, (min_length + 2) // 3)
    hashes = arrays.window_hashes(_BYTE_HASHES.take(data), width)
    position_mask = np.uint64(2**32 - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_length - width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return hashes, (minima & position_mask).view(np.int64)


def _window_start_mask(offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a window fits without crossing a text boundary."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - min_length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def _extract_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 2**21):
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        fragments = batch["wanted"].flatten()
        shard, split, start, end = fragments.flatten()
        texts = batch["text"].to_pylist()
        bounds = zip(
            row_indices.tolist(), start.to_numpy().tolist(), end.to_numpy().tolist()
        )
        slices = pa.array(
            [texts[index][lo:hi] for index, lo, hi in bounds], batch["text"].type
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "shard": shard,
            "split": split,
            "start": start,
            "text": slices,
        }
        yield pa.record_batch(columns)


def _find_shard_repeats(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges in each shard.

    For split shards, also yield each window's first occurrence with a ``contender`` digest, so that it can be
    deduplicated across sub-shards.
    """
    for batch in arrays.rebatch_by_group(
        batches, "shard", lambda rows: arrays.byte_lengths(rows["text"]), _SLICE_BYTES
    ):
        fragments = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text, offsets = arrays.flatten_bytes(fragments["text"])
        is_window_start = _window_start_mask(offsets, min_length)
        suffixes = build_suffix_array(text)
        windows = suffixes[is_window_start[suffixes]]
        is_earliest = np.zeros(len(text), bool)
        is_earliest[
            np.minimum.reduceat(
                windows, find_equal_prefix_runs(text, windows, min_length)
            )
        ] = True

        starts, ends = arrays.true_runs(is_window_start & ~is_earliest)
        in_split_shard = np.repeat(
            fragments["split"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        candidates, text_bytes = (
            np.flatnonzero(is_earliest & in_split_shard),
            text.tobytes(),
        )
        digests = [
            xxhash.xxh3_128_digest(text_bytes[start : start + min_length])
            for start in candidates.tolist()
        ]

        first = np.concatenate([starts, candidates])
        last = np.concatenate([ends - 1, candidates])
        row_indices = np.searchsorted(offsets, first, "right") - 1
        shift = fragments["start"].to_numpy()[row_indices] - offsets[row_indices]
        ranges = {
            "doc_id": fragments["doc_id"].take(row_indices),
            "start": first + shift,
            "end": last + shift + min_length,
        }
        yield pa.record_batch(
            ranges
            | {
                "contender": pa.array(
                    [None] * len(starts) + digests, batch["text"].type
                )
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 2**21):
        data, offsets = arrays.flatten_bytes(batch["text"])
        row_indices = batch["spans"].value_parent_indices().to_numpy()
        start, end = (
            offsets[row_indices] + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()
        )
        segment_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        remaining = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_before = arrays.counts_to_offsets(end - start)[
            np.searchsorted(start, offsets)
        ]
        buffers = [
            None,
            pa.py_buffer(offsets - removed_before),
            pa.py_buffer(remaining),
        ]
        deduplicated = pa.Array.from_buffers(
            pa.large_binary(), len(batch), buffers
        ).cast(batch["text"].type)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": batch["spans"],
                "kept": deduplicated,
            }
        )
