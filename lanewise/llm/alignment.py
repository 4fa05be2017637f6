"""Align two tokenizations of the same texts, for distillation or transfer between vocabularies.

A *cut* is a shared token boundary: a byte offset where both an A token and a B token end. Cuts split a text into
*groups*, in which both sides decode to the same bytes. The two tokens that end at a cut form a *link*.

Alignment is a two-pointer merge of the sorted token end offsets, vectorized across all documents in a batch: one array
holds every pointer pair, and each step advances them all. Texts and tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.llm import arrays
from lanewise.llm.rows import share, use_zstd_compression, sanitize_text
from lanewise.llm.spellings import SENTENCEPIECE_TOKENIZER, Speller, TokenizedTexts
from lanewise.llm.token_format import ID_DTYPE
from lanewise.llm.tokens import BYTE_LEVEL_TOKENIZER, default_tokenizer_path
from lanewise.sources.workspace import materialize

LANE_BYTES = 1024

_TOKEN_COLUMNS = ("a_ids", "a_cuts", "b_ids", "b_cuts")
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} binary" for name in _TOKEN_COLUMNS),
    ]
)
_FLAG_DTYPE = np.dtype(bool)
_TEXT_BYTES_PER_BATCH = 2**22
_ID_BYTES_PER_BATCH = 2**21


def align_tokens(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Tokenize each document with two vocabularies, find the cuts, and materialize the result in the shared directory.

    ``a_ids`` and ``b_ids`` are packed little-endian uint32 values. ``a_cuts`` and ``b_cuts`` have one byte per token,
    set to 1 if the token ends a group; the n-th flagged tokens of the two sides form the n-th link. ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` hold the counts. See :meth:`Speller.load` for the supported tokenizer files.

    Both sides encode the text with a leading space. A text that is null, empty, or does not round-trip exactly on both
    sides has no tokens. Long texts are split into chunks that are merged in lockstep. Rows with null or duplicate IDs
    are kept. Other columns are ignored, and an empty input gives an empty result.
    """
    spark = documents.sparkSession
    paths = a_path or default_tokenizer_path(
        BYTE_LEVEL_TOKENIZER
    ), b_path or default_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    spellers = share(spark, [Speller.load(path) for path in paths])
    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    with use_zstd_compression(spark):
        aligned_df = materialize(
            texts_df.mapInArrow(partial(_align_batches, spellers), _ALIGNMENT_SCHEMA),
            "alignments",
        )
    spellers.destroy()
    return aligned_df


def list_groups(aligned_df: DataFrame, a_path: str | None = None) -> DataFrame:
    """Explode the output of :func:`align_tokens` into one row per group, without a shuffle.

    ``a_path`` must match the one used for alignment. Each row has ``doc_id``, the zero-based ``group`` index, its
    ``a_ids`` and ``b_ids``, the ``bytes`` that both decode to, and their ``start`` and exclusive ``end`` offsets in the
    space-prefixed text. Documents without tokens produce no rows.
    """
    speller = share(
        aligned_df.sparkSession,
        Speller.load(a_path or default_tokenizer_path(BYTE_LEVEL_TOKENIZER)),
    )
    schema = "doc_id long, group long, a_ids array<long>, b_ids array<long>, bytes binary, start long, end long"
    return aligned_df.select("doc_id", "n_groups", *_TOKEN_COLUMNS).mapInArrow(
        partial(_list_groups, speller), schema
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``a_id, b_id``. ``best`` flags each B ID's most frequent pair, including ties.

    When two tokens end at the same offset, one is a suffix of the other. The row count is therefore bounded by the
    total byte length of the two vocabularies, regardless of corpus size.
    """
    partial_df = aligned_df.select(*_TOKEN_COLUMNS).mapInArrow(
        _count_links_in_batches, "a_id long, b_id long, count long"
    )
    counts_df = partial_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts_df.withColumn(
        "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def describe_alignments(aligned_df: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each document's counts, link frequency statistics, and ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``.

    ``n_best`` counts the links that are the most frequent for their B ID, and ``count_sum`` sums all link counts.
    ``link_counts`` is the output of :func:`count_links`, possibly for another corpus; links missing from it count as 0.
    """
    counts_table = link_counts.toArrow()
    a_ids, b_ids, counts, best = (
        counts_table[name].to_numpy() for name in ("a_id", "b_id", "count", "best")
    )
    table = share(
        aligned_df.sparkSession,
        _LinkTable(
            _pack_pair_keys(a_ids, b_ids), np.append(counts, 0), np.append(best, 0)
        ),
    )
    schema = (
        ", ".join(
            f"{name} long"
            for name in ("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum")
        )
        + ", groups string"
    )
    return aligned_df.select("doc_id", *_COUNT_COLUMNS, *_TOKEN_COLUMNS).mapInArrow(
        partial(_describe_batches, table), schema
    )


def merge_in_lockstep(
    a: TokenizedTexts, b: TokenizedTexts, chunk_bytes: int = LANE_BYTES
) -> np.ndarray:
    """For each token in ``a``, return the index of the token in ``b`` with the same end offset, or -1 if there is none.

    Documents are split into chunks of at most ``chunk_bytes``, so the step count does not grow with the longest one.
    """
    doc_offsets = np.append(0, a.ends)[a.offsets]
    n_chunks = -(-np.diff(doc_offsets) // chunk_bytes)
    chunk_starts = np.repeat(
        doc_offsets[:-1], n_chunks
    ) + chunk_bytes * arrays.ragged_ranges(0, n_chunks)
    byte_bounds = np.append(chunk_starts, doc_offsets[-1])
    token_bounds = np.stack(
        [np.searchsorted(side.ends, byte_bounds, "right") for side in (a, b)]
    )

    matches = np.full(len(a.ids), -1)
    # One column per chunk: its A and B pointers, followed by their exclusive end indices.
    state = np.concatenate([token_bounds[:, :-1], token_bounds[:, 1:]])
    while (is_active := (state[:2] < state[2:]).all(axis=0)).any():
        if not is_active.all():
            state = state.compress(is_active, axis=1)
        a_pos, b_pos = state[:2]
        end_diff = a.ends.take(a_pos) - b.ends.take(b_pos)
        matches[a_pos] = np.where(end_diff == 0, b_pos, -1)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
    return matches


@dataclass(frozen=True)
class _LinkTable:
    """Lookup table of link statistics. ``counts`` and ``best`` end with an extra 0 for links not in ``keys``."""

    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def _align_batches(
    spellers: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
        a, b = _tokenize(spellers.value, batch["text"])
        matches = merge_in_lockstep(a, b)
        a_cuts = matches >= 0
        b_cuts = np.zeros(len(b.ids), _FLAG_DTYPE)
        b_cuts[matches[a_cuts]] = True
        columns = {
            "doc_id": batch["doc_id"],
            "n_a": np.diff(a.offsets),
            "n_b": np.diff(b.offsets),
            "n_groups": _segment_sums(b_cuts, b.offsets),
            "n_links": _segment_sums(a_cuts, a.offsets),
            "a_ids": arrays.to_binary_array(
                a.ids.astype(ID_DTYPE, copy=False), a.offsets
            ),
            "a_cuts": arrays.to_binary_array(a_cuts, a.offsets),
            "b_ids": arrays.to_binary_array(
                b.ids.astype(ID_DTYPE, copy=False), b.offsets
            ),
            "b_cuts": arrays.to_binary_array(b_cuts, b.offsets),
        }
        yield pa.record_batch(columns)
        pa.default_memory_pool().release_unused()


def _tokenize(spellers: list[Speller], texts: pa.Array) -> list[TokenizedTexts]:
    encoded = [(speller, speller.encode(texts)) for speller in spellers]
    is_valid = np.all(
        [
            arrays.byte_lengths(texts) > 0,
            *(speller.spells(ids, texts) for speller, ids in encoded),
        ],
        axis=0,
    )
    return [speller.locate(ids, is_valid) for speller, ids in encoded]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.counts_to_offsets(values)[offsets])


def _unpack_side(batch: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return one side's flattened token IDs from an alignment batch, and the indices of the tokens that end a group."""
    cuts = arrays.flatten_numbers(batch[f"{side}_cuts"], _FLAG_DTYPE)[0]
    return arrays.flatten_numbers(batch[f"{side}_ids"], ID_DTYPE)[0], np.flatnonzero(
        cuts
    )


def _list_groups(
    speller: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, _ID_BYTES_PER_BATCH, "a_ids"):
        a_ids, b_ids = (
            pa.ListArray.from_arrays(
                np.append(0, cut_indices + 1).astype(np.int32), ids.astype(np.int64)
            )
            for ids, cut_indices in (_unpack_side(batch, side) for side in "ab")
        )
        group_bytes = speller.value.spell(a_ids)
        counts = batch["n_groups"].to_numpy()
        offsets = arrays.counts_to_offsets(arrays.byte_lengths(group_bytes))
        doc_starts = np.repeat(offsets[arrays.counts_to_offsets(counts)[:-1]], counts)
        key_cols = {
            "doc_id": batch["doc_id"].take(arrays.parent_indices(counts)),
            "group": arrays.ragged_ranges(0, counts),
        }
        span_cols = {
            "bytes": group_bytes,
            "start": offsets[:-1] - doc_starts,
            "end": offsets[1:] - doc_starts,
        }
        yield pa.record_batch(key_cols | {"a_ids": a_ids, "b_ids": b_ids} | span_cols)


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _links(batch: pa.RecordBatch) -> np.ndarray:
    return _pack_pair_keys(*(np.take(*_unpack_side(batch, side)) for side in "ab"))


def _count_links_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = pd.Series(index=pd.Index([], np.int64), dtype=np.int64)
    for batch in arrays.rebatch_by_bytes(batches, 4 * _ID_BYTES_PER_BATCH, "a_ids"):
        totals = (
            pd.concat([totals, pd.Series(_links(batch)).value_counts(sort=False)])
            .groupby(level=0)
            .sum()
        )
    keys = totals.index.to_numpy()
    yield pa.record_batch(
        {"a_id": keys >> 32, "b_id": keys & 0xFFFFFFFF, "count": totals.to_numpy()}
    )


def _describe_batches(
    table: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_index = pd.Index(table.value.keys)
    for batch in arrays.rebatch_by_bytes(batches, _ID_BYTES_PER_BATCH, "a_ids"):
        positions = key_index.get_indexer(_links(batch))
        offsets = arrays.counts_to_offsets(batch["n_links"].to_numpy())
        summary_cols = {
            "n_best": _segment_sums(table.value.best[positions], offsets),
            "count_sum": _segment_sums(table.value.counts[positions], offsets),
            "groups": _format_groups(batch),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *_COUNT_COLUMNS)} | summary_cols
        )


def _format_groups(batch: pa.RecordBatch) -> pa.Array:
    """Format each document's groups as a string, using a lookup table of every delimiter and token ID combination."""
    (a_ids, a_cut_indices), (b_ids, b_cut_indices) = (
        _unpack_side(batch, side) for side in "ab"
    )
    offsets = arrays.counts_to_offsets(
        batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
    )
    # Interleave the runs of A tokens and B tokens.
    run_lengths = np.diff(
        np.column_stack([a_cut_indices, b_cut_indices]), axis=0, prepend=-1
    ).ravel()
    run_starts = arrays.counts_to_offsets(run_lengths)[:-1]
    is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    lookup_indices = np.empty(len(is_a), np.int64)
    lookup_indices[np.flatnonzero(is_a)], lookup_indices[np.flatnonzero(~is_a)] = (
        a_ids,
        b_ids,
    )

    id_strings = pa.array(np.arange(lookup_indices.max(initial=0) + 1)).cast(
        pa.string()
    )
    lookup = pa.concat_arrays(
        [
            pc.binary_join_element_wise(prefix, id_strings, "")
            for prefix in (",", "|", ";", "")
        ]
    )
    lookup_indices[run_starts[1::2]] += len(id_strings)
    lookup_indices[run_starts[::2]] += 2 * len(id_strings)
    lookup_indices[np.unique(offsets)[:-1]] += len(id_strings)
    data, byte_offsets = arrays.flatten_bytes(
        lookup.cast(pa.large_string()).take(lookup_indices)
    )
    return arrays.to_binary_array(data, byte_offsets[offsets]).view(pa.string())
