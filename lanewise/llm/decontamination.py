"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are split into windows of template tokens and equi-joined on the window hashes. Almost no corpus windows
occur in the benchmark, so each task first prefilters its windows with a size-bounded Bloom filter. The filter has no
false negatives; a larger benchmark only lets more windows through to the join.

The join uses only an item's *anchors*: windows shared by few other items, at least one of which must occur in any leak.
This avoids join fan-out on an instruction prefix common to thousands of items. Each document is then verified once
against its candidate items using the rules in ``restatements``.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.llm import arrays
from lanewise.llm.restatements import (
    ContaminationCriteria,
    Item,
    CandidatePassages,
    find_best_restatement,
)
from lanewise.llm.rows import row_key, sanitize_text, join_with_defaults, exclude_by_key
from lanewise.llm.templates import TokenKind, readings
from lanewise.operators.frames import (
    join_aggregate,
    min_per_key,
    broadcast_or_salted_join,
    prevent_broadcast,
)
from lanewise.sources.workspace import Materializer, intermediates, materialize

_FILTER_BITS_PER_WINDOW, _FILTER_PROBES = 256, 4
# ``repeats`` maps each token to the first position of its value. ``literals`` are window hashes without placeholders.
_ITEM_FIELDS = """reading int, width int, kinds array<int>, values array<long>, repeats array<int>, windows array<long>,
    literals array<long>"""
_PASSAGE_FIELDS = "reading int, windows array<long>, starts array<long>, positions array<long>, values array<long>"
_LEAK_FIELDS = "matched_tokens long, coverage double, changed long"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per document and leaked ``benchmark`` item (``item_id, text``).

    The output has the document's row ``key`` (which contains ``doc_id``), ``item_id``, ``matched_tokens``, ``coverage``
    (the fraction of the item's tokens matched) and ``changed`` (the number of changed slots). Items that tokenize
    identically are deduplicated to the smallest id, so a thousand variants of a question are searched as one template
    plus a thousand literal texts.
    """
    spark = documents.sparkSession
    with intermediates(spark, "templates") as keep:
        items, anchors = _build_benchmark_index(benchmark, evidence, keep)
        widths = dict(items.groupBy("reading").agg(collect_set("width")).collect())
        item_windows = items.select(explode("item.windows").alias("window"))
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(item_windows, evidence.filter_bytes)
        )
        texts = documents.select(
            row_key("text").alias("key"), sanitize_text().alias("text")
        )
        passages = texts.mapInArrow(
            partial(_find_passages, widths, bloom),
            _extend_schema(texts.drop("text"), _PASSAGE_FIELDS),
        )
        candidates = _join_candidate_items(
            keep(passages.dropDuplicates(["key", "reading"])), items, anchors
        )

        leak_keys = candidates.select("key", inline("items")).select(
            "key", "item_id", "content"
        )
        schema = _extend_schema(leak_keys, _LEAK_FIELDS)
        matches = candidates.mapInArrow(
            partial(_verify_candidates, evidence, to_arrow_schema(schema)), schema
        )
        best_match = F.max(struct("coverage", "matched_tokens", "changed")).alias(
            "best"
        )
        leaks = (
            matches.groupBy(leak_keys.columns)
            .agg(best_match)
            .select("key", "item_id", "best.*")
        )
        return materialize(leaks, "leaks")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add ``contaminated, n_items`` and the longest leak's ``matched_tokens, changed_slots`` to ``documents``.

    Null or empty texts are clean, and items without tokens never match. Each row is evaluated on its own text, even if
    its id is null or duplicated. Ties for the longest leak go to the one with more changed slots. Long texts are not
    truncated, and the four columns overwrite existing columns of the same name. Empty input produces empty output, and
    an empty benchmark flags no rows.
    """
    longest_leak = F.max(struct("matched_tokens", "changed"))
    leak_stats = (
        find_leaks(documents, benchmark, evidence)
        .groupBy("key")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            longest_leak["matched_tokens"].alias("matched_tokens"),
            longest_leak["changed"].alias("changed_slots"),
        )
    )
    return join_with_defaults(
        documents,
        row_key("text"),
        leak_stats,
        contaminated=False,
        n_items=0,
        matched_tokens=0,
        changed_slots=0,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving the input schema."""
    return exclude_by_key(
        documents,
        row_key("text"),
        find_leaks(documents, benchmark, evidence).select("key"),
    )


def _extend_schema(rows: DataFrame, fields: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(fields)])


def _build_benchmark_index(
    benchmark: DataFrame, evidence: ContaminationCriteria, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return distinct item tokenizations (``pattern, reading, width, item``) and anchors (``pattern, window``)."""
    texts = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    texts = texts.withColumn("content", xxhash64("text"))
    schema = _extend_schema(texts.drop("text"), _ITEM_FIELDS)
    tokenized = keep(
        texts.mapInArrow(
            partial(_tokenize_items, evidence, to_arrow_schema(schema)), schema
        )
    )
    patterns = tokenized.withColumn("pattern", xxhash64("windows", "repeats"))
    patterns = keep(
        min_per_key(patterns, ["pattern"], tokenized.drop("repeats").columns)
    )

    def count_items_per_hash(df: DataFrame, hash_col: str) -> DataFrame:
        exploded = df.select(explode(array_distinct(hash_col)).alias(hash_col))
        return exploded.groupBy(hash_col).agg(count("*").alias(f"with_{hash_col}"))

    # Variants of a question share all template windows, but only those literal windows that contain no slot.
    windows = patterns.select(
        "pattern",
        posexplode(arrays_zip("windows", "literals")).alias("start", "hashes"),
    )
    windows = join_aggregate(
        windows.select("pattern", "start", "hashes.*"),
        count_items_per_hash(tokenized, "literals"),
        ["literals"],
    )
    windows = join_aggregate(
        windows,
        count_items_per_hash(tokenized.select("windows").distinct(), "windows"),
        ["windows"],
    )
    frequency = greatest("with_literals", "with_windows")
    is_shared = frequency > evidence.shared_by
    classified = keep(
        windows.groupBy("pattern").agg(
            collect_list(when(is_shared, col("start"))).alias("shared"),
            # An item with only shared windows must match in full, so its rarest window is a sufficient anchor.
            array_append(
                collect_list(when(~is_shared, col("windows"))),
                min_by("windows", struct(frequency, "start")),
            ).alias("anchors"),
        )
    )
    item = struct(*Item._fields).alias("item")
    items = keep(
        patterns.join(classified, "pattern").select("pattern", "reading", "width", item)
    )
    return items, classified.select(
        "pattern", explode(array_distinct("anchors")).alias("window")
    )


def _join_candidate_items(
    passages: DataFrame, items: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return the passages that contain an anchor, with their candidate ``items``.

    Joins are broadcast or salted to handle skew from items quoted by a large share of the corpus.
    """
    doc_windows = passages.select(
        "key", explode(array_distinct("windows")).alias("window")
    )
    pairs = (
        broadcast_or_salted_join(
            doc_windows, anchors, lit(32), ["window"], ["key"], "inner"
        )
        .select("key", "pattern")
        .distinct()
    )
    candidates = broadcast_or_salted_join(
        pairs, items, 128 + 32 * size("item.values"), ["pattern"], ["key"], "inner"
    )
    items_by_doc = candidates.groupBy("key", "reading").agg(
        collect_list("item").alias("items")
    )
    return passages.join(prevent_broadcast(items_by_doc), ["key", "reading"])


def _build_bloom_filter(item_windows: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's high bits select a 64-bit word, and its low bits the bits to set."""
    n_words = min(
        max(item_windows.count() * _FILTER_BITS_PER_WINDOW // 64, 2),
        max(max_bytes // 8, 2),
    )
    index_bits = math.floor(math.log2(n_words))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {6 * probe}) & 63))"
        for probe in range(_FILTER_PROBES)
    )
    word_index = shiftrightunsigned("window", 64 - index_bits).alias("word")
    nonzero_words = (
        item_windows.groupBy(word_index)
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(words: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the positions of the windows that may be in the Bloom filter."""
    word = words.take(
        (windows >> np.uint64(65 - len(words).bit_length())).view(np.int64)
    )
    positions = np.flatnonzero(word)
    for probe in range(_FILTER_PROBES):
        bit_index = windows[positions] >> np.uint64(6 * probe) & np.uint64(63)
        positions = positions[word[positions] >> bit_index & np.uint64(1) == 1]
    return positions


def _salt_hashes(hashes: np.ndarray, salt: int) -> np.ndarray:
    return arrays.mix64(hashes + np.uint64(salt))


def _tokenize_items(
    evidence: ContaminationCriteria,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each item verbatim and as a template, skipping templates with too few words to count as a leak."""
    for batch in arrays.rebatch_by_bytes(batches, 2**19):
        for mode, tokens in enumerate(readings(batch["text"])):
            rows = []
            offsets = np.searchsorted(tokens.row, np.arange(len(batch) + 1))
            for item, (start, end) in zip(
                batch.drop_columns("text").to_pylist(), pairwise(offsets)
            ):
                item_tokens = tokens._make(column[start:end] for column in tokens)
                width = min(len(item_tokens.kind), evidence.window)
                is_word = item_tokens.kind == TokenKind.WORD
                if width and (is_word.all() or is_word.sum() >= evidence.least_words):
                    _, first_indices, inverse = np.unique(
                        item_tokens.value, return_index=True, return_inverse=True
                    )
                    hashes = {
                        "windows": item_tokens.window_keys(width),
                        "literals": arrays.window_hashes(item_tokens.value, width),
                    }
                    item |= {
                        name: _salt_hashes(values, mode).view(np.int64)
                        for name, values in hashes.items()
                    }
                    item |= {
                        "kinds": item_tokens.kind.tolist(),
                        "values": item_tokens.value.view(np.int64),
                    }
                    rows.append(
                        item
                        | {
                            "reading": mode,
                            "width": width,
                            "repeats": first_indices[inverse].tolist(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _find_passages(
    widths: Mapping[int, Sequence[int]],
    bloom: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that pass the Bloom filter, their ``starts`` and the tokens they cover.

    The output has one row per matching document and tokenization mode (``reading``).
    """
    for batch in arrays.rebatch_by_bytes(batches, 2**19):
        tokenizations = readings(batch["text"])
        for mode, mode_widths in widths.items():
            tokens, hits = tokenizations[mode], []
            for width in mode_widths:
                windows = _salt_hashes(tokens.window_keys(width), mode)
                starts = tokens.within_texts(
                    _probe_bloom_filter(bloom.value, windows), width
                )
                hits.append(
                    (
                        windows[starts].view(np.int64),
                        starts,
                        (starts[:, None] + np.arange(width)).ravel(),
                    )
                )
            windows, starts, covered_positions = map(np.concatenate, zip(*hits))
            order, positions = np.argsort(starts), np.unique(covered_positions)
            group_windows, group_tokens = (
                partial(_group_by_row, tokens.row[indices])
                for indices in (starts[order], positions)
            )
            columns = {
                "key": batch["key"].take(rows := np.unique(tokens.row[starts])),
                "reading": np.full(len(rows), mode, np.int32),
                "windows": group_windows(windows[order]),
                "starts": group_windows(starts[order]),
                "positions": group_tokens(positions),
                "values": group_tokens(tokens.value[positions].view(np.int64)),
            }
            yield pa.record_batch(columns)


def _group_by_row(rows: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(arrays.run_starts(rows), len(rows)).astype(np.int32), values
    )


def _verify_candidates(
    evidence: ContaminationCriteria,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = []
        for row_index in range(len(batch)):
            (candidate,), starts_by_window = batch.slice(
                row_index, 1
            ).to_pylist(), defaultdict(list)
            for window, start in zip(candidate["windows"], candidate["starts"]):
                starts_by_window[window].append(start)
            passages = CandidatePassages(
                starts_by_window, dict(zip(candidate["positions"], candidate["values"]))
            )
            for item in (Item(**fields) for fields in candidate["items"]):
                if best_match := find_best_restatement(item, passages, evidence):
                    n_matched, n_changed = best_match
                    metrics = n_matched, n_matched / len(item.values), n_changed
                    leaks.append(
                        dict(
                            zip(
                                schema.names,
                                (
                                    candidate["key"],
                                    item.item_id,
                                    item.content,
                                    *metrics,
                                ),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(leaks, schema)
