"""Train the PII tagger, and detect and redact PII spans in a DataFrame of documents."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    size,
    substring,
)

from lanewise.llm import arrays
from lanewise.llm.pii.examples import generate_synthetic_examples
from lanewise.llm.pii.network import Tagger
from lanewise.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from lanewise.llm.pii.tagging import MIN_CONFIDENCE, tag_texts
from lanewise.llm.pii.training import TrainingConfig, train
from lanewise.llm.rows import deterministic_sample, hash_bucket, sanitize_text

SAMPLE_WINDOWS, WINDOW_CHARACTERS = 4000, 256
N_SYNTHETIC_EXAMPLES = 6000

_FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: int, end: int, by_pattern: boolean>>, redacted: string>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def fit_tagger(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    sample_windows: int = SAMPLE_WINDOWS,
    window_characters: int = WINDOW_CHARACTERS,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind, start, end``), using the kinds present in the labels.

    Each text is split into windows. Training samples up to ``sample_windows`` windows with a span, and as many without.
    Spans with a null field are ignored. Raises ``ValueError`` if there are no valid spans.
    """
    rows = labelled.select(sanitize_text().alias("text"), "spans")
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    windows = rows.mapInArrow(
        partial(_build_labelled_windows, window_characters), schema
    )
    sample = deterministic_sample(
        windows.filter(size("spans") > 0).distinct(), windows.columns, sample_windows
    ).collect()
    if not sample:
        raise ValueError("there is no labelled span to learn from")
    sample += deterministic_sample(
        windows.filter(size("spans") == 0), ["text"], len(sample)
    ).collect()
    return train(
        [(text, [Span(*span) for span in spans]) for text, spans in sample], config
    )


def bootstrap_tagger(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    sample_windows: int = SAMPLE_WINDOWS,
    window_characters: int = WINDOW_CHARACTERS,
) -> Tagger:
    """Train a tagger for an unlabelled corpus by injecting synthetic PII into text sampled from it.

    Samples up to ``sample_windows`` windows, each at a pseudorandom offset in a different document.
    """
    text = sanitize_text()
    start = (
        hash_bucket(
            greatest(length(text) - window_characters, lit(0)) + 1,
            lit("start"),
            "doc_id",
        )
        + 1
    )
    windows = documents.select(
        "doc_id", substring(text, start, window_characters).alias("text")
    )
    sampled_texts = sorted(
        text
        for _, text in deterministic_sample(
            windows, ["doc_id"], sample_windows
        ).collect()
    )
    return train(
        generate_synthetic_examples(sampled_texts, N_SYNTHETIC_EXAMPLES, config.seed),
        config,
    )


def detect_pii(
    documents: DataFrame, tagger: Tagger, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add a column of PII ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points, and ``by_pattern``.

    Spans are sorted by kind, pattern kinds first, and then by start. All pattern matches are kept, even if two kinds
    overlap. Tagger predictions that meet ``min_confidence`` are added unless patterns cover at least half of the span.

    Null or empty text has no spans. Long texts are not truncated, and each row is tagged independently of its id. An
    existing ``spans`` column is overwritten, and empty input produces empty output.
    """
    return documents.withColumn(
        "spans", _detect_pii_column(tagger, min_confidence)["spans"]
    )


def redact_pii(
    documents: DataFrame, tagger: Tagger, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Texts without PII, nulls and other columns are unchanged.
    """
    return documents.withColumn(
        "text", coalesce(_detect_pii_column(tagger, min_confidence)["redacted"], "text")
    )


def _build_labelled_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    label_type = pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    for batch in arrays.rebatch_by_bytes(batches, 2**21):
        windows = []
        for text, labels in zip(*batch.to_pydict().values()):
            spans_by_offset = defaultdict(list)
            for kind, start, end in (
                Span(*map(label.get, Span._fields)) for label in labels or [] if label
            ):
                if None not in (kind, start, end) and start < min(end, len(text)):
                    for offset in range(
                        max(start, 0) // width * width, min(end, len(text)), width
                    ):
                        spans_by_offset[offset].append(
                            (
                                kind,
                                max(start - offset, 0),
                                min(end, len(text), offset + width) - offset,
                            )
                        )
            windows += [
                {
                    "text": text[offset : offset + width],
                    "spans": spans_by_offset[offset],
                }
                for offset in range(0, len(text), width)
            ]
        yield pa.RecordBatch.from_pylist(
            windows, pa.schema({"text": pa.string(), "spans": pa.list_(label_type)})
        )


def _detect_pii_column(tagger: Tagger, min_confidence: float) -> Column:
    """Return a struct of the PII ``spans`` in ``text`` and the ``redacted`` text, which is null if there are no spans.

    The tagger is only a few kilobytes, so it is serialized with the task closure.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        for chunk in arrays.slices_by_weight(arrays.byte_lengths(texts), 2**21):
            predictions = tag_texts(tagger, texts[chunk], min_confidence)
            candidate_rows = np.flatnonzero(
                pc.match_substring_regex(texts[chunk], "[0-9@]")
            ).tolist()
            for row in {*predictions, *candidate_rows}:
                findings[chunk.start + row] = _detect_and_redact(
                    texts[chunk.start + row].as_py(), predictions.get(row, [])
                )
        return pa.array(
            findings,
            pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()}),
        )

    return detect_pii_udf(sanitize_text())


def _detect_and_redact(
    text: str, predicted_spans: Sequence[Span]
) -> tuple[list[tuple], str | None]:
    pattern_spans = find_pattern_spans(text)
    pattern_mask = np.zeros(len(text), bool)
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = True
    new_spans = [
        span
        for span in predicted_spans
        if pattern_mask[span.start : span.end].mean() < 0.5
    ]
    kind_order = [*PATTERN_KINDS, *sorted({span.kind for span in new_spans})]
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in new_spans
    ]
    spans.sort(key=lambda span: (kind_order.index(span[0]), span[1:]))
    return spans, _redact_spans(text, pattern_spans + new_spans) if spans else None


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
