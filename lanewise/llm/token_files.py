"""Read and write a tokenized corpus as compact binary files, sorted by document id.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent ones take a single byte. See
``token_format`` for the file layout. Texts are shuffled once and tokenized once; token ids are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    xxhash64,
)

from lanewise.llm import arrays
from lanewise.llm.ordering import range_partition_and_sort, with_range_starts
from lanewise.llm.rows import share, use_zstd_compression, sanitize_text
from lanewise.llm.token_format import (
    ID_DTYPE,
    LAST_BYTE,
    CorruptTokenFileError,
    TokenFile,
)
from lanewise.llm.tokens import BYTE_LEVEL_TOKENIZER, Encoder, default_tokenizer_path
from lanewise.sources.files import Location
from lanewise.sources.workspace import intermediates

EOS_ID = 2
TOKENS_PER_FILE = 2**22

_TEXT_BYTES_PER_BATCH = 2**23
_TOTAL_TOKENS_FILE = "_n_tokens"
_SPAN_PATH_PATTERN = r"/tokens=(\d+)-(\d+)/[^/]+$"


def write_token_files(
    documents_df: DataFrame,
    directory: str,
    tokenizer_path: str | None = None,
    end_id: int = EOS_ID,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``directory`` in ascending ``doc_id`` order.

    Each file is written to a ``tokens=<start>-<end>`` partition, so paths sort in read order and identify their token
    span. A file rolls over once it reaches ``tokens_per_file``, but documents are never split, regardless of length.
    The total token count is written last and serves as the success marker.

    A null or empty text produces only ``end_id``. Null document ids sort first. Every row is written, and rows with
    duplicate ids are ordered by a hash of their text. Other columns are ignored. Empty input produces no token files.
    """
    spark = documents_df.sparkSession
    encoder = share(
        spark, Encoder(tokenizer_path or default_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    )
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    tokenized_df = range_partition_and_sort(
        texts_df, "doc_id", xxhash64("text")
    ).mapInArrow(
        partial(_tokenize, encoder, end_id),
        "range int, doc_id long, offset long, n_tokens long, ids binary",
    )
    with intermediates(spark, "token-ids") as checkpoint:
        with use_zstd_compression(spark):
            checkpointed_df = checkpoint(tokenized_df)
        start = (col("range_start") + col("offset")).alias("start")
        with_offsets_df = with_range_starts(
            checkpointed_df, col("n_tokens"), checkpoint
        ).select("doc_id", start, "n_tokens", "ids")
        encode_partition = partial(
            _encode_files,
            share(spark, rank_ids_by_frequency(checkpointed_df)),
            tokens_per_file,
        )
        files_df = with_offsets_df.mapInArrow(
            encode_partition, "tokens string, content binary"
        )

        # Spark's text writer can write arbitrary bytes to any file system, and commits each task exactly once even if
        # it ran twice. Its line separator supplies the last byte of each file.
        writer = files_df.withColumn(
            "content", col("content").cast("string")
        ).write.partitionBy("tokens")
        writer.text(directory, compression="none", lineSep=LAST_BYTE.decode())
        (Location(spark, directory) / _TOTAL_TOKENS_FILE).write_text(
            str(checkpointed_df.agg(F.sum("n_tokens")).first()[0] or 0)
        )
    encoder.destroy()


def read_token_files(
    spark: SparkSession, directory: str, span: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents from token files. Each task decodes one file at a time, and a corrupt file fails the job.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, ``ids`` as little-endian unsigned 32-bit
    integers, and the source ``file``. An end-exclusive ``span`` of token offsets selects every overlapping document
    in full, e.g. to resume a training run. Files outside the span are pruned without being opened.
    """
    files_df = _list_files(spark, directory)
    if span:
        files_df = files_df.filter(_overlaps_span(span, *_parse_file_span()))
    schema = "doc_id long, start long, n_tokens long, ids binary, file string"
    documents_df = files_df.select("path", "content").mapInArrow(_decode_files, schema)
    return (
        documents_df.filter(
            _overlaps_span(span, col("start"), col("start") + col("n_tokens"))
        )
        if span
        else documents_df
    )


def validate_token_files(spark: SparkSession, directory: str) -> int:
    """Check from the paths alone that the files cover every token exactly once, and return the total token count.

    Raises :class:`CorruptTokenFileError` if a file is missing or duplicated, which per-file checksums cannot detect.
    """
    if not (marker_file := Location(spark, directory) / _TOTAL_TOKENS_FILE).exists():
        raise CorruptTokenFileError(f"{directory} was never finished")
    total_tokens = int(marker_file.read_text())
    # With a sentinel span from the total back to zero, every position should have as many span starts as span ends.
    spans_df = (
        _list_files(spark, directory)
        .select(*_parse_file_span())
        .union(spark.range(1).select(lit(total_tokens), lit(0)))
    )
    endpoints_df = spans_df.select(
        posexplode(array("start", "end")).alias("is_end", "position")
    )
    balances_df = endpoints_df.groupBy("position").agg(
        F.sum(2 * col("is_end") - 1).alias("balance")
    )
    (first_mismatch,) = (
        balances_df.filter(col("balance") != 0).agg(F.min("position")).first()
    )
    if first_mismatch is not None:
        raise CorruptTokenFileError(
            f"{directory} lacks or repeats a file at token {first_mismatch}"
        )
    return total_tokens


def count_ids(tokenized_df: DataFrame) -> DataFrame:
    """Return ``id, count`` for the ``ids`` column, pre-aggregating within each partition before the shuffle."""
    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        _count_partition_ids, "id long, count long"
    )
    return partial_counts_df.groupBy("id").agg(F.sum("count").alias("count"))


def rank_ids_by_frequency(tokenized_df: DataFrame) -> np.ndarray:
    """Return distinct token ids by descending count, then ascending id. The vocabulary size bounds the result."""
    counts = (
        count_ids(tokenized_df)
        .toArrow()
        .sort_by([("count", "descending"), ("id", "ascending")])
    )
    return counts["id"].to_numpy().astype(ID_DTYPE)


def _list_files(spark: SparkSession, directory: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )


def _parse_file_span() -> list[Column]:
    capture_groups = enumerate(("start", "end"), 1)
    return [
        regexp_extract("_metadata.file_path", _SPAN_PATH_PATTERN, group)
        .cast("long")
        .alias(name)
        for group, name in capture_groups
    ]


def _overlaps_span(span: tuple[int, int], start: Column, end: Column) -> Column:
    return greatest(start, lit(span[0])) < least(end, lit(span[1]))


def _tokenize(
    encoder: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one range partition, recording each document's token ``offset`` within the partition."""
    batch_offset = 0
    for batch in arrays.rebatch_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
        encoded = encoder.value.encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype(
            ID_DTYPE, copy=False
        )
        offsets = bounds + np.arange(len(bounds))
        span_columns = {
            "offset": batch_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            {
                "range": batch["range"],
                "doc_id": batch["doc_id"],
                **span_columns,
                "ids": arrays.to_binary_array(ids, offsets),
            }
        )
        batch_offset += len(ids)
        pa.default_memory_pool().release_unused()


def _count_partition_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in arrays.rebatch_by_bytes(batches, _TEXT_BYTES_PER_BATCH, "ids"):
        updated_counts = np.bincount(
            arrays.flatten_numbers(batch["ids"], ID_DTYPE)[0], minlength=len(counts)
        )
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_files(
    ranking: Broadcast, tokens_per_file: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per serialized file, omitting the last byte, which the text writer appends."""
    for documents in _group_contiguous_documents(batches, tokens_per_file):
        ids, offsets = arrays.flatten_numbers(documents["ids"], ID_DTYPE)
        token_file = TokenFile(
            documents["start"][0].as_py(), documents["doc_id"], np.diff(offsets), ids
        )
        content = token_file.serialize(ranking.value).removesuffix(LAST_BYTE)
        yield pa.record_batch(
            {
                "tokens": [
                    f"{token_file.start:020d}-{token_file.start + len(ids):020d}"
                ],
                "content": [content],
            }
        )


def _group_contiguous_documents(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous document groups of about ``target_tokens`` tokens. A task may receive non-adjacent ranges."""
    pending_batches = []
    group_start = 0
    group_end = None
    for batch in batches:
        slice_start = 0
        for row_index, (start, length) in enumerate(
            zip(batch["start"].to_pylist(), batch["n_tokens"].to_pylist())
        ):
            if start != group_end or start - group_start >= target_tokens:
                if group_end is not None:
                    yield pa.concat_batches(
                        [*pending_batches, batch[slice_start:row_index]]
                    )
                pending_batches = []
                group_start = start
                slice_start = row_index
            group_end = start + length
        pending_batches.append(batch[slice_start:])
    if group_end is not None:
        yield pa.concat_batches(pending_batches)


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                token_file = TokenFile.parse(content.as_buffer())
            except CorruptTokenFileError as error:
                raise CorruptTokenFileError(f"{path}: {error}") from None
            offsets = arrays.counts_to_offsets(token_file.lengths)
            columns = {
                "doc_id": token_file.doc_ids,
                "start": token_file.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(token_file.ids, offsets),
                "file": pa.repeat(path, len(token_file.doc_ids)),
            }
            yield pa.record_batch(columns)
