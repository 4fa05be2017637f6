"""Read and write WARC archives whose records are individually compressed with a shared Zstandard dictionary."""

import math
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
    xxhash64,
)

from lanewise.llm import arrays
from lanewise.llm.rows import deterministic_sample, text_or_empty
from lanewise.llm.warc_format import (
    LINE_FEED_FRAME,
    Record,
    build_dictionary_frame,
    read_records,
    create_record_compressor,
)
from lanewise.operators.frames import join_aggregate
from lanewise.session import run_concurrently
from lanewise.sources.files import Location
from lanewise.sources.workspace import materialize

RESPONSE, REVISIT = "response", "revisit"

_SUFFIX = ".warc.zst"
_PLACEHOLDER_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Minimum number of samples required by the Zstandard dictionary trainer.
_MIN_DICTIONARY_SAMPLES = 8
_BATCH_BYTES = 2**22
_READ_COLUMNS = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "payload": "binary",
}


@dataclass(frozen=True)
class ArchiveOptions:
    """Deduplication, file size and compression settings for writing archives.

    Payloads of at least ``revisit_bytes`` are deduplicated, and files roll over when they reach ``file_bytes``.

    A dictionary of ``dictionary_bytes`` is trained on at most ``sample_records`` complete records, whose payloads total
    at most ``sample_bytes``. The sample only affects the compression ratio.
    """

    revisit_bytes: int = 1000
    file_bytes: int = 2**25
    level: int = 6
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2000
    sample_bytes: int = 2**25


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.zst`` files in a new ``output_dir``.

    Among pages with identical payloads of at least ``options.revisit_bytes``, the page with the highest ID is written
    as the response and the rest as revisits. Null IDs sort lowest, and ties are broken by URL. Exact duplicates of the
    selected row are all written as responses with the same record ID.

    Null HTML becomes an empty payload, and invalid URI characters are percent-encoded. Other columns are ignored, and
    empty input produces no records. Pages are never split across records, so a file may exceed the size limit.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = _prepare_captures(pages)
    dictionary = _train_dictionary(captures, date, options)
    compress = partial(_compress_archives, dictionary, date, options)
    files_df = _deduplicate_payloads(captures, options.revisit_bytes).mapInArrow(
        compress, "content binary"
    )

    # Spark's text writer handles arbitrary bytes on any file system and commits each task once, even if it runs twice.
    # It appends a line feed to each file's single row, which completes the trailing skippable frame.
    files_df.select(col("content").cast("string")).write.options(
        maxRecordsPerFile=1, lineSep="\n"
    ).text(output_dir, "none")
    output = Location(spark, output_dir)
    filenames = [name for name in output.names() if name.endswith(".txt")]
    run_concurrently(
        spark,
        lambda name: (output / name).move_to(output / name.replace(".txt", _SUFFIX)),
        filenames,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from the ``.warc.zst`` files in ``input_dir``.

    ``file``, ``offset`` and ``length`` locate each record's frame. A revisit has a null ``payload`` and references its
    response's ``record_id`` in ``refers_to_record``. Each task holds one file in memory at a time. A corrupt file fails
    the job.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(input_dir)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _READ_COLUMNS.items())
    return files_df.select("path", "content").mapInArrow(_decompress_archives, schema)


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Evaluate ``payload_exprs`` for each record, resolving revisits to the values of their response.

    Returns ``page_id, url, record_type``, the referenced page ID as ``refers_to``, and one column per expression. A
    revisit whose response is missing gets nulls. Expressions are evaluated before the join, so a job that only needs
    digests does not shuffle payloads.
    """
    derived = struct(*(expr.alias(name) for name, expr in payload_exprs.items())).alias(
        "derived"
    )
    base_cols = ["page_id", "url", "record_type"]
    materialized_df = materialize(
        records.select(*base_cols, "record_id", "refers_to_record", derived),
        "archived-records",
    )
    is_response = col("record_type") == RESPONSE
    responses = (
        materialized_df.filter(is_response)
        .select("record_id", "page_id", "derived")
        .dropDuplicates(["record_id"])
    )
    originals = responses.toDF("refers_to_record", "refers_to", "derived")
    revisits = join_aggregate(
        materialized_df.filter(~is_response).drop("derived"),
        originals,
        ["refers_to_record"],
        "left",
    )
    resolved_df = revisits.unionByName(
        materialized_df.filter(is_response), allowMissingColumns=True
    )
    return resolved_df.select(*base_cols, "refers_to", "derived.*")


def _prepare_captures(pages: DataFrame) -> DataFrame:
    url = make_valid_utf8("url").alias("url")
    payload = text_or_empty("html").cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("long"), url, payload)
    return captures.withColumns(
        {"payload_bytes": F.length("payload"), "digest": sha1("payload")}
    )


def _deduplicate_payloads(captures: DataFrame, revisit_bytes: int) -> DataFrame:
    """Clear the payload of each revisit and set ``original`` to the ID and URL of the capture it duplicates."""
    capture_key = struct("page_id", "url")
    by_digest = captures.filter(col("payload_bytes") >= revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max(capture_key).alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    joined_df = join_aggregate(captures, duplicates.drop("copies"), ["digest"], "left")
    flagged_df = joined_df.withColumn(
        "original", when(col("original") != capture_key, col("original"))
    )
    return flagged_df.withColumn(
        "payload", when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    )


def _train_dictionary(captures: DataFrame, date: str, options: ArchiveOptions) -> bytes:
    """Train a Zstandard dictionary on a sample of ``captures``.

    The sample is limited by size before any payloads are collected, and always includes an empty record.
    """
    key_cols = ["page_id", "url", "payload_bytes"]
    hashed_df = captures.withColumn("mark", xxhash64(*key_cols))
    candidates = deterministic_sample(
        hashed_df.select("mark", "payload_bytes"), ["mark"], options.sample_records
    )
    sampled_hashes = []
    remaining_bytes = options.sample_bytes
    for row_hash, size in candidates.collect():
        if size <= remaining_bytes:
            sampled_hashes.append(row_hash)
            remaining_bytes -= size
    is_sampled = F.expr(f"mark IN ({', '.join(map(str, sampled_hashes)) or 'NULL'})")
    sample = (
        hashed_df.filter(is_sampled).dropDuplicates(["mark"]).drop("mark").collect()
    )
    records = [
        _build_record(date, None, None, b"", 0, ""),
        *(_build_record(date, **row.asDict()) for row in sample),
    ]
    examples = sorted(record.serialize() for record in records) * math.ceil(
        _MIN_DICTIONARY_SAMPLES / len(records)
    )
    return zstandard.train_dictionary(
        options.dictionary_bytes, examples, k=256, d=8, level=options.level
    ).as_bytes()


def _record_id(date: str, page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record ID that is stable across task retries and that revisits can derive directly."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page_id, url, digest))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    payload_bytes: int,
    digest: str,
    original: dict | None = None,
) -> Record:
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return Record(
        fields, _HTTP_HEADER_TEMPLATE.format(payload_bytes).encode() + payload
    )


def _compress_archives(
    dictionary: bytes,
    date: str,
    options: ArchiveOptions,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive file, containing its bytes without the final line feed."""
    compressor = create_record_compressor(dictionary, options.level)
    dictionary_frame = build_dictionary_frame(dictionary)

    def build_file_batch(frames: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "content": [
                    b"".join(
                        [dictionary_frame, frames, LINE_FEED_FRAME.removesuffix(b"\n")]
                    )
                ]
            }
        )

    frames = bytearray()
    for batch in batches:
        for row_slice in arrays.slices_by_weight(
            arrays.byte_lengths(batch["payload"]), _BATCH_BYTES
        ):
            for capture in batch[row_slice].to_pylist():
                frames += compressor.compress(
                    _build_record(date, **capture).serialize()
                )
                if len(frames) >= options.file_bytes:
                    yield build_file_batch(frames)
                    frames.clear()
    if frames:
        yield build_file_batch(frames)


def _decompress_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {name: dtype.replace("long", "int64") for name, dtype in _READ_COLUMNS.items()}
    )
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, n_bytes = [], 0
            for offset, length, record in read_records(
                memoryview(content.as_buffer()).cast("B")
            ):
                if record.fields["WARC-Type"] in (RESPONSE, REVISIT):
                    rows.append(
                        {"file": path, "offset": offset, "length": length}
                        | _record_to_row(record)
                    )
                    n_bytes += len(record.block)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": record.payload if fields["WARC-Type"] == RESPONSE else None,
    }
