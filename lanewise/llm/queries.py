"""Queries that run the corpus operators with production settings on a folder of ``<table>.parquet`` tables.

Each query covers every row of its input table. Large outputs, such as texts and token ids, are reduced to digests.
"""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from lanewise.llm import (
    alignment,
    decontamination,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_files,
    url_filter,
    warc,
)
from lanewise.llm.pii import detection
from lanewise.llm.pii.patterns import PATTERN_KINDS
from lanewise.sources.workspace import new_folder

# Production allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(query: str) -> str:
    """Return the reference DuckDB SQL that defines a query's expected output."""
    return (Path(__file__).parent / "sql" / f"{query}.sql").read_text("utf-8")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, folder, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.evaluate_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100+ byte repeats of earlier text, and return each document's removal counts and remaining-text digest."""
    return repeats.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each page."""
    archive_dir = new_folder(spark, "web-archives")
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC)
    )
    digests = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    pages = warc.resolve_revisits(warc.read_archives(spark, archive_dir), **digests)
    return pages.select("page_id", *digests, "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        documents.select("doc_id", "text"), benchmark
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans including the tagger's."""
    documents = read_table(spark, folder, "documents")
    detections = detection.detect_pii(documents, detection.bootstrap_tagger(documents))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size.

    Assignments depend on all rows and cannot be predicted in advance, so ``grown_shard`` is null.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = sharding.assign_shards(
        documents.withColumn("text_crc32", coalesce(crc32("text"), lit(0)))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to binary files, read them back, and return a summary of each document."""
    token_dir = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), token_dir)
    token_files.validate_token_files(spark, token_dir)
    stored = token_files.read_token_files(spark, token_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two vocabularies, and report how frequent its links are in the corpus."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"))
    summary = alignment.describe_alignments(aligned, alignment.count_links(aligned))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summary.withColumn("groups_sha256", digest).drop("groups")
