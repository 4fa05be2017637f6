"""Pipeline stages that turn raw documents into training sequences. Each takes ``(spark, documents, folder)``.

All stages except the last preserve the input columns, and all produce empty output for empty input. See each stage's
underlying operator for how it handles null, empty, long and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from lanewise.llm import decontamination, near_duplicates, packing, quality
from lanewise.llm.pii import detection
from lanewise.llm.queries import read_table


def filter_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source."""
    return quality.drop_low_quality(documents)


def deduplicate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row per group of exact and near duplicates, choosing the smallest id.

    Rows with a null id or no words are kept.
    """
    return near_duplicates.drop_near_duplicates(documents)


def decontaminate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``folder``."""
    return decontamination.drop_contaminated(
        documents, read_table(spark, folder, "benchmark")
    )


def redact(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists. No rows are dropped."""
    redacted = detection.redact_pii(documents, detection.bootstrap_tagger(documents))
    if "n_chars" not in documents.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into training sequences. Null text is treated as empty."""
    return packing.pack_documents(documents).withColumn("ids_crc32", crc32("ids"))
