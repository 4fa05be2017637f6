"""Corpus pipeline that filters, deduplicates, decontaminates, redacts and packs documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm import stages
from lanewise.llm.queries import read_table
from lanewise.sources.workspace import intermediates, materialize

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_dedup", stages.deduplicate),
    ("decontamination", stages.decontaminate),
    ("pii", stages.redact),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns
    tasks from one stage. Intermediate checkpoints are deleted at the end, leaving only the final output.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with intermediates(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
