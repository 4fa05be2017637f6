"""The PII and the benchmark item in this module are synthetic test data."""

import pyarrow as pa
from pyspark.sql.functions import col

import corpus_pipeline
from lanewise.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text(100, 20)


def write_tables(spark, data_dir, rows) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(
        spark, {"item_id": pa.int64(), "text": pa.string()}, [(0, BENCHMARK_TEXT)]
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    injected_rows = [
        (20, generate_text(20, 80).replace(" ", " | ")),
        (21, generate_text(5, 78)),
        (22, f"{generate_text(22, 60)} {BENCHMARK_TEXT}"),
        (23, f"{generate_text(23, 60)} ann@example.org"),
    ]
    data_dir = write_tables(
        spark, tmp_path, make_edge_case_rows(20_000) + injected_rows
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    retained_ids = [4, 5, 6, None, -(2**63), 23]
    expected_ids_by_stage = [
        [*retained_ids, 5, 6, 21, 22],
        [*retained_ids, 22],
        retained_ids,
        retained_ids,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
    redacted_text = f"{generate_text(23, 60)} [EMAIL]"
    assert_same_rows(
        docs_df.filter("doc_id = 23").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(packed_df, corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    assert_same_rows(
        packed_df.filter(col("piece") == 0).select("doc_id"),
        [(doc_id,) for doc_id in retained_ids],
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
