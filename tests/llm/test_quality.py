import random
import re
from collections import Counter

from pyspark.sql.functions import col

from lanewise.llm import quality
from lanewise.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    assert_query_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    uses_python_udf,
    with_clashing_columns,
)


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "* ", 40)


def test_query_matches_sql_and_labels(spark):
    assert_query_matches_sql(
        spark, quality_verdicts, data_folder("sf0.01"), "documents"
    )
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, data_folder("sf0.01")).collect()
    }
    labelled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in load_sample_table("labels")
    ]
    assert all(
        row.kept == bool(quality_label)
        for quality_label, row in labelled_verdicts
        if not row.base_failed
    )


def test_metrics_match_sql_on_edge_case_texts(large_network_spark, tmp_path):
    rng = random.Random(0)
    tokens = ["a", "b", "A", "é#", " ", " ", "\n", "\r\n", "\x0b", "\u00a0", "😀"]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([0, 3, 9, 40, 400])))
        for _ in range(300)
    ]
    rows = [(text, rng.choice(["en", None]), None) for text in texts] + [
        row[1:] for row in make_edge_case_rows(20_000)
    ]
    docs_df = documents(
        large_network_spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_query_matches_sql(
        large_network_spark, quality_verdicts, str(tmp_path), "documents"
    )


def test_metrics_match_python_reference(spark):
    expected = []
    for row in load_sample_table("documents"):
        text, words = row["text"], re.findall(r"[^ \t-\r]+", row["text"])
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        metrics = (
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                row["doc_id"],
                *metrics,
                len(repeated_positions),
                len(words) < 50 or 2 * len(repeated_positions) > len(words),
            )
        )
    assert_same_rows(
        quality_verdicts(spark, data_folder("sf0.01")).drop("kept", "broken_rules"),
        expected,
    )


def test_metrics_match_hand_computed_values(spark):
    docs_df = documents(
        spark, [(1, "a b c x\n\n \na b c x\n<é>"), (2, "a a a a"), (3, "a a a")]
    )
    metrics_df = quality.compute_quality_metrics(docs_df).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df, [(1, 9, 11, 2, 1, 8), (2, 4, 4, 0, 0, 4), (3, 3, 3, 0, 0, 0)]
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rows = [(i, generate_text(i, 80), "en", "books") for i in range(100)]
    rows += [
        (100 + i, generate_text_with_symbols(i), "en", "markup") for i in range(20)
    ]
    rows += [
        (200, generate_text_with_symbols(0), "en", "books"),
        (201, generate_text_with_symbols(0), "en", "rare"),
        (202, generate_text(0, 80), "xx", "rare"),
    ]
    evaluated_df = quality.evaluate_quality(documents(spark, rows), min_group=20)
    assert_same_rows(
        evaluated_df.filter("NOT kept").select("doc_id", "broken_rules"),
        [(200, ["symbols"]), (201, ["symbols"])],
    )


def test_sketches_are_mergeable_and_use_no_python_udf(spark):
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    )
    left_sketches, right_sketches = (
        quality.build_signal_sketches(metrics_df.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    )
    assert_same_rows(
        quality.merge_sketches(left_sketches.union(right_sketches)),
        quality.build_signal_sketches(metrics_df),
    )
    assert not uses_python_udf(
        quality.apply_thresholds(metrics_df, quality.compute_thresholds(left_sketches))
    )


def test_edge_case_rows_are_filtered_on_their_own_text(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (4, "too short", "en", "web")])
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(doc_id, "own kept") for doc_id in (4, 5, 5, 6, 6, None, -(2**63))],
    )


def test_empty_table(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()
