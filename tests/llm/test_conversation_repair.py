"""Tests for conversation repair. All chat turns are synthetic and deliberately corrupted."""

import hashlib
import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lanewise.llm.conversation_repair import (
    build_audit_trails,
    count_faults,
    repair_conversations,
    repaired_conversations,
    repaired_messages,
)
from lanewise.llm.ordering import range_partition_and_sort
from lanewise.llm.rank_convergence import BACKWARD, converge
from lanewise.llm.turn_edits import EditCosts
from lanewise.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns
from tests.llm.plain_repair import reference_repair_reports

MESSAGES_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
EDGE_CASE_MESSAGES = [
    (None, 0, "user", "Who am I?"),
    (None, 1, "assistant", "Nobody."),
    (-1, None, None, None),
    (-2, 0, "system", "Only rules."),
    (-3, 5, "user", "A long one. " * 200_000),
    (-3, 2**40, "agent", "日本語。😀!\x0b\n"),
    (-3, 2**40, "", " "),
]


def generate_messages(seed: int, n_conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 3, 40]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in range(n_conversations)
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30]))
        for texts in [
            [f"Line {turn}."] * 6
            + [f"Cut {turn}", f"So {turn}? \n", "Again!", " \t", "", None]
        ]
    ]


def collect_repair_reports(edits_df) -> list[tuple]:
    audit_trails = {
        conv_id: fields for conv_id, *fields in build_audit_trails(edits_df).collect()
    }
    return [
        (*row, *audit_trails[row.conv_id]) for row in count_faults(edits_df).collect()
    ]


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi."),
        (1, 5, "user", "And then"),
        (1, 6, "assistant", " "),
    ]
    edits_df = repair_conversations(table(spark, MESSAGES_SCHEMA, rows))
    assert [row[:-1] for row in collect_repair_reports(edits_df)] == [
        (1, 2, 1, 1, 1, 3, 7, "KKDRDD")
    ]
    repaired_rows = (
        repaired_messages(edits_df)
        .orderBy("position", "step")
        .select("role", "text")
        .collect()
    )
    assert repaired_rows == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi."),
    ]


@pytest.mark.parametrize(
    ("costs", "chunk_messages"),
    [(EditCosts(), 3), (EditCosts(0, 3, 4, 1, 2), 1), (EditCosts(1, 2, 2, 1, 0), 1024)],
)
def test_repairs_match_exhaustive_edit_script_search(spark, costs, chunk_messages):
    rows = [*EDGE_CASE_MESSAGES, *generate_messages(chunk_messages, 300)]
    messages_df = with_clashing_columns(
        table(spark, MESSAGES_SCHEMA, rows)
    ).withColumns({"position": lit(0), "kind": lit(0)})
    expected = reference_repair_reports(rows, costs)
    assert_same_rows(
        collect_repair_reports(
            repair_conversations(messages_df, costs, chunk_messages)
        ),
        expected,
    )
    assert any("I" in report[-2] for report in expected) == (costs != EditCosts())


def test_repaired_conversations_have_consecutive_turns_and_match_min_cost_repair(
    large_network_spark,
):
    rows = [*EDGE_CASE_MESSAGES, *generate_messages(7, 100)]
    costs = EditCosts(0, 3, 4, 1, 2)
    edits_df = repair_conversations(
        table(large_network_spark, MESSAGES_SCHEMA, rows), costs
    )
    repaired_rows = repaired_conversations(edits_df).orderBy("turn").collect()
    for conv_id, *_, digest in reference_repair_reports(rows, costs):
        conv_rows = [row for row in repaired_rows if row.conv_id == conv_id]
        assert [row.turn for row in conv_rows] == list(range(len(conv_rows)))
        assert (
            hashlib.sha256(
                "\n".join(f"{row.role}:{row.text}" for row in conv_rows).encode()
            ).hexdigest()
            == digest
        )
    assert repaired_conversations(edits_df.limit(0)).isEmpty()


def test_non_converging_single_role_conversation_matches_reference(spark):
    rows = [(1, turn, "user", f"Line {turn}.") for turn in range(601)]
    assert_same_rows(
        collect_repair_reports(
            repair_conversations(table(spark, MESSAGES_SCHEMA, rows), chunk_messages=5)
        ),
        reference_repair_reports(rows),
    )


def test_pass_count_is_logarithmic_in_dependency_chain_length(spark):
    passes = []

    def materialize_pass(df):
        passes.append(materialize(df, "pass"))
        return passes[-1]

    run_converge = partial(
        converge,
        spark.range(500).toDF("chunk"),
        lit(0),
        direction=BACKWARD,
        keep=materialize_pass,
    )
    assert_same_rows(
        run_converge(lambda chunk, value: value + 1),
        [(chunk, 499 - chunk) for chunk in range(500)],
    )
    assert len(passes) == 4
    assert_same_rows(
        run_converge(lambda chunk, _: chunk["chunk"]),
        [(chunk, (chunk + 1) % 500) for chunk in range(500)],
    )
    assert len(passes) == 5


def test_large_conversation_is_split_across_partitions(spark):
    messages_df = spark.range(80_000).select(
        lit(1).alias("conv_id"), col("id").alias("turn")
    )
    assert (
        max(
            n
            for _, n in range_partition_and_sort(messages_df, "conv_id", "turn")
            .groupBy("range")
            .count()
            .collect()
        )
        < 20_000
    )


def test_empty_table_produces_no_edits(spark):
    assert (
        collect_repair_reports(repair_conversations(table(spark, MESSAGES_SCHEMA, [])))
        == []
    )


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion must cost"):
        EditCosts(insert=0)
