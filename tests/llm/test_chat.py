"""Tests for conversation formatting. All chat turns are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, sort_array

from lanewise.llm import json_values
from lanewise.llm.chat import format_conversations
from tests.llm.corpus import (
    generate_text,
    load_sample_table,
    table,
    with_clashing_columns,
)

MESSAGES_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
ROUTE_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "città": {"type": "string", "minLength": 2, "pattern": "^[A-ZÉ]"},
        "mode": {"enum": ["vélo", 2.0, None]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "required": ["km"],
                "properties": {"km": {"type": "integer", "exclusiveMinimum": 0}},
            },
        },
    },
    "required": ["città"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"route": ROUTE_TOOL_SCHEMA, "ping": {"type": "object"}}


def call(call_id, *dependencies, name="ping", **extra_fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': dependencies} | extra_fields)}</tool_call>"


def result(call_id, content="ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def formatted(spark, rows, **options) -> list:
    messages_df = with_clashing_columns(
        table(spark, MESSAGES_SCHEMA, rows)
    ).withColumns({"id": lit(0), "json": lit(0)})
    return (
        format_conversations(messages_df, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_canonical_json_is_unique_and_locale_independent(spark):
    value = {
        "é": ["ü\n😀", {"z": 1, "y": None}],
        "z": "50% + \\u00e9 \x7f",
        "a b": True,
        "": 1.5,
        "😀": {},
        "\uffee": [],
    }
    variants = [
        json.dumps(value, indent=2),
        json.dumps(value, ensure_ascii=False).replace("1.5", "1.500"),
    ]
    malformed = ["{} junk", "{},{}", '{"a": 1', "", "é", "[" * 5000, None]
    texts_df = table(
        spark, {"text": pa.string()}, [(text,) for text in variants + malformed]
    )
    actual = texts_df.select(
        json_values.to_canonical_json(json_values.parse(col("text")))
    ).collect()
    assert [text for (text,) in actual] == [canonical(value)] * 2 + [None] * len(
        malformed
    )


def test_canonical_json_normalizes_numbers_and_flags_lossy_values(spark):
    variants_by_form = {
        "100": ["100", "1e2", "100.0", "0.1E+3", "1" + "0" * 50 + "e-48"],
        "0": ["-0", "0.0", "0e7", "-0.0e-999"],
        "-0.00125": ["-125e-5", "-0.001250"],
        "12345678901234567890.5": ["123456789012345678905e-1"],
        "1.0E60": ["1e60", "1" + "0" * 60],
        '["1e400",true,"😀","\\\\ud83d",20]': [
            '["1e400", true, "\\ud83d\\uDE00", "\\\\ud83d", 2e1]'
        ],
        None: ["01e2", "1e", "1.e2"],
    }
    lossy = [
        "1e400",
        "[1e-400]",
        "1e99999999999",
        "0." + "1" * 40,
        '"\\ud83d"',
        '{"a\\ude00": 1}',
    ]
    texts_df = table(
        spark,
        {"text": pa.string()},
        [
            (text,)
            for variants in [*variants_by_form.values(), lossy]
            for text in variants
        ],
    )
    actual_df = texts_df.select(
        json_values.to_canonical_json(json_values.parse(col("text"))),
        json_values.is_lossy(col("text")),
    )
    expected = [
        (canonical_form, False)
        for canonical_form, variants in variants_by_form.items()
        for _ in variants
    ]
    assert actual_df.collect() == expected + [(None, True)] * len(lossy)


def test_validates_arguments_against_schema(spark):
    cases = [
        ({"città": "Évian", "mode": "vélo", "stops": [{"km": 3.0}]}, []),
        ({"città": "Ab", "mode": 2}, []),
        ({}, ["required: $.città"]),
        ([], ["type: $"]),
        ({"città": 7, "über": 1}, ["additionalProperties: $.über", "type: $.città"]),
        (
            {"città": "é", "mode": "velo"},
            ["enum: $.mode", "minLength: $.città", "pattern: $.città"],
        ),
        (
            {"città": "Ab", "stops": [{"km": 0}, {}]},
            ["exclusiveMinimum: $.stops[].km", "required: $.stops[].km"],
        ),
        (
            {"città": "Ab", "stops": [{"km": 1.5}, {"km": "1"}, 3]},
            ["maxItems: $.stops", "type: $.stops[].km"],
        ),
    ]
    texts_df = table(
        spark,
        {"text": pa.string()},
        [(json.dumps(arguments),) for arguments, _ in cases],
    )
    parsed_df = texts_df.select(json_values.parse(col("text")).alias("value"))
    actual = parsed_df.select(
        sort_array(json_values.schema_violations(col("value"), ROUTE_TOOL_SCHEMA))
    ).collect()
    assert [violations for (violations,) in actual] == [
        violations for _, violations in cases
    ]
    with pytest.raises(ValueError, match="oneOf"):
        json_values.schema_violations(col("value"), {"oneOf": []})


def test_results_follow_their_calls_in_dependency_order(spark):
    calls = (
        call("b", "a", name="route", arguments='{"mode": null, "città": "Éze"}')
        + " Let me see.\n"
        + call("a")
    )
    rows = [
        (1, 0, "user", 'Say "hi"'),
        (1, 1, "assistant", calls),
        (1, 2, "tool", result("b", {"z": 1, "a": "é"})),
    ]
    (conversation,) = formatted(
        spark, [*rows, (1, 3, "user", "Well?"), (1, 4, "tool", result("a"))]
    )
    route_call = {
        "id": "b",
        "name": "route",
        "arguments": {"città": "Éze", "mode": None},
        "depends_on": ["a"],
    }
    messages = [
        {"role": "user", "content": 'Say "hi"'},
        {
            "role": "assistant",
            "content": "Let me see.",
            "tool_calls": [{"id": "a", "name": "ping", "arguments": {}}, route_call],
        },
        {"role": "tool", "tool_call_id": "a", "content": "ok"},
        {"role": "tool", "tool_call_id": "b", "content": {"a": "é", "z": 1}},
        {"role": "user", "content": "Well?"},
    ]
    assert tuple(conversation) == (
        1,
        0,
        1,
        5,
        2,
        2,
        [],
        True,
        canonical({"messages": messages}),
    )


def test_call_order_matches_reference_topological_sort(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(30):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 25))]
        dependencies = {
            call_id: rng.sample(call_ids[:i], min(i, rng.randint(0, 3)))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            (
                conv_id,
                0,
                "assistant",
                "".join(call(call_id, *dependencies[call_id]) for call_id in call_ids),
            )
        )
        sorter = TopologicalSorter(dependencies)
        order = []
        sorter.prepare()
        while ready := sorted(sorter.get_ready(), key=call_ids.index):
            order += ready
            sorter.done(*ready)
        expected.append(order)
    actual_calls = [
        json.loads(row.json)["messages"][0]["tool_calls"]
        for row in formatted(spark, rows)
    ]
    assert [
        [tool_call["id"] for tool_call in calls] for calls in actual_calls
    ] == expected


def test_transcripts_match_reference_for_any_starting_turn(spark):
    rng, rows, expected = random.Random(1), [], []
    contents = ["ok", 7, None, {"b": [1.5], "a": 'x </tool_result> "<tool_call>" é'}]
    for conv_id in range(40):
        turn = rng.choice([0, 1023, 2**14 - 1, -5])
        messages = []
        for exchange in range(rng.randint(1, 3)):
            payloads = {
                f"{exchange}-{i}": rng.choice(contents)
                for i in range(rng.randint(1, 4))
            }
            calls = "".join(
                call(call_id, arguments={"x": value}, depends_on=None)
                for call_id, value in payloads.items()
            )
            results = "".join(
                result(*pair)
                for pair in rng.sample(list(payloads.items()), len(payloads))
            )
            rows += [
                (conv_id, turn, "assistant", f"So. {calls}"),
                (conv_id, turn + 1, "tool", results),
            ]
            tool_calls = [
                {"id": call_id, "name": "ping", "arguments": {"x": value}}
                for call_id, value in payloads.items()
            ]
            messages.append(
                {"role": "assistant", "content": "So.", "tool_calls": tool_calls}
            )
            messages += [
                {"role": "tool", "tool_call_id": call_id, "content": value}
                for call_id, value in payloads.items()
            ]
            turn += 2
        expected.append((True, canonical({"messages": messages})))
    assert [(row.valid, row.json) for row in formatted(spark, rows)] == expected


def test_reports_validation_errors_without_dropping_messages(large_network_spark):
    cases = [
        (
            ["cyclic_dependency"],
            4,
            [
                call("a", "b") + call("b", "a") + call("c"),
                result("a") + result("b") + result("c"),
            ],
        ),
        (
            ["unknown_dependency"],
            4,
            [call("a", "b"), result("a"), call("b", "a"), result("b")],
        ),
        (
            ["duplicate_id", "orphan_result"],
            4,
            [call("a"), result("a"), call("a"), result("a")],
        ),
        (["missing_result", "orphan_result"], 3, ["", result("a"), call("a")]),
        (
            ["malformed_call", "orphan_result"],
            2,
            ["<tool_call>{</tool_call>" + call(7), "<tool_result>]</tool_result>"],
        ),
        (
            ["lossy_value", "malformed_call"],
            1,
            [call("a", arguments={"name": "\ud83d"})],
        ),
        (
            ["lossy_value", "malformed_arguments"],
            2,
            [call("a", arguments="[1e400]"), result("a")],
        ),
        (
            ["lossy_value", "missing_result", "orphan_result"],
            2,
            [call("a"), result("a", "\ud83d")],
        ),
        (
            ["malformed_call"],
            2,
            ['<tool_call>{"id</tool_call>' + call("a"), result("a")],
        ),
        (["unknown_tool"], 2, [call("a", name="nope"), result("a")]),
        (["malformed_arguments"], 2, [call("a", arguments="{"), result("a")]),
        (["required: $.città"], 3, [call("a", name="route"), "aside " + result("a")]),
    ]
    roles = ["assistant", "tool"] * 2
    rows = [
        (conv_id, turn, roles[turn], text)
        for conv_id, case in enumerate(cases)
        for turn, text in enumerate(case[2])
    ]
    conversations = formatted(large_network_spark, rows)
    assert [(row.problems, row.n_messages, row.valid) for row in conversations] == [
        (*case[:2], False) for case in cases
    ]
    assert all(row.json == canonical(json.loads(row.json)) for row in conversations)


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    long_text = "<tool_call>" * 20_000 + generate_text(0, 100_000)
    rows = [
        (None, None, "assistant", call("a")),
        (None, 0, "tool", result("a")),
        (1, 0, None, None),
        (1, 0, None, None),
    ]
    rows += [
        (1, 1, "assistant", long_text),
        (2, 0, "assistant", call("a")),
        (2, 9, "tool", result("a")),
        (2, 8, "user", ""),
    ]
    rows += [(3, 0, "user", str(i)) for i in range(6)]
    parts = formatted(spark, rows, messages_per_part=4)
    assert all(part.valid for part in parts)
    assert [(part.part, part.n_parts, part.n_messages) for part in parts[-3:]] == [
        (0, 1, 3),
        (0, 2, 6),
        (1, 2, 6),
    ]
    unsplit_json = {row.conv_id: row.json for row in formatted(spark, rows)}
    assert unsplit_json == {
        conv_id: "".join(part.json for part in parts if part.conv_id == conv_id)
        for conv_id in unsplit_json
    }
    messages_by_conv = {
        conv_id: [
            (message["role"], message["content"])
            for message in json.loads(text)["messages"]
        ]
        for conv_id, text in unsplit_json.items()
    }
    assert (
        messages_by_conv[None]
        == messages_by_conv[2][:2]
        == [("assistant", ""), ("tool", "ok")]
    )
    assert messages_by_conv[1] == [(None, None), ("assistant", long_text)]
    assert sorted(messages_by_conv[3]) == [("user", str(i)) for i in range(6)]


def test_preserves_all_turns_in_conversations_without_tool_calls(spark):
    rows = sorted(tuple(row.values()) for row in load_sample_table("conversations"))
    turns = [
        (row.conv_id, message["role"], message["content"])
        for row in formatted(spark, rows)
        for message in json.loads(row.json)["messages"]
    ]
    assert turns == [(conv_id, role, text) for conv_id, _, role, text in rows]


def test_empty_table(spark):
    assert formatted(spark, []) == []
