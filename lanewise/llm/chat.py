"""Chat transcripts with tool use as canonical JSON: calls linked to results, ordered and validated. All native.

Messages are rows of ``conv_id, turn, role, text``. An ``assistant`` text may hold any number of calls, and a ``tool``
text any number of results::

    <tool_call>{"id": "b", "name": "search", "arguments": {"query": "fog"}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ["any", "JSON"]}</tool_result>

``arguments`` may also be a string that holds the JSON. A call can depend only on calls of its own or an earlier
message. Turns therefore order all dependencies but those within a message, and the topological sort never leaves one
row.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    forall,
    get,
    is_variant_null,
    least,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lanewise.llm import json_values
from lanewise.llm.json_values import (
    to_canonical_json,
    json_array,
    json_object,
    get_member,
    to_json_literal,
)
from lanewise.llm.ordering import with_global_position
from lanewise.llm.rows import let
from lanewise.operators.frames import join_aggregate, with_expensive_column
from lanewise.sources.workspace import Materializer, intermediates, materialize

MESSAGES_PER_PART = 2**14

# A body ends at the next tag of its kind outside a JSON string, or at the very next if its strings are not closed. An
# unclosed tag so costs one scan and not one per tag.
_TAG_BODY_PATTERN = (
    r"(?s)<{0}>((?:"
    + json_values.STRING_PATTERN
    + r'|[^<"\\]++|<(?!/?{0}>))*+|(?:[^<]++|<(?!/?{0}>))*+)</{0}>'
)
_CALL = _TAG_BODY_PATTERN.format("tool_call")
_RESULT = _TAG_BODY_PATTERN.format("tool_result")
# Keys are structs, because those join even where their fields are null.
_MESSAGE, _IDENTIFIER, _PLACE = (
    ["conversation", name] for name in ("message", "id", "place")
)


class _LinkedCalls(NamedTuple):
    """Calls with the ``result`` that answers them, and the results that answer no call."""

    calls: DataFrame
    orphans: DataFrame


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Per conversation: ``conv_id, part, n_parts, n_messages, n_calls, n_results, problems, valid, json``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. In the JSON, a message lists its calls in
    topological order, and their results follow it at once in that order. Nothing is left out for having a problem:

    - ``malformed_call``: no object with a string id and name and a list of ids as dependencies. Its text is kept.
    - ``duplicate_id``: an earlier call has the id, and so gets the result. ``missing_result``: no later result has it.
    - ``orphan_result``: malformed, early, repeated or without a call. It stays in its own message.
    - ``unknown_dependency``, ``cyclic_dependency``: calls on or behind a cycle come last, as they were written.
    - ``unknown_tool``, ``malformed_arguments``, or a violation such as ``required: $.city``.
    - ``lossy_value``: a call or result is malformed because a value in it could not be written back unchanged.

    A conversation has one transcript. One of more than ``messages_per_part`` messages comes in several rows, whose
    ``json`` give that transcript when they are joined in the order of ``part``; all their other columns are those of
    the whole conversation. A message of any length stays in one part.

    Equal rows count once. A null ``conv_id`` is a conversation of its own, a null turn comes first, and within a turn
    a hash of role and text decides. A null role or text is written as null. Other columns are ignored, and an empty
    table gives an empty one.
    """
    with intermediates(messages.sparkSession, "tool-calls") as keep:
        turns = keep(_deduplicate_messages(messages))
        linked = _link_calls_to_results(
            keep(_parse_tool_calls(turns, tools)),
            keep(_parse_tool_results(turns)),
            keep,
        )
        rendered = _render_messages(
            turns, _sort_calls_topologically(linked.calls), linked.orphans
        )
        return materialize(
            _assemble_conversations(
                rendered, _assign_parts(turns, messages_per_part, keep), keep
            ),
            "conversations",
        )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    rows = messages.select(
        "conv_id", col("turn").cast("long"), "role", "text"
    ).distinct()
    identity = xxhash64(to_json(struct("role", "text"))).alias("identity")
    return rows.select(
        struct("conv_id").alias("conversation"),
        struct("turn", identity).alias("message"),
        "role",
        "text",
    )


def _extract_tags(turns: DataFrame, role: str, pattern: str) -> DataFrame:
    """Each tag's ``body``, parsed as ``value``, with its ``id`` and its ``place`` in the conversation."""
    bodies = posexplode(regexp_extract_all("text", lit(pattern), 1)).alias(
        "position", "body"
    )
    tags = turns.filter(col("role") == role).select(*_MESSAGE, bodies)
    parsed = with_expensive_column(tags, "value", json_values.parse(col("body")))
    identifier = json_values.string(get_member(col("value"), "id"))
    lossy = col("value").isNull() & json_values.is_lossy(col("body"))
    return parsed.withColumns(
        {"id": identifier, "place": struct("message", "position"), "lossy": lossy}
    )


def _parse_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    value = col("value")
    given = coalesce(get_member(value, "arguments"), parse_json(lit("{}")))
    arguments = let(
        json_values.string(given),
        lambda text: when(text.isNull(), given).otherwise(json_values.parse(text)),
    )
    listed = get_member(value, "depends_on")
    is_listed = listed.isNotNull() & ~is_variant_null(listed)
    needs = json_values.array_elements(
        when(is_listed, listed).otherwise(parse_json(lit("[]")))
    )
    calls = with_expensive_column(
        _extract_tags(turns, "assistant", _CALL), "arguments", arguments
    ).withColumns(
        {
            "name": json_values.string(get_member(value, "name")),
            "depends_on": sort_array(
                array_distinct(transform(needs, json_values.string))
            ),
        }
    )

    by_schema = when(col("arguments").isNull(), array(lit("malformed_arguments")))
    for name, schema in tools.items():
        by_schema = by_schema.when(
            col("name") == name, json_values.schema_violations(col("arguments"), schema)
        )
    named = col("id").isNotNull() & col("name").isNotNull()
    well_formed = named & forall(
        "depends_on", lambda need: need.isNotNull()
    ).eqNullSafe(True)
    serialized = json_object(
        id=to_json_literal(col("id")),
        name=to_json_literal(col("name")),
        arguments=to_canonical_json(coalesce("arguments", given)),
        depends_on=when(size("depends_on") > 0, to_json("depends_on")),
    )
    problems = when(well_formed, by_schema.otherwise(array(lit("unknown_tool"))))
    lossy = col("lossy") | (
        col("arguments").isNull() & json_values.is_lossy(json_values.string(given))
    )
    return calls.select(
        *_MESSAGE,
        "place",
        when(well_formed, col("id")).alias("id"),
        when(well_formed, col("depends_on")).alias("depends_on"),
        when(well_formed, serialized)
        .otherwise(json_object(malformed=to_json_literal(col("body"))))
        .alias("json"),
        concat(
            problems.otherwise(array(lit("malformed_call"))),
            _true_condition_names(lossy_value=lossy),
        ).alias("problems"),
    )


def _parse_tool_results(turns: DataFrame) -> DataFrame:
    given = coalesce(
        to_canonical_json(get_member(col("value"), "content")), lit("null")
    )
    content = when(col("id").isNotNull(), given).otherwise(to_json_literal(col("body")))
    serialized = json_object(
        role=lit('"tool"'), tool_call_id=to_json_literal(col("id")), content=content
    )
    return _extract_tags(turns, "tool", _RESULT).select(
        *_MESSAGE, "place", "id", "lossy", serialized.alias("json")
    )


def _link_calls_to_results(
    calls: DataFrame, results: DataFrame, keep: Materializer
) -> _LinkedCalls:
    """Each id is reduced to its first call, and to the first result after that, so no join multiplies rows."""

    def hash_join(
        rows: DataFrame, one_per_key: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return rows.join(one_per_key.hint("shuffle_hash"), on, how)

    owners = keep(
        calls.filter(col("id").isNotNull())
        .groupBy(_IDENTIFIER)
        .agg(F.min("place").alias("call"))
    )
    is_timely = struct("message.turn") >= struct("call.message.turn")
    timely = hash_join(results, owners, _IDENTIFIER, "inner").filter(is_timely)
    answers = keep(
        timely.groupBy(*_IDENTIFIER, "call").agg(
            F.min(struct("place", "json")).alias("answer")
        )
    )
    orphans = hash_join(
        results, answers.select("conversation", "answer.place"), _PLACE, "left_anti"
    )

    needs = calls.select("conversation", "place", explode("depends_on").alias("id"))
    beside = when(col("call.message") == col("place.message"), col("call.position"))
    unknown = ~(col("call.message") <= col("place.message")).eqNullSafe(True)
    resolved = hash_join(needs, owners, _IDENTIFIER, "left").groupBy(_PLACE)
    waits = resolved.agg(
        collect_list(beside).alias("waits_for"), bool_or(unknown).alias("unknown")
    )

    links = hash_join(owners, answers.drop("call"), _IDENTIFIER, "left")
    links = links.select(
        "conversation",
        col("call").alias("place"),
        lit(True).alias("owns"),
        col("answer.json").alias("result"),
    )
    joined = hash_join(hash_join(calls, links, _PLACE, "left"), waits, _PLACE, "left")
    faults = _true_condition_names(
        duplicate_id=col("id").isNotNull() & col("owns").isNull(),
        missing_result=col("owns") & col("result").isNull(),
        unknown_dependency=col("unknown"),
    )
    columns = {
        "problems": concat("problems", faults),
        "waits_for": coalesce("waits_for", array()),
    }
    return _LinkedCalls(joined.withColumns(columns), orphans)


def _sort_calls_topologically(calls: DataFrame) -> DataFrame:
    """Per message, its ``calls`` by depth in the dependency graph and then as written, and their ``problems``.

    Every sweep settles the depth of the calls whose prerequisites have theirs. What stays unsettled hangs on a cycle.
    The sweeps end when one changes nothing, so they are as many as the longest chain has calls.
    """
    as_written = sort_array(
        collect_list(
            struct("place.position", "waits_for", "json", "result", "problems")
        )
    )
    listed = col("calls")
    unsettled = size("calls")

    def sweep(state: Column, _: Column) -> Column:
        def depth(waits_for: Column) -> Column:
            deepest = array_max(
                transform(waits_for, lambda position: get(state["depths"], position))
            )
            return least(coalesce(deepest + 1, lit(0)), unsettled)

        swept = let(
            transform(listed["waits_for"], depth),
            lambda new: progress(new, new == state["depths"]),
        )
        return when(state["settled"], state).otherwise(swept)

    def progress(depths: Column, settled: Column) -> Column:
        return struct(depths.alias("depths"), settled.alias("settled"))

    depths = aggregate(
        listed, progress(array_repeat(unsettled, unsettled), lit(False)), sweep
    )["depths"]
    ranked = sort_array(
        zip_with(
            depths,
            listed,
            lambda depth, call: struct(depth.alias("depth"), call.alias("call")),
        )
    )
    ordered = with_expensive_column(
        calls.groupBy(_MESSAGE).agg(as_written.alias("calls")), "ranked", ranked
    )
    cyclic = _true_condition_names(
        cyclic_dependency=array_max("ranked.depth") == unsettled
    )
    problems = concat(flatten("calls.problems"), cyclic)
    return ordered.select(
        *_MESSAGE, col("ranked.call").alias("calls"), problems.alias("problems")
    )


def _render_messages(
    turns: DataFrame, ordered: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Per message, the JSON ``entries`` that take its place: itself, then the results that belong behind it."""
    strays = orphans.groupBy(_MESSAGE).agg(
        sort_array(collect_list(struct("place", "json")))["json"].alias("strays"),
        bool_or("lossy").alias("lossy"),
    )
    joined = turns.join(ordered, _MESSAGE, "left").join(strays, _MESSAGE, "left")

    role, null = col("role"), lit("null")
    had_results = (role == "tool") & col("text").rlike(_RESULT)
    untagged = when(col("calls").isNotNull(), regexp_replace("text", _CALL, ""))
    untagged = untagged.when(had_results, regexp_replace("text", _RESULT, ""))
    content = coalesce(btrim(untagged, lit(" \t\r\n")), "text")
    own = json_object(
        role=coalesce(to_json_literal(role), null),
        content=coalesce(to_json_literal(content), null),
        tool_calls=json_array(col("calls.json")),
    )
    emptied = (had_results & (content == "")).eqNullSafe(True)
    answers = coalesce(array_compact("calls.result"), array())
    entries = concat(
        array_compact(array(when(~emptied, own))), answers, coalesce("strays", array())
    )
    of_results = _true_condition_names(
        orphan_result=col("strays").isNotNull(), lossy_value=col("lossy")
    )
    problems = concat(coalesce("problems", array()), of_results)
    return joined.select(
        *_MESSAGE,
        entries.alias("entries"),
        coalesce(array_size("calls"), lit(0)).alias("n_calls"),
        size(answers).alias("n_results"),
        problems.alias("problems"),
    )


def _assign_parts(
    turns: DataFrame, messages_per_part: int, keep: Materializer
) -> DataFrame:
    """The ``part`` of each message of the conversations that have several. They are numbered by many tasks."""
    long = (
        turns.groupBy("conversation").count().filter(col("count") > messages_per_part)
    )
    placed = with_global_position(
        keep(
            join_aggregate(turns.select(_MESSAGE), long, ["conversation"], "left_semi")
        ),
        keep,
        *_MESSAGE,
    )
    firsts = placed.groupBy("conversation").agg(F.min("position").alias("first"))
    part = floor((col("position") - col("first")) / messages_per_part).alias("part")
    return keep(
        join_aggregate(placed, firsts, ["conversation"]).select(*_MESSAGE, part)
    )


def _assemble_conversations(
    rendered: DataFrame, later_parts: DataFrame, keep: Materializer
) -> DataFrame:
    def totals(*counts: str) -> list[Column]:
        problems = sort_array(array_distinct(flatten(collect_set("problems"))))
        return [
            *(F.sum(name).alias(name) for name in counts),
            problems.alias("problems"),
        ]

    counts = ["n_messages", "n_calls", "n_results"]
    part = col("part")
    messages = rendered.withColumn("n_messages", size("entries")).join(
        later_parts, _MESSAGE, "left"
    )
    in_order = flatten(
        sort_array(collect_list(struct("message", "entries")))["entries"]
    )
    parts = messages.groupBy("conversation", "part").agg(
        *totals(*counts), array_join(in_order, ",").alias("entries")
    )
    parts = keep(parts)

    bounds = count("*").alias("n_parts"), F.min(
        when(col("n_messages") > 0, part)
    ).alias("first_filled")
    wholes = (
        parts.filter(part.isNotNull())
        .groupBy("conversation")
        .agg(*bounds, *totals(*counts))
    )
    joined = join_aggregate(
        parts,
        wholes.select("conversation", struct("*").alias("whole")),
        ["conversation"],
        "left",
    )
    n_parts = coalesce("whole.n_parts", lit(1))
    number = zeroifnull(part)
    text = concat_ws(
        "",
        when(number == 0, '{"messages":['),
        when((part > col("whole.first_filled")) & (col("n_messages") > 0), ","),
        "entries",
        when(number == n_parts - 1, "]}"),
    )
    of_whole = {
        name: coalesce(col("whole")[name], name) for name in (*counts, "problems")
    }
    return joined.select(
        "conversation.conv_id",
        number.alias("part"),
        n_parts.alias("n_parts"),
        *(value.alias(name) for name, value in of_whole.items()),
        (size(of_whole["problems"]) == 0).alias("valid"),
        text.alias("json"),
    )


def _true_condition_names(**conditions: Column) -> Column:
    """The names of the conditions that hold."""
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )
