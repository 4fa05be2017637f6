"""Minimum-cost repair of conversations into an optional system message followed by alternating user/assistant turns.

Messages are globally sorted and split into fixed-size chunks regardless of conversation boundaries, so skew in
conversation size does not matter. ``rank_convergence`` propagates the backward costs, and then the traced states,
across chunks. That step processes only one byte per message.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    char,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    left,
    lit,
    right,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from lanewise.llm import arrays
from lanewise.llm.ordering import with_global_position
from lanewise.llm.rank_convergence import BACKWARD, FORWARD, converge
from lanewise.llm.rows import repartition_and_sort, text_or_empty, use_zstd_compression
from lanewise.llm.turn_edits import (
    CLOSING,
    MUST_GO,
    NO_ROLE,
    ROLES,
    TRUNCATED,
    EditCosts,
    Trellis,
)
from lanewise.operators.frames import join_aggregate, prevent_broadcast
from lanewise.sources.workspace import Materializer, intermediates, materialize

CHUNK_MESSAGES = 1024
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_EDIT_COLUMN_TYPES = {
    "position": "long",
    "step": "long",
    "edit": "string",
    "new_role": "string",
    "cost": "long",
}


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_messages: int = CHUNK_MESSAGES,
) -> DataFrame:
    """Return the edits that repair a table of ``conv_id, turn, role, text``, one row per message or insertion.

    Edits are ordered by ``position``, then ``step``. ``edit`` is K (keep), R (change the role), D (delete) or I (insert
    an empty message). Each edit has a ``cost`` and a ``repaired_role``, which is null for D. Ties between equal-cost
    repairs are broken by the lexicographic order of their edit codes. Roles are identified by their first letter.

    ``fault`` is the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier message in the
    conversation) and ``truncated`` (no sentence-ending punctuation). Blank and duplicate messages are always deleted.
    ``illegal`` flags an invalid role transition to the next message, and ``gap`` counts the turn numbers missing before
    the next message.

    Null turns sort first, and ties within a turn are broken by role and text. A null text is blank, a null role is
    unrecognized, and null ids form one conversation. Repeated rows count as duplicates. Texts are compared by SHA-256
    regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    spark = messages.sparkSession
    trellis = Trellis(costs)
    projected = messages.select("conv_id", col("turn").cast("long"), "role", "text")
    with intermediates(spark, "conversation-repair") as keep, use_zstd_compression(
        spark
    ):
        ordered = with_global_position(projected, keep, *projected.columns)
        diagnostics = keep(_detect_faults(ordered, keep))
        chunks = _build_chunks(diagnostics, chunk_messages)
        with_costs = converge(
            chunks,
            lit([0] * len(ROLES)).cast("array<long>"),
            trellis.costs_before,
            BACKWARD,
            keep,
        )
        with_costs = with_costs.withColumnRenamed("given", "costs_after")
        with_states = converge(
            with_costs, lit(NO_ROLE), trellis.state_after, FORWARD, keep
        )
        schema = ", ".join(map(" ".join, _EDIT_COLUMN_TYPES.items()))
        edits = with_states.mapInArrow(
            partial(_list_edits, trellis, chunk_messages), schema
        )
        joined = ordered.join(prevent_broadcast(diagnostics), "position").join(
            prevent_broadcast(edits), "position"
        )
        return materialize(_apply_edits(joined), "conversation-edits")


def repaired_messages(edits: DataFrame) -> DataFrame:
    """Return the repaired messages as ``conv_id, position, step, role, text``."""
    remaining = edits.filter(col("edit") != "D")
    return remaining.select(
        "conv_id", "position", "step", col("repaired_role").alias("role"), "text"
    )


def repaired_conversations(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations in the input schema, ``conv_id, turn, role, text``.

    Turns are renumbered consecutively from 0 by subtracting the conversation's start position from each message's
    global position, which avoids collecting a conversation in a single task. Null ids form one conversation, and a
    conversation whose messages were all deleted produces no rows.
    """
    messages = repaired_messages(edits).withColumnRenamed("position", "origin")
    with intermediates(edits.sparkSession, "repaired-turns") as keep:
        # Wrap the id in a struct to make the join key null-safe.
        numbered = with_global_position(messages, keep, "origin", "step").withColumn(
            "conversation", struct("conv_id")
        )
        start_positions = numbered.groupBy("conversation").agg(
            F.min("position").alias("first")
        )
        turn = (col("position") - col("first")).alias("turn")
        renumbered = join_aggregate(numbered, start_positions, ["conversation"]).select(
            "conv_id", turn, "role", "text"
        )
        return materialize(renumbered, "repaired-conversations")


def count_faults(edits: DataFrame) -> DataFrame:
    """Return per-conversation totals of ``gaps``, each of the :data:`FAULTS`, ``illegal`` transitions and ``cost``."""
    return edits.groupBy("conv_id").agg(
        F.sum("gap").try_cast("long").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def build_audit_trails(edits: DataFrame) -> DataFrame:
    """Return each conversation's edit codes as ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    Hashing is sequential, so each conversation is streamed through a single task. Only its edit codes are buffered.
    """
    line = concat("repaired_role", lit(":"), "text").cast("binary").alias("line")
    sorted_edits = repartition_and_sort(
        edits.select("conv_id", "position", "step", "edit", line),
        "conv_id",
        "position",
        "step",
    )
    schema = (
        f"conv_id {dict(edits.dtypes)['conv_id']}, audit string, repaired_sha256 string"
    )
    return sorted_edits.drop("position", "step").mapInArrow(_audit_batches, schema)


def _detect_faults(ordered: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``position, fault, illegal, gap`` and the encoded ``kind`` (role plus flags) for each message."""
    trimmed = btrim(text_or_empty(), lit(_WHITE_SPACE))
    feature_cols = {
        "digest": unhex(sha2("text", 256)),
        "ending": right(trimmed, lit(1)),
        "initial": left(text_or_empty("role"), lit(1)),
    }
    features = keep(ordered.withColumns(feature_cols).drop("text"))
    first_seen = features.groupBy("conv_id", "role", "digest").agg(
        F.min("position").alias("position")
    )
    first_seen = first_seen.select("position", lit(True).alias("is_first"))
    next_rows = features.select(
        col("position") - 1, struct("conv_id", "turn", "initial")
    ).toDF("position", "next")
    joined = features.join(prevent_broadcast(first_seen), "position", "left").join(
        prevent_broadcast(next_rows), "position", "left"
    )

    has_next = col("next").isNotNull() & col("next.conv_id").eqNullSafe(col("conv_id"))
    fault = (
        when(col("ending") == "", "blank")
        .when(col("is_first").isNull(), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    role_index = zeroifnull(
        array_position(lit([name[0] for name in ROLES[1:]]), col("initial"))
    )
    flags = (
        when(fault == "truncated", TRUNCATED)
        .when(fault.isNotNull(), MUST_GO)
        .otherwise(0)
    )
    turn_gap = when(has_next, col("next.turn").cast("decimal(20, 0)") - col("turn") - 1)
    return joined.select(
        "position",
        fault.alias("fault"),
        (
            has_next & ~concat("initial", "next.initial").isin(*_VALID_ROLE_TRANSITIONS)
        ).alias("illegal"),
        greatest(turn_gap, lit(0)).alias("gap"),
        (role_index + flags + when(has_next, 0).otherwise(CLOSING)).alias("kind"),
    )


def _build_chunks(diagnostics: DataFrame, chunk_messages: int) -> DataFrame:
    """Group messages into rows of ``chunk, kinds``, encoding each message as one byte."""
    sorted_kinds = sort_array(
        collect_list(struct("position", char("kind").alias("kind")))
    )
    by_chunk = diagnostics.groupBy(
        floor(col("position") / chunk_messages).alias("chunk")
    )
    return by_chunk.agg(
        array_join(sorted_kinds["kind"], "").cast("binary").alias("kinds")
    )


def _list_edits(
    trellis: Trellis, chunk_messages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: dtype.replace("long", "int64")
            for name, dtype in _EDIT_COLUMN_TYPES.items()
        }
    )
    for batch in batches:
        for chunk in batch.to_pylist():
            rows = [
                (position, step, edit.initial, ROLES[edit.state], edit.cost)
                for position, edits in enumerate(
                    trellis.trace(chunk, chunk["given"]),
                    chunk["chunk"] * chunk_messages,
                )
                for step, edit in enumerate(edits)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)


def _apply_edits(joined: DataFrame) -> DataFrame:
    edit = col("edit")

    def mask_inserted(name: str, default: object = None) -> Column:
        return when(edit != "I", col(name)).otherwise(default).alias(name)

    repaired_role = (
        when(edit == "K", col("role"))
        .when(edit != "D", col("new_role"))
        .alias("repaired_role")
    )
    message_cols = [
        mask_inserted("turn"),
        mask_inserted("role"),
        mask_inserted("text", ""),
    ]
    diagnostic_cols = [
        mask_inserted("fault"),
        mask_inserted("illegal", False),
        mask_inserted("gap", 0),
    ]
    return joined.select(
        "conv_id",
        "position",
        "step",
        "edit",
        "cost",
        repaired_role,
        *message_cols,
        *diagnostic_cols,
    )


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_types = {
        "conv_id": None,
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }

    def iter_edits() -> Iterator[tuple]:
        for batch in arrays.rebatch_by_bytes(batches, 2**22, "line"):
            column_types["conv_id"] = batch["conv_id"].type
            yield from zip(*(column.to_pylist() for column in batch.columns))

    audit_trails = (
        (conv_id, *_compute_audit_trail(edits))
        for conv_id, edits in groupby(iter_edits(), itemgetter(0))
    )
    while rows := list(islice(audit_trails, 10_000)):
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(column_types))


def _compute_audit_trail(edits: Iterable[tuple]) -> tuple[str, str]:
    edit_codes = bytearray()
    digest = hashlib.sha256()
    separator = b""
    for _, edit_code, line in edits:
        edit_codes.append(ord(edit_code))
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
    return edit_codes.decode(), digest.hexdigest()
