"""Evaluate sequential recurrences in parallel chunks using rank convergence (Maleki, Musuvathi and Mytkowicz, 2014).

Each chunk's initial state is the result of the preceding chunk. All chunks first run speculatively from a guess, and
are then rerun from their predecessor's result until no result changes. Recurrences such as Viterbi quickly become
independent of their initial state, so one fix-up pass is nearly always enough.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, floor, lit, when

from lanewise.llm.rows import repartition_and_sort
from lanewise.sources.workspace import Materializer

FORWARD, BACKWARD = 1, -1
# Each fix-up pass can propagate a correction this many times as far as the previous pass.
_GROWTH_FACTOR = 8

RunChunk = Callable[[dict, Any], Any]


def converge(
    chunks: DataFrame, guess: Column, run: RunChunk, direction: int, keep: Materializer
) -> DataFrame:
    """Add a ``given`` column to ``chunks`` with the initial state each chunk would receive in a sequential run.

    Chunks must be numbered consecutively in ``chunk``. ``run(chunk, state)`` returns a chunk's result for an initial
    state. During a fix-up, the chunk still holds the ``given`` and ``result`` of its previous run, so ``run`` can exit
    early once the two runs agree. The first chunk in the ``direction`` of the recurrence keeps ``guess``.

    Some runs of chunks never become independent of their initial state. To keep the number of passes logarithmic, each
    pass propagates results within larger blocks of chunks. A task holds one batch of chunks in memory at a time.
    """
    df = chunks.withColumns(
        {"given": guess, "result": when(lit(False), guess), "changed": lit(False)}
    )
    df, block_size = (
        df.mapInArrow(partial(_run_speculatively, run), df.schema.toNullable()),
        1,
    )
    while True:
        block_size *= _GROWTH_FACTOR
        block, successor_block = (
            floor((col("chunk") + step) / block_size) for step in (0, direction)
        )
        # Replicate the last chunk of each block into the next block, which starts from its result.
        replicated = df.withColumn(
            "stretch", explode(array_distinct(array(block, successor_block)))
        )
        sorted_chunks = repartition_and_sort(
            replicated, "stretch", col("chunk") * direction
        )
        corrected = sorted_chunks.mapInArrow(
            partial(_fix_up_chunks, run), sorted_chunks.schema
        )
        df = keep(corrected.filter(col("stretch") == block).drop("stretch"))
        if df.filter("changed").isEmpty():
            return df.drop("result", "changed")


def _run_speculatively(
    run: RunChunk, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            chunk | {"result": run(chunk, chunk["given"])}
            for chunk in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, batch.schema)


def _fix_up_chunks(
    run: RunChunk, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_block = incoming_state = None
    for batch in batches:
        chunks = batch.to_pylist()
        for chunk in chunks:
            old_result = chunk["result"]
            if chunk["stretch"] == current_block and chunk["given"] != incoming_state:
                chunk.update(result=run(chunk, incoming_state), given=incoming_state)
            chunk["changed"] = chunk["result"] != old_result
            current_block = chunk["stretch"]
            incoming_state = chunk["result"]
        yield pa.RecordBatch.from_pylist(chunks, batch.schema)
