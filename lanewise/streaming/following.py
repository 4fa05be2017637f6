"""Consume a table as a stream, processing each row exactly once even with concurrent compaction."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.sources.compaction import list_data_files, finish_pending_compactions
from lanewise.sources.files import Location
from lanewise.sources.followers import SOURCE_FILE_COLUMN, TableConsumer
from lanewise.sources.tables import Table
from lanewise.streaming.running import StreamConfig


def consume_table(
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    run: StreamConfig,
    name: str,
    **extra_columns: Column,
) -> StreamingQuery:
    """Call ``write_batch(batch, load_id)`` with the rows appended to a table, plus any ``extra_columns``.

    A batch's files may be compacted as soon as ``write_batch`` returns, so it must skip any ``load_id`` that it has
    already written. Do not start a stream for the first time while a compaction is running.
    """
    consumer = get_consumer(table, run, name)
    if not consumer.is_registered():
        finish_pending_compactions(table)
        consumer.register(list_data_files(table.partitions()))

    def write_and_acknowledge(batch: DataFrame, load_id: str) -> None:
        # No need to cache: the files are retained until acknowledged, and are much smaller than a cached copy.
        write_batch(batch.drop(SOURCE_FILE_COLUMN), load_id)
        consumer.sign_for(batch)

    return run.start(
        consumer.stream().withColumns(extra_columns), write_and_acknowledge, name
    )


def get_consumer(table: Table, run: StreamConfig, name: str) -> TableConsumer:
    """Return a stream's consumer. Its ID is stored in the checkpoint, so a fresh checkpoint creates a new consumer."""
    id_file = Location(table.spark, f"{run.checkpoint}/{name}/follower")
    if not id_file.exists():
        id_file.write_text(f"{name}-{uuid.uuid4().hex}")
    return TableConsumer(table, id_file.read_text())
