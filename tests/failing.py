"""Fault injection helpers that simulate a process crash partway through a job."""

import itertools
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lanewise.sources.files import Location
from lanewise.sources.followers import TableConsumer
from lanewise.sources.journal import LoadJournal
from lanewise.sources.tables import Table


@contextmanager
def stopped_after_write(number: int, to: str = ""):
    """Inject and expect a failure right after the ``number``-th write to a table whose path ends with ``to``."""
    write_counter = itertools.count(1)

    def inject_failure(original_write, get_path):
        def failing_write(*args, **kwargs):
            original_write(*args, **kwargs)
            if get_path(args).endswith(to) and next(write_counter) >= number:
                raise RuntimeError("stopped by the test")

        return failing_write

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            Table,
            "replace_partitions",
            inject_failure(Table.replace_partitions, lambda args: args[0].path),
        )
        patch.setattr(
            LoadJournal,
            "publish",
            inject_failure(LoadJournal.publish, lambda args: args[-1].path),
        )
        yield


@contextmanager
def stopped_after_move(number: int):
    """Allow ``number`` file moves, then inject and expect a failure on the next one."""
    move_counter = itertools.count(1)
    original_move = Location.move_to

    def failing_move(source: Location, target: Location) -> None:
        if next(move_counter) > number:
            raise RuntimeError("stopped by the test")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Location, "move_to", failing_move)
        yield


@contextmanager
def stopped_after_signing():
    """Inject and expect a failure after a stream acknowledges a batch's files but before it checkpoints the batch."""
    original_ack = TableConsumer.sign_for

    def failing_ack(*args) -> None:
        original_ack(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(TableConsumer, "sign_for", failing_ack)
        yield


def fail_if_write_is_buffered(
    df: DataFrame, output_dir: Path, timeout_seconds: int = 20
) -> DataFrame:
    """Pass ``df`` through a single task that fails if the writer buffers all of its input.

    After yielding its last batch, the task waits up to ``timeout_seconds`` for a Parquet file to appear in a
    ``publish_date`` partition under ``output_dir``.
    """

    def yield_and_await_file(batches):
        yield from batches
        deadline = time.monotonic() + timeout_seconds
        while not any(output_dir.rglob("publish_date=*/*.parquet")):
            if time.monotonic() > deadline:
                raise RuntimeError("the writer holds all rows back")
            time.sleep(0.1)

    return df.coalesce(1).mapInArrow(yield_and_await_file, df.schema)
