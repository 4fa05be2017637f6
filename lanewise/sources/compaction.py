"""Compaction of a table's small files into a few sorted files, whose statistics enable data skipping.

Each leaf partition is compacted in a separate job and committed with a small commit record. Replaced files are moved to
the table's hidden ``_retired`` directory, where they can be expired. Files that arrive during compaction are untouched.
"""

import json
import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, avg, lit, octet_length, struct, zeroifnull
from pyspark.sql.types import ArrayType, NumericType, StructField

from lanewise.session import run_concurrently
from lanewise.sources.files import (
    Location,
    ScratchFolder,
    move_files,
    without_wildcards,
)
from lanewise.sources.followers import list_consumers, merge_of, compacted_file_name
from lanewise.sources.tables import Table

ROWS_PER_FILE = 2_000_000
# One task sorts each file, so files with wide rows are capped by this memory budget, down to a minimum row count.
SORT_BYTES, LEAST_FILE_ROWS = 2**28, 100_000
# Predicate pushdown skips whole row groups. Target this many per file, unless they would be too small to read efficiently.
ROW_GROUPS_PER_FILE, LEAST_GROUP_ROWS = 64, 500

# Number of rows sampled to estimate a partition's average row size.
_SIZE_SAMPLE_ROWS = 10_000
_WORK = "_compactions/work"
_COMMITTED = "_compactions/committed"
_RETIRED = "_retired"


def compact_small_files(
    table: Table,
    sort_columns: Sequence[str],
    rows_per_file: int | None = None,
    partition_mapper: Callable[[str], str] | None = None,
) -> list[str]:
    """Compact partitions that have new files since their last compaction, and return their paths.

    A partition of n rows produces at most ``ceil(n / rows_per_file)`` files, sorted by ``sort_columns`` with
    non-overlapping ranges; a skewed leading key is split on the remaining columns. ``partition_mapper`` maps a source
    partition name to its target partition name. Files that a consumer has not read yet are deferred to a later run.
    Only one compaction may run on a table at a time, and it first completes any interrupted compaction.

    ``rows_per_file`` defaults to an estimate based on row size, from :data:`LEAST_FILE_ROWS` to :data:`ROWS_PER_FILE`.
    """
    if table.layout.buckets:
        raise ValueError(f"{table.address} is laid out by its buckets")
    table.journal.finish_interrupted()
    finish_pending_compactions(table)
    partitions = table.partitions()
    files = list_data_files(partitions)
    files_by_partition = {}
    unread_files = set().union(
        *(consumer.unread(files) for consumer in list_consumers(table))
    )
    for file in sorted(files.keys() - unread_files):
        partition = posixpath.dirname(file)
        files_by_partition.setdefault(
            partition_mapper(partition) if partition_mapper else partition, []
        ).append(file)
    to_compact = {
        (partitions.get(name) or table.add_partition(name)).path: [
            files[file] for file in partition_files
        ]
        for name, partition_files in files_by_partition.items()
        if not _is_compacted(partition_files)
    }
    run_concurrently(
        table.spark,
        lambda path: _merge(table, to_compact[path], path, sort_columns, rows_per_file),
        to_compact,
    )
    return list(to_compact)


def finish_pending_compactions(table: Table) -> None:
    """Complete compactions that an interrupted run had already committed."""
    for compaction_id in (
        Location(table.spark, table.path) / _COMMITTED
    ).visible_names():
        _swap_compacted_files(table, compaction_id)


def list_data_files(partitions: Mapping[str, Location]) -> dict[str, str]:
    """Return the full path of every data file, keyed by ``<partition name>/<file name>``."""
    return {
        posixpath.join(partition, name): f"{partition_dir.path}/{name}"
        for partition, partition_dir in partitions.items()
        for name in partition_dir.visible_names()
    }


def _is_compacted(files: Iterable[str]) -> bool:
    """Return whether all files were written by the same compaction."""
    compaction_ids = set(map(merge_of, files))
    return len(compaction_ids) == 1 and None not in compaction_ids


def _estimate_rows_per_sort(df: DataFrame, n_rows: int) -> int:
    """Estimate how many decoded rows fit in :data:`SORT_BYTES`, clamped to the per-file row limits."""
    if n_rows <= LEAST_FILE_ROWS:
        return LEAST_FILE_ROWS

    def estimate_field_bytes(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, NumericType):
            return lit(8)
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            return 24 + 8 * zeroifnull(array_size(value))
        return 8 + zeroifnull(octet_length(value.cast("string")))

    row_bytes = sum(
        estimate_field_bytes(struct("*")[field.name], field) for field in df.schema
    )
    (avg_row_bytes,) = (
        df.select(row_bytes.alias("n_bytes"))
        .limit(_SIZE_SAMPLE_ROWS)
        .agg(avg("n_bytes"))
        .first()
    )
    return min(max(int(SORT_BYTES / avg_row_bytes), LEAST_FILE_ROWS), ROWS_PER_FILE)


def _merge(
    table: Table,
    files: Sequence[str],
    partition: str,
    sort_columns: Sequence[str],
    rows_per_file: int | None,
) -> None:
    spark = table.spark
    compaction_id = uuid.uuid4().hex
    df = spark.read.schema(table.layout.schema).parquet(*map(without_wildcards, files))
    df = df.drop(*table.layout.partition_by)
    n_rows = df.count()
    n_files = max(
        math.ceil(n_rows / (rows_per_file or _estimate_rows_per_sort(df, n_rows))), 1
    )
    rows_per_group = max(
        math.ceil(n_rows / n_files / ROW_GROUPS_PER_FILE), LEAST_GROUP_ROWS
    )

    work_dir = ScratchFolder(spark, f"{table.path}/{_WORK}/{compaction_id}")
    sorted_df = df.repartitionByRange(n_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.write.mode("append").option(
        "parquet.block.row.count.limit", rows_per_group
    ).parquet(work_dir.path)
    commit_file = Location(spark, f"{table.path}/{_COMMITTED}/{compaction_id}")
    commit_file.write_text(json.dumps({"partition": partition, "replaced": files}))
    _swap_compacted_files(table, compaction_id)
    work_dir.remove()


def _swap_compacted_files(table: Table, compaction_id: str) -> None:
    """Retire the replaced files and move the compacted files into place, resuming any interrupted attempt."""
    commit_file, work_dir, retired_dir = (
        Location(table.spark, f"{table.path}/{subdir}/{compaction_id}")
        for subdir in (_COMMITTED, _WORK, _RETIRED)
    )
    commit = json.loads(commit_file.read_text())
    already_retired = set(retired_dir.make_folder().visible_names())
    # Add an index prefix, since files from different partitions may have the same name.
    replaced_files = {
        f"{index}-{posixpath.basename(path)}": path
        for index, path in enumerate(commit["replaced"])
    }
    to_retire = [
        (Location(table.spark, path), retired_dir / name)
        for name, path in replaced_files.items()
        if name not in already_retired
    ]
    # If a file is missing from both locations, another job has overwritten the partition and the compacted data is stale.
    if all(file.exists() for file, _ in to_retire):
        partition = Location(table.spark, commit["partition"])
        move_files(to_retire)
        move_files(
            (work_dir / name, partition / compacted_file_name(compaction_id, name))
            for name in work_dir.visible_names()
        )
        table.refresh()
    commit_file.move_to(retired_dir / "_merge.json")
