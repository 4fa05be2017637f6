"""Track a table's streaming consumers and the files each has processed, so that the table can be compacted safely.

A file stream treats every new file as new data, so compaction would produce duplicates. Two rules prevent this: compaction
only rewrites files that every consumer has acknowledged, and a consumer skips files compacted after it registered.
"""

import json
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, substring_index

from lanewise.sources.files import Location
from lanewise.sources.landing import decode_path
from lanewise.sources.tables import Table

SOURCE_FILE_COLUMN = "source_file"

_FOLLOWERS = "_followers"
_START = "start.json"
_RECEIPTS = "receipts"
_RESIGNED = "resigned"
_COMPACTED_FILE_PATTERN = r"(?:^|/)merged-(\w+)-[^/]*$"


def compacted_file_name(compaction_id: str, name: str) -> str:
    return f"merged-{compaction_id}-{name}"


def merge_of(file: str) -> str | None:
    """Return the ID of the compaction that wrote a file, or ``None`` if a load wrote it."""
    return (match := re.search(_COMPACTED_FILE_PATTERN, file)) and match[1]


@dataclass(frozen=True)
class TableConsumer:
    """A streaming consumer's state, stored in a hidden directory of the table. File paths are relative to the table root."""

    table: Table
    name: str

    def register(self, files: Iterable[str]) -> None:
        """Register with the table's current ``files``. This consumer must still read the compacted ones among them."""
        (self._home / _START).write_text(
            json.dumps(sorted(set(map(merge_of, files)) - {None}))
        )

    def resign(self) -> None:
        """Deregister and stop blocking compaction. The stream cannot be resumed afterwards, since it might miss rows."""
        (self._home / _RESIGNED).make_folder()

    def is_registered(self) -> bool:
        return (self._home / _START).exists()

    def is_active(self) -> bool:
        return self.is_registered() and not (self._home / _RESIGNED).exists()

    def stream(self) -> DataFrame:
        """Stream every row of the table exactly once, with its :data:`SOURCE_FILE_COLUMN`."""
        if not self.is_active():
            raise ValueError(
                f"{self.name} does not follow {self.table.address} any more"
            )
        depth = len(self.table.layout.partition_by) + 1
        source_file = decode_path(
            substring_index("_metadata.file_path", "/", -depth)
        ).alias(SOURCE_FILE_COLUMN)
        should_read = regexp_extract(
            "_metadata.file_name", _COMPACTED_FILE_PATTERN, 1
        ).isin("", *self._merges_at_start())
        return self.table.stream().filter(should_read).select("*", source_file)

    def sign_for(self, df: DataFrame) -> None:
        """Acknowledge the source files of a micro-batch whose results have been written. This is idempotent."""
        df.select(SOURCE_FILE_COLUMN).distinct().coalesce(1).write.mode(
            "append"
        ).parquet((self._home / _RECEIPTS).path)

    def unread(self, files: Collection[str]) -> set[str]:
        """Return the ``files`` that this consumer must read and has not yet acknowledged."""
        spark = self.table.spark
        compaction_ids = {None, *self._merges_at_start()}
        required = pa.table(
            {
                SOURCE_FILE_COLUMN: pa.array(
                    [f for f in files if merge_of(f) in compaction_ids], pa.string()
                )
            }
        )
        acked_df = spark.read.schema(f"{SOURCE_FILE_COLUMN} string").parquet(
            (self._home / _RECEIPTS).make_folder().path
        )
        return {
            file
            for (file,) in spark.createDataFrame(required).exceptAll(acked_df).collect()
        }

    @property
    def _home(self) -> Location:
        return Location(self.table.spark, f"{self.table.path}/{_FOLLOWERS}/{self.name}")

    def _merges_at_start(self) -> list[str]:
        return json.loads((self._home / _START).read_text())


def list_consumers(table: Table) -> list[TableConsumer]:
    """Return the active consumers that compaction must wait for, whether or not their streams are running."""
    consumers = (
        TableConsumer(table, name)
        for name in (Location(table.spark, table.path) / _FOLLOWERS).visible_names()
    )
    return [consumer for consumer in consumers if consumer.is_active()]
