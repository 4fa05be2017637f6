"""Commit log for loads that add files to one or more tables exactly once, regardless of table layout.

A load first stages its files in hidden directories. It then commits by writing one small journal entry that lists those
directories, and only then are the files moved into place. Retrying a committed load writes no data and only completes the
remaining moves. No file is ever written twice, so a streaming consumer of the table sees every row exactly once.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass

from lanewise.sources.catalog import CatalogEntry, is_catalog_name
from lanewise.sources.files import Location, move_files

_COMMITTED = "_loads/committed"
_DONE = "_loads/done"


@dataclass(frozen=True)
class LoadJournal:
    """The commit log for loads initiated on one table. It is hidden from the table's readers."""

    table: Location

    def has(self, load_id: str) -> bool:
        """Return whether a load has been committed."""
        return any(
            self._entry(status_dir, load_id).exists()
            for status_dir in (_COMMITTED, _DONE)
        )

    def commit(self, load_id: str, staged: Mapping[str, str], notes: Mapping) -> None:
        """Record each target table's staging directory, in order. After this, the load can only be rolled forward."""
        self._entry(_COMMITTED, load_id).write_text(
            json.dumps({"load_id": load_id, "staged": staged, "notes": notes})
        )

    def finish(self, load_id: str) -> dict | None:
        """Complete a committed load and return its ``notes`` metadata. Return ``None`` if it has not been committed."""
        if (commit_file := self._entry(_COMMITTED, load_id)).exists():
            self._finish(commit_file)
        done_file = self._entry(_DONE, load_id)
        return (
            json.loads(done_file.read_text()).get("notes", {})
            if done_file.exists()
            else None
        )

    def finish_interrupted(self) -> None:
        """Complete any loads that were interrupted after they were committed."""
        for name in (self.table / _COMMITTED).visible_names():
            self._finish(self.table / _COMMITTED / name)

    def publish(self, staged: Location, table_dir: Location) -> None:
        """Move a table's remaining staged files into place. Each new partition appears atomically."""
        pending = [(staged, table_dir.make_folder())]
        moves = []
        for source, target in pending:
            for name in source.visible_names():
                is_existing_partition = "=" in name and (target / name).exists()
                (pending if is_existing_partition else moves).append(
                    (source / name, target / name)
                )
        move_files(moves)

    def _finish(self, commit_file: Location) -> None:
        spark = self.table.spark
        entry = json.loads(commit_file.read_text())
        for address, staging_path in entry["staged"].items():
            if is_catalog_name(address):
                catalog_entry = CatalogEntry(spark, address)
                for source, target in catalog_entry.places_for(
                    Location(spark, staging_path)
                ):
                    self.publish(source, target)
                catalog_entry.refresh()
            else:
                self.publish(Location(spark, staging_path), Location(spark, address))
        (self.table / _DONE).make_folder()
        commit_file.move_to(self._entry(_DONE, entry["load_id"]))

    def _entry(self, status_dir: str, load_id: str) -> Location:
        return self.table / f"{status_dir}/{hashlib.sha1(load_id.encode()).hexdigest()}"
