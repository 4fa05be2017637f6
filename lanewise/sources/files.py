"""Directory and marker-file operations on any file system that Spark can access."""

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def without_wildcards(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


class Location:
    """A file or directory, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def matching(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def by_relative_path(self, pattern: str) -> dict[str, "Location"]:
        """Return the locations :meth:`matching` a pattern, keyed by their path relative to this directory."""
        depth = pattern.count("/") + 1
        return {
            "/".join(location.path.split("/")[-depth:]): location
            for location in self.matching(pattern)
        }

    def is_same_place(self, other: "Location") -> bool:
        """Return whether two paths are equal once fully qualified, e.g. the same path with and without a scheme."""
        return self._system.makeQualified(self._path).equals(
            other._system.makeQualified(other._path)
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding the hidden ones that Spark's readers skip."""
        return [name for name in self.names() if not name.startswith(_HIDDEN_PREFIXES)]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file that matches a glob pattern, keyed by file name."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def make_folder(self) -> "Location":
        self._system.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/_draft-{name}")
        stream = self._system.create(temp_file._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")


def move_files(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename files concurrently, since each rename is a round trip to the file system."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda move: move[0].move_to(move[1]), moves))


class ScratchFolder(Location):
    """A temporary directory created by this run, and therefore the only kind of location that supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)
