"""Detect truncated or corrupt gzip files in a landing directory before any of their lines are loaded."""

import zlib
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from lanewise.session import run_concurrently
from lanewise.sources.files import without_wildcards
from lanewise.sources.landing import file_name, read_files

TRUNCATED = "truncated_file"
CORRUPT = "corrupt_file"
# Maximum compressed size of a file that a task loads entirely into memory.
WHOLE_FILE_BYTES = 2**27

# Deflate expands by about 1000x at most, so this bounds the output of each decompression step.
_CHUNK_BYTES = 2**14
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def find_corrupt_files(
    spark: SparkSession, folder: str, sizes: Mapping[str, int]
) -> dict[str, str]:
    """Validate the ``.gz`` files listed in ``sizes`` and return the failure reason for each invalid one.

    Executors fully decompress every file and verify its length and checksum. Files that fit in a task's memory are checked
    in a single job. Each larger file is streamed through Spark's reader in a separate job, which fails if it is invalid.
    """
    gzip_sizes = {name: size for name, size in sizes.items() if name.endswith(".gz")}
    failures = {name: TRUNCATED for name, size in gzip_sizes.items() if not size}
    if small_files := [
        name for name, size in gzip_sizes.items() if 0 < size <= WHOLE_FILE_BYTES
    ]:
        files_df = spark.read.format("binaryFile").load(
            [f"{folder}/{without_wildcards(name)}" for name in small_files]
        )
        # Each row is an entire file, so Arrow batching would have no benefit.
        reason_col = udf(gzip_damage, "string", useArrow=False)("content")
        failures |= {
            name: reason
            for name, reason in files_df.select(file_name(), reason_col).collect()
            if reason
        }
    large_files = [name for name, size in gzip_sizes.items() if size > WHOLE_FILE_BYTES]
    large_file_results = run_concurrently(
        spark, lambda name: _check_gzip_streaming(spark, folder, name), large_files
    )
    return failures | {
        name: reason for name, reason in large_file_results.items() if reason
    }


def gzip_damage(content: bytes) -> str | None:
    """Return the reason ``content`` is invalid, or ``None`` if it consists of one or more complete gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for offset in range(0, len(content), _CHUNK_BYTES):
            remaining = content[offset : offset + _CHUNK_BYTES]
            while len(remaining):
                if decompressor.eof:
                    decompressor = zlib.decompressobj(_GZIP_WBITS)
                decompressor.decompress(remaining)
                remaining = decompressor.unused_data
    except zlib.error:
        return CORRUPT
    return None if decompressor.eof else TRUNCATED


def _check_gzip_streaming(spark: SparkSession, folder: str, name: str) -> str | None:
    try:
        read_files(spark, folder, [name]).write.format("noop").mode("append").save()
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return TRUNCATED if "EOFException" in str(error) else CORRUPT
    return None
