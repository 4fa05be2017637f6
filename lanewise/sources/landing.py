"""Readers for the landing directories where collectors write raw payloads.

Detector files are gzipped, headerless CSV with the date in the file name. Pollers write JSON Lines, one record per
response, with the raw response text in ``body``.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

from lanewise import schemas
from lanewise.config import INCIDENTS, WEATHER
from lanewise.functions.times import local_day
from lanewise.sources.files import Location, without_wildcards

FILE_DAY_FORMAT = "%Y_%m_%d"
RESPONSE_SCHEMAS = {INCIDENTS: schemas.INCIDENT_PAGE, WEATHER: schemas.WEATHER_RESPONSE}


def format_file_dates(
    days: Sequence[date] | None = (), as_of: datetime | None = None
) -> list[str]:
    """Format ``days`` as they appear in file names. If empty, use the local day before ``as_of``; ``None`` matches all."""
    if days is None:
        return [""]
    return [
        day.strftime(FILE_DAY_FORMAT)
        for day in sorted(set(days)) or [local_day(as_of) - timedelta(days=1)]
    ]


def _build_daily_glob(days: Sequence[date] | None, as_of: datetime | None) -> str:
    return f"*{{{','.join(format_file_dates(days, as_of))}}}*"


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs because Spark does not encode them."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def file_name() -> Column:
    """Return a column with the name of each row's source file."""
    return decode_path(col("_metadata.file_name")).alias("file_name")


def _file_metadata_columns() -> list[Column]:
    return [file_name(), col("_metadata.file_size")]


def list_daily_files(
    spark: SparkSession,
    path: str,
    days: Sequence[date] | None = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """List ``file_name, file_size`` for the files whose names match :func:`format_file_dates`, without opening them.

    Unlike Spark's readers, this includes zero-byte files.
    """
    if not (landing_dir := Location(spark, path)).exists():
        raise FileNotFoundError(path)
    sizes = landing_dir.file_sizes(_build_daily_glob(days, as_of))
    columns = {
        "file_name": pa.array(sizes, pa.string()),
        "file_size": pa.array(sizes.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_daily_files(
    spark: SparkSession,
    path: str,
    days: Sequence[date] | None = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Read ``file_name, file_size, line``, opening only the files whose names match :func:`format_file_dates`."""
    lines_df = spark.read.text(path, pathGlobFilter=_build_daily_glob(days, as_of))
    return lines_df.select(*_file_metadata_columns(), col("value").alias("line"))


def read_files(spark: SparkSession, path: str, file_names: Sequence[str]) -> DataFrame:
    """Read ``file_name, file_size, line`` from the given files."""
    lines_df = spark.read.text(
        [f"{path}/{without_wildcards(name)}" for name in file_names]
    )
    return lines_df.select(*_file_metadata_columns(), col("value").alias("line"))


def read_responses(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read the raw responses of the incident or weather feed."""
    return _load_responses(spark.read, path, feed)


def stream_responses(
    spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw responses of the incident or weather feed as they arrive."""
    reader = spark.readStream
    return _load_responses(
        (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ),
        path,
        feed,
    )


def _load_responses(
    reader: DataFrameReader | DataStreamReader, path: str, feed: str
) -> DataFrame:
    """Load responses. A malformed line, e.g. from an interrupted poller, becomes the ``body``, which all decoders reject."""
    responses_df = reader.schema(
        schemas.build_struct(RESPONSE_SCHEMAS[feed], broken_line=schemas.TEXT)
    ).json(path, columnNameOfCorruptRecord="broken_line", recursiveFileLookup=True)
    return responses_df.withColumn("body", coalesce("broken_line", "body")).drop(
        "broken_line"
    )
