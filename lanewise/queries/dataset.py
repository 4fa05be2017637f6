"""Access to the application's tables, stored in one folder as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.config import INCIDENTS, READINGS, WEATHER
from lanewise.operators.network import Network
from lanewise.operators.series import get_logged_speeds
from lanewise.sources.archives import Archives, Feeds
from lanewise.streaming.running import read_stream

SERVING_VERSION = 3
_STREAM_BATCH_BYTES = 2**38

TABLES = {
    "detector_lines": schemas.DETECTOR_LINE,
    "incident_pages": schemas.INCIDENT_PAGE,
    "weather_responses": schemas.WEATHER_RESPONSE,
    "readings": schemas.MESSAGES[READINGS],
    "incidents": schemas.MESSAGES[INCIDENTS],
    "weather_reports": schemas.MESSAGES[WEATHER],
    "metadata_docs": schemas.METADATA,
    "feature_log": schemas.FEATURE_MESSAGE,
    "prediction_log": schemas.PREDICTION_MESSAGE,
    "replay_ticks": schemas.REPLAY_TICK,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def count(self, table: str) -> int:
        """Return a table's row count from Parquet metadata, without reading any columns."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table)).count()

    def stream(self, table: str) -> DataFrame:
        """Read a table in place as a stream, with no ordering guarantee."""
        # File streams require a directory or glob. This glob matches only the table, whether a directory or a file.
        return read_stream(
            self.spark,
            f"{self.folder}/{{{table}}}.parquet",
            TABLES[table],
            _STREAM_BATCH_BYTES,
        )

    @property
    def archives(self) -> Archives:
        return Archives(
            self.path("readings"), self.path("incidents"), self.path("weather_reports")
        )

    def feeds(self) -> Feeds:
        return self.archives.read(self.spark)

    def network(self, version: int = SERVING_VERSION) -> Network:
        return Network.load(self["metadata_docs"], version)

    def speeds(self, version: int = SERVING_VERSION) -> DataFrame:
        return get_logged_speeds(self["feature_log"], version)
