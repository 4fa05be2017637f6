"""Builders for small test inputs. All locations, IDs and text values are synthetic."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.config import FEEDS, LOCAL_ZONE, MICROS
from lanewise.operators.network import Network
from lanewise.sources.archives import Feeds

# Monday 2024-01-15, 16:00 UTC (08:00 local time).
T = 1705334400


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def format_detector_time(epoch_seconds: int) -> str:
    return f"{datetime.fromtimestamp(epoch_seconds, ZoneInfo(LOCAL_ZONE)):%m/%d/%Y %H:%M:%S}"


def reading(
    station: int | None, at: int, speed: float | None, lag: int = 0, **fields
) -> dict:
    time_fields = {
        "time": format_detector_time(at),
        "publish_time": (at + lag) * MICROS,
    }
    return {"station_id": station, "average_speed": speed, **time_fields, **fields}


def incident(
    at: int,
    incident_type: str,
    severity: str,
    latitude: float,
    longitude: float,
    lag: int = 0,
    **fields,
) -> dict:
    return {
        "created": f"{to_utc_datetime(at):%Y-%m-%dT%H:%M:%S}Z",
        "event_type": incident_type,
        "severity": severity,
        "geography_point": {"coordinates": [longitude, latitude]},
        "publish_time": (at + lag) * MICROS,
        **fields,
    }


def weather_report(
    city: str,
    at: int,
    conditions: list[str],
    visibility: int | None,
    lag: int = 0,
    **fields,
) -> dict:
    weather = [{"main": condition} for condition in conditions]
    time_fields = {"dt": at, "publish_time": (at + lag) * MICROS}
    return {
        "name": city,
        "weather": weather,
        "visibility": visibility,
        **time_fields,
        **fields,
    }


def feature(
    segment_id: int, at: int, speed: float, version: int = 3, width: int = 55, **fields
) -> dict:
    coefficients = [speed if index == 7 else 0.0 for index in range(width)]
    key = {"segment_id": segment_id, "timestamp": at, "metadata_version": version}
    return {**key, "coefficients": coefficients, "publish_time": at * MICROS, **fields}


def segment(
    segment_id: int,
    stations: dict,
    point=(37.5, -122.0),
    postmiles=(0.0, 1.0),
    city="Alder",
    ends=None,
) -> dict:
    start, end = ends or (segment_id, segment_id + 1)
    return {
        "id": segment_id,
        "city": city,
        "start_postmile": postmiles[0],
        "end_postmile": postmiles[1],
        "representative_postmile": sum(postmiles) / 2,
        "start_point": [start / 1000, 0.0],
        "end_point": [end / 1000, 0.0],
        "representative_point": list(point),
        "station_ids": stations,
    }


def document(
    segments: list[dict], model=(0.0,) * 55, version: int = 3, corridor: int = 1
) -> dict:
    return {
        "version": version,
        "corridor_id": corridor,
        "data": json.dumps({"segments": segments, "model": model}),
    }


def make_network(
    spark: SparkSession, *corridors: list[dict], model=(0.0,) * 55
) -> Network:
    documents = [
        document(segments, model, corridor=corridor)
        for corridor, segments in enumerate(corridors, start=1)
    ]
    return Network.load(make_df(spark, documents, schemas.METADATA), 3)


def make_feeds(spark: SparkSession, readings=(), incidents=(), weather=()) -> Feeds:
    rows_by_feed = dict(zip(FEEDS, (readings, incidents, weather)))
    return {
        feed: make_df(spark, rows_by_feed[feed], schemas.MESSAGES[feed])
        for feed in FEEDS
    }


def write_landing_file(landing_dir: Path, file_name: str, lines: list[str]) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / file_name).write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode())
    )


def write_landing_responses(
    landing_dir: Path, bodies: dict[int, object], at: int = T
) -> None:
    landing_dir.mkdir(parents=True, exist_ok=True)
    records = [
        {
            "page_id": record_id,
            "response_id": record_id,
            "polled_at": to_utc_datetime(at).isoformat(),
            "body": json.dumps(body),
        }
        for record_id, body in bodies.items()
    ]
    (landing_dir / f"{min(bodies)}.json").write_text(
        "\n".join(map(json.dumps, records))
    )
