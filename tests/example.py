"""A synthetic three-segment road with 15 minutes of feed data and hand-calculated expected features."""

from pathlib import Path

from pyspark.sql import DataFrame

from lanewise.operators.features import decode_features
from tests.building import (
    T,
    incident,
    write_landing_file,
    write_landing_responses,
    reading,
    weather_report,
    segment,
)

SEGMENTS = [
    segment(1, {"101": 0.5, "102": 1.5}, (37.5, -122.0), (10, 12)),
    segment(2, {"102": 0.25, "103": 0.75}, (37.7, -122.0), (12, 13)),
    segment(3, {"104": 1.0}, (38.5, -122.0), (13, 14), city="Birch"),
]
MODEL = [{6: -1.0, 7: 0.5, 23: 0.001, 24: 2.0}.get(index, 0.0) for index in range(55)]
FEED_ROWS = {
    "readings": [
        reading(101, T - 600, 50.0),
        reading(101, T - 300, 25.0),
        reading(102, T - 300, 30.0),
        reading(101, T, 10.0),
        reading(999, T - 300, 70.0),
    ],
    "incidents": [
        incident(T - 600, "INCIDENT", "Major", 37.55, -122.0),
        incident(T - 120, "CONSTRUCTION", "Minor", 37.5, -122.0),
    ],
    "weather": [
        weather_report("Alder", T - 600, ["Clouds"], 9000),
        weather_report("Alder", T - 120, ["Rain", "Mist"], 4000),
        weather_report("Nowhere", T - 60, ["Snow"], 100),
    ],
}

# Columns: segment ID, window end, incident type, incident score, speed, weather condition, visibility, weekday, hour.
FEATURES = [
    (1, T - 300, "INCIDENT", 4.044709, 57.142857, "Clouds", 9000.0, 0, 7),
    (1, T, "INCIDENT", 3.654857, 28.571429, "Rain", 4000.0, 0, 8),
    (1, T + 300, "INCIDENT", 3.324855, 20.0, "Rain", 4000.0, 0, 8),
    (1, T + 600, "CONSTRUCTION", 1.670320, 20.0, "Rain", 4000.0, 0, 8),
    (1, T + 900, "None", 0.0, 26.666667, "Clear", 10000.0, 0, 8),
    (2, T - 300, "None", 0.0, 60.0, "Clouds", 9000.0, 0, 7),
    (2, T, "None", 0.0, 48.0, "Rain", 4000.0, 0, 8),
    (2, T + 300, "None", 0.0, 48.0, "Rain", 4000.0, 0, 8),
    (2, T + 600, "None", 0.0, 48.0, "Rain", 4000.0, 0, 8),
]
OUTPUTS = [
    35.526720,
    16.630857,
    12.675145,
    14.329680,
    25.333333,
    41.0,
    30.0,
    30.0,
    30.0,
]
PREDICTIONS = [(*row[:2], output) for row, output in zip(FEATURES, OUTPUTS)]


def decode_feature_rows(features_df: DataFrame) -> DataFrame:
    """Decode feature vectors into the column layout of :data:`FEATURES`."""
    return decode_features(features_df).drop("metadata_version")


def write_landing_data(landing_dir: Path) -> None:
    """Write the example feeds to ``landing_dir``, including one malformed line and one invalid response."""
    readings, incidents, weather = FEED_ROWS.values()
    lines = [
        f"{row['time']},{row['station_id']},4,880,N,ML,,,,,,{row['average_speed']}"
        for row in readings
    ]
    write_landing_file(
        landing_dir / "readings", "d4_2024_01_15.txt.gz", [*lines, "header"]
    )
    write_landing_responses(landing_dir / "incidents", {1: {"events": incidents}})
    bodies = [
        {key: row[key] for key in ("name", "dt", "weather", "visibility")}
        for row in weather
    ]
    write_landing_responses(landing_dir / "weather", dict(enumerate([*bodies, "busy"])))
