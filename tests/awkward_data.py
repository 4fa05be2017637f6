"""Generate a small synthetic dataset for all tables with a high rate of edge cases.

Values are drawn from narrow ranges, so ties and boundary values are common. The data includes nulls at any nesting
depth, duplicate rows, timestamps around the autumn DST transition and off the five-minute grid, and a road network
with branches and cycles.
"""

import copy
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lanewise.config import DAY, INCIDENT_TYPES, MICROS, SEVERITY_WEIGHTS
from lanewise.queries.dataset import TABLES
from tests import building

# 2024-11-03 07:00 UTC, two hours before DST ends; and a timestamp that the map shows by default.
_NIGHT, _MAP_TIME = 1730617200, 1730214000
_PUBLISH_LAGS = [0, 0, 0, 0, 30, 900, 901, -900, -3600, 3600, 3601, -3601, DAY]
_EXTREME_TIMES = [
    "03/10/2024 02:30:00",
    "01/01/0000 00:00:00",
    "01/01/1970 00:00:00",
    "12/31/9999 10:00:00",
]
_CITIES = ["Alder", "Birch", "Céder", "", "ALDER", "Birch ", "Ce\u0301der"]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    pages, responses = _generate_landing_json(rng)
    tables = {
        "metadata_docs": _documents(rng),
        "readings": _generate_readings(rng),
        "detector_lines": _generate_detector_lines(rng),
        "incidents": _generate_incidents(rng),
        "weather_reports": _generate_weather(rng),
        "feature_log": _generate_features(rng),
        "prediction_log": _generate_predictions(rng),
        "replay_ticks": _generate_ticks(rng),
        "incident_pages": pages,
        "weather_responses": responses,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            building.make_arrow_table(rows, TABLES[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _inject_nulls(rng: Random, value, keep=(), chance: float = 0.02):
    """Recursively replace nested values with null with probability ``chance``, skipping top-level keys in ``keep``."""

    def maybe_nullify(item):
        return (
            None if rng.random() < chance else _inject_nulls(rng, item, chance=chance)
        )

    if isinstance(value, dict):
        return {
            key: item if key in keep else maybe_nullify(item)
            for key, item in value.items()
        }
    return [maybe_nullify(item) for item in value] if isinstance(value, list) else value


def _generate_messages(rng: Random, rows: list[dict], keep=()) -> list[dict]:
    """Convert rows to messages, injecting nulls and duplicate deliveries."""
    message_ids = rng.sample(range(10 * len(rows)), len(rows))
    messages = [
        {
            **_inject_nulls(rng, row, ("publish_time", *keep)),
            "message_id": str(message_id),
            "subscription_name": "test",
        }
        for message_id, row in zip(message_ids, rows)
    ]
    return messages + rng.sample(messages, len(messages) // 10)


def _documents(rng: Random) -> list[dict]:
    junctions = {1: [1, 2, 3, 4, 5], 2: [5, 3, 2, 1], 3: [3, 6, 6], 4: [20, 21], 5: []}
    corridors, segment_id = {}, 0
    for corridor, points in junctions.items():
        corridors[corridor], postmile = [], 0.0
        for endpoints in zip(points, points[1:]):
            segment_id, length = segment_id + 1, rng.choice([0.5, 1.0, 2.5, 5.0])
            stations = {
                str(station): length / 2
                for station in rng.sample(range(9), rng.choice([1, 2, 2, 3]))
            }
            point = (37.5 + 0.04 * rng.randrange(6), -122.0)
            postmiles = (postmile, postmile + length)
            corridors[corridor].append(
                building.segment(
                    segment_id,
                    stations,
                    point,
                    postmiles,
                    rng.choice(_CITIES[:4]),
                    endpoints,
                )
            )
            postmile += length + rng.choice([0, 0, 0.25])

    documents = []
    for version in (1, 2, 3, 7):
        model = [rng.uniform(-1, 1) for _ in range(54 if version == 1 else 55)]
        for corridor, segments in corridors.items():
            sampled_segments = [
                copy.deepcopy(segment)
                for segment in segments
                if version == 3 or rng.random() < 0.8
            ]
            for segment in rng.sample(sampled_segments, len(sampled_segments) // 2):
                segment.update(
                    rng.choice(
                        [
                            {"city": "Birch"},
                            {"station_ids": {"3": 1.0}, "representative_postmile": 99},
                        ]
                    )
                )
            rng.shuffle(sampled_segments)
            documents.append(
                building.document(sampled_segments, model, version, corridor)
            )
    return documents + rng.sample(documents, 8)


def _generate_readings(rng: Random) -> list[dict]:
    def make_reading(station: int, at: int, **overrides) -> dict:
        lanes = [
            {
                "samples": 0,
                "flow": rng.choice([0, 5, 9]),
                "average_speed": rng.choice([0.0, 50.0, 61.5]),
            }
            | {"observed": rng.random() < 0.8}
            for _ in range(rng.randrange(4))
        ]
        fields = {
            "district": rng.choice([0, 4]),
            "freeway": rng.choice([80, 101]),
            "direction": rng.choice(["N", "S", "", " "]),
            "lane_type": rng.choice(["ML", "ML", "ml", "OR"]),
            "station_length": rng.choice([0.0, 0.5, 1.25]),
            "percentage_observed": rng.choice([0, 50, 100]),
            "total_flow": rng.choice([0, 10, 10, 40]),
            "average_occupancy": rng.choice([0.0, 0.1, 0.25, 1.0, 1.5]),
        }
        speed = rng.choice(
            [None, -1.0, 0.0, 12.5, 29.5, 30.0, 45.0, 60.0, 60.0, 71.25, 100.0, 130.0]
        )
        return (
            building.reading(
                station, at, speed, rng.choice(_PUBLISH_LAGS), lanes=lanes, **fields
            )
            | overrides
        )

    rows = [
        make_reading(rng.randrange(7), _NIGHT + 300 * rng.randrange(-12, 90))
        for _ in range(500)
    ]
    rows += [
        make_reading(
            1, _NIGHT + 150 * rng.randrange(-20, 80) + rng.choice([0, 0, 1, 149])
        )
        for _ in range(400)
    ]
    rows = [_inject_nulls(rng, row, keep=("publish_time",)) for row in rows]
    rows += [
        make_reading(
            11, _NIGHT + 300 * slot, average_speed=55.0, total_flow=7 + (slot > 0)
        )
        for slot in range(-11, 12)
    ]
    malformed_times = [
        "11/3/2024 1:5:0",
        "02/30/2024 01:00:00",
        "11/03/2024 24:00:00",
        "11/03/2024 01:00:00\n",
        "",
        "noon",
    ]
    rows += [
        make_reading(2, _NIGHT, time=text)
        for text in [*malformed_times, *_EXTREME_TIMES]
    ]
    return rows + rng.sample(rows, 80)


def _generate_detector_lines(rng: Random) -> list[dict]:
    def make_field(*choices: str) -> str:
        edge_cases = [
            "",
            " 7 ",
            " ",
            "-1",
            "007",
            "4294967295",
            "4294967296",
            "1.5",
            "1e2",
            "1e999",
            "NaN",
            "n/a",
            "+1",
            "5.",
        ]
        return rng.choice(edge_cases if rng.random() < 0.04 else choices)

    lines = []
    for i in range(400):
        time = building.format_detector_time(_NIGHT + 300 * rng.randrange(-20, 40))
        time = rng.choice([time] * 60 + _EXTREME_TIMES)
        fields = [
            make_field(time),
            make_field("1", "2", "12"),
            make_field("4"),
            make_field("80"),
            make_field("N"),
            "ML",
            make_field("", ".5"),
        ]
        fields += [
            make_field("10"),
            make_field("0", "100"),
            make_field("0", "31"),
            make_field(".25"),
            make_field("61.5", "40"),
        ]
        for _ in range(rng.randrange(4)):
            fields += [
                make_field("", "10"),
                make_field("", "4"),
                make_field("", ".1"),
                make_field("", "55"),
                make_field("0", "1", "", "2"),
            ]
        line = ",".join(fields[: rng.choice([None, None, None, None, -2, 11])])
        file_name = rng.choice(
            [
                "d4_2024_11_03.txt.gz",
                "d4_2024_11_03_r2.txt.gz",
                "d 5+[x]%_2024_11_04.txt.gz",
            ]
        )
        lines.append({"file_name": file_name, "line_no": i + 1, "line": line})
    return lines


def _generate_iso_timestamp(rng: Random, at: int) -> str:
    utc = building.to_utc_datetime(at)
    pacific = building.to_utc_datetime(at - 8 * 3600)
    valid = [
        f"{utc:%Y-%m-%dT%H:%M}Z",
        f"{utc:%Y-%m-%dT%H:%M:%S}",
        f"{pacific:%Y-%m-%dT%H:%M:%S}.9876543-08:00",
    ]
    invalid = [
        "",
        "2024-11-03",
        "2024-11-03 08:00",
        "2024-13-03T08:00Z",
        "2024-11-03T08:00Z ",
        "2024-11-03T08:00:60",
    ]
    return rng.choice(valid if rng.random() < 0.9 else invalid)


def _generate_incidents(rng: Random) -> list[dict]:
    def make_schedule() -> dict:
        return {
            "start_date": rng.choice(
                [
                    "2024-10-20",
                    "2024-11-02",
                    "2024-11-29",
                    "2024-12-01",
                    "2024-11-31",
                    "soon",
                ]
            ),
            "end_date": rng.choice(
                [None, "2024-11-04", "2025-01-01", "2024-10-01", ""]
            ),
            "daily_start_time": rng.choice([None, "01:30", "22:00", "22:00", "24:00"]),
            "daily_end_time": rng.choice([None, "01:30", "05:00", "05:00", "5:00"]),
            "days": rng.sample(["1", "2", "6", "7", "8"], rng.randrange(3)),
        }

    def make_road() -> dict:
        direction = rng.choice(["N", "UNKNOWN", None])
        return {
            "name": rng.choice(["A1", "B2"]),
            "direction": direction,
            "lanes_closed": rng.randrange(-1, 3),
        }

    rows = []
    for event_id in [0] * 100 + [rng.randrange(90) for _ in range(300)]:
        at = _NIGHT + 900 * rng.randrange(-6, 30) + rng.choice([0, 0, 1])
        incident_type = rng.choice([*INCIDENT_TYPES, "None"])
        severity = rng.choice([*SEVERITY_WEIGHTS, "major"])
        if event_id == 0:
            incident_type = "INCIDENT"
            severity = rng.choice(["Major"] * 5 + ["Minor"])
        point = [37.5 + 0.007 * rng.randrange(24), -122.0 + 0.011 * rng.randrange(3)]
        row = building.incident(
            at,
            incident_type,
            severity,
            *point[:: rng.choice([1] * 15 + [-1])],
            rng.choice(_PUBLISH_LAGS),
        )
        intervals = [
            f"{_generate_iso_timestamp(rng, at)}/{_generate_iso_timestamp(rng, at + rng.choice([0, 600]))}",
            f"{_generate_iso_timestamp(rng, at)}/",
        ]
        rows.append(
            row
            | {
                "id": f"event-{event_id}",
                "url": f"/events/{event_id}",
                "status": rng.choice(["ACTIVE"] * 6 + ["ARCHIVED"]),
                "headline": rng.choice(["Stall", "Roadwork"]),
                "created": _generate_iso_timestamp(rng, at),
                "updated": _generate_iso_timestamp(
                    rng, _NIGHT + 600 * rng.randrange(3)
                ),
                "grouped_events": [f"/events/{rng.randrange(110)}"]
                * (event_id > 0 and rng.random() < 0.2),
                "roads": [make_road() for _ in range(rng.randrange(3))],
                "schedule": {
                    "recurring_schedules": [make_schedule(), make_schedule()],
                    "exceptions": ["2024-11-04"],
                    "intervals": intervals,
                },
            }
        )
    return _generate_messages(rng, rows)


def _generate_weather(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        at = _NIGHT + 1500 * rng.randrange(-4, 16) + rng.choice([0, 0, 299])
        conditions = rng.sample(
            ["Clear", "Clouds", "Rain", "Fog", "Hail"], rng.choice([0, 1, 1, 1, 2])
        )
        row = building.weather_report(
            rng.choice(_CITIES),
            at,
            conditions,
            rng.choice([None, 0, 800]),
            rng.choice(_PUBLISH_LAGS),
        )
        measurements = {
            "main": {"temp": rng.uniform(-5, 30)},
            "wind": {"speed": 3.5},
            "rain": {"last_1h": rng.random()},
        }
        rows.append(row | measurements | {"dt": rng.choice([at] * 20 + [0, -1, 2**32])})
    return _generate_messages(rng, rows)


def _generate_log_times() -> list[int]:
    return [
        _MAP_TIME - days * DAY + 300 * slot
        for days in (0, 2, 5)
        for slot in range(-14, 14)
    ]


def _generate_features(rng: Random) -> list[dict]:
    rows = []
    keys = [
        (segment_id, at)
        for segment_id in range(1, 13)
        for at in _generate_log_times()
        if rng.random() < 0.85
    ]
    off_grid_keys = [(2, _MAP_TIME + 300 * slot + 60) for slot in range(6)]
    for segment_id, at in keys + off_grid_keys + rng.sample(keys, 300):
        is_slow = (at // 1500 + segment_id // 3) % 3 == 0
        speed = rng.choice(
            [0.0, 7.5, 20.0, 30.0, 30.0, 39.5]
            if is_slow
            else [15.0, 40.0, 50.0, 100.0, *[60.0] * 7]
        )
        row = building.feature(segment_id, at, speed, rng.choice([3] * 20 + [2, 9]))
        for index in (
            rng.randrange(6),
            rng.choice([10, 21, 22]),
            rng.randrange(24, 31),
            rng.randrange(31, 55),
        ):
            row["coefficients"][index] = rng.choice([1.0] * 20 + [0.0, 0.5])
        row["coefficients"][rng.choice([6, 6, 6, 23, 23, 9])] = float(rng.randrange(3))
        row["coefficients"] = (row["coefficients"] + [0.0])[
            : rng.choice([55] * 30 + [0, 7, 8, 54, 56])
        ]
        rows.append(
            row
            | {
                "publish_time": rng.choice(
                    [(at + lag) * MICROS for lag in _PUBLISH_LAGS] + [0, -1]
                )
            }
        )
    return rows + rng.sample(rows, 100)


def _generate_predictions(rng: Random) -> list[dict]:
    rows = []
    for at in rng.choices(_generate_log_times(), k=600):
        key = {
            "segment_id": rng.randrange(1, 8),
            "timestamp": at,
            "metadata_version": rng.choice([3, 3, 3, 2]),
        }
        publish_time = rng.choice([(at + lag) * MICROS for lag in _PUBLISH_LAGS] + [0])
        rows.append(
            key
            | {
                "output": rng.choice([-2.0, 41.5, 58.0, 100.0]),
                "publish_time": publish_time,
            }
        )
    return _generate_messages(
        rng, rows, keep=("segment_id", "timestamp", "metadata_version")
    )


def _generate_ticks(rng: Random) -> list[dict]:
    run_times = {
        "real_start": 0,
        "simulation_start": _NIGHT,
        "simulation_end": _NIGHT + 6000,
    }
    return [
        {
            "tick_id": tick_id,
            "run_name": "test",
            "speed": rng.choice([1, 5]),
            "fetch_minutes": rng.choice([0, 5, 45]),
        }
        | {
            name: building.to_utc_datetime(at)
            for name, at in (run_times | {"tick": 60 * rng.randrange(-2, 25)}).items()
        }
        for tick_id in range(30)
    ]


def _generate_landing_json(rng: Random) -> tuple[list[dict], list[dict]]:
    def fuzz_json(value, prefix_keys: bool):
        """Randomly replace values and rename or drop keys. ``prefix_keys`` also enables ``+``-prefixed key variants."""
        if rng.random() < 0.008:
            return rng.choice(
                [None, None, "12", "1.5", "x", 3, 2.0, 2.5, 1e22, True, [], {}, [None]]
            )
        if isinstance(value, list):
            return [fuzz_json(item, prefix_keys) for item in value]
        if not isinstance(value, dict):
            return value
        fields = {}
        for key, item in value.items():
            key_variants = (
                [[key]] * 200
                + [[key.title()], []]
                + [[f"+{key}"], [key, f"+{key}"], [key, f"++{key}"]] * 9 * prefix_keys
            )
            fields |= {
                variant: fuzz_json(item, prefix_keys)
                for variant in rng.choice(key_variants)
            }
        return fields

    def make_body(value) -> str | None:
        text = json.dumps(value, indent=rng.choice([None, 1]))
        invalid_bodies = [
            None,
            "",
            "[]",
            "null",
            "<html>",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"\ufeff{text}",
            '{"a":NaN}',
        ]
        return rng.choice(
            [text] * 60
            + invalid_bodies
            + ['{"name": 1, "name": "twice", "events": []}']
        )

    event = {
        "id": "event-1",
        "status": "ACTIVE",
        "eventType": "INCIDENT",
        "severity": "Major",
        "created": "2024-11-05T08:00Z",
        "geography": {"type": "Point", "coordinates": [-122, 37.55]},
        "schedule": {
            "recurring_schedules": [{"startDate": "2024-11-01", "days": ["1"]}]
        },
        "roads": [
            {
                "name": "A1",
                "from": "Exit 3",
                "lanes_open": 2,
                "restrictions": [{"value": 3.25}],
            }
        ],
        "areas": [{"id": 5, "name": "Céder"}],
        "source_id": "S1",
    }
    observation = {
        "coord": {"lon": -122, "lat": 37.55},
        "weather": [{"id": 1, "main": "Rain"}, {"id": 2, "main": "Mist"}],
        "main": {"temp": 11.5, "sea_level": 1013, "ground_level_pressure": 1002},
        "rain": {"1h": 0.25, "last_1h": 9, "last_3h": 0},
        "visibility": 0,
        "dt": 1730793600,
        "name": "Alder",
    }
    poll_times = [
        building.to_utc_datetime(1730793600.000001 + 600 * i) for i in range(300)
    ]
    pages = [
        {
            "page_id": page_id,
            "polled_at": poll_times[page_id - page_id % 8],
            "district": page_id % 3,
            "page_offset": 20 * (page_id % 2),
            "body": make_body(
                {"events": [fuzz_json(event, True) for _ in range(page_id % 6)]}
            ),
        }
        for page_id in range(120)
    ]
    responses = [
        {
            "response_id": response_id,
            "polled_at": polled_at,
            "body": make_body(fuzz_json(observation, False)),
        }
        for response_id, polled_at in enumerate(poll_times)
    ]
    return pages, responses
