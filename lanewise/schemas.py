"""Explicit schemas for the landed payloads, archives and logs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lanewise.config import INCIDENTS, READINGS, WEATHER

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE, INSTANT = DateType(), TimestampType()
TEXTS = ArrayType(TEXT)
DOUBLES = ArrayType(DOUBLE)


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Transport metadata. ``publish_time`` is the arrival time in epoch microseconds, and ``attributes`` is JSON.
ENVELOPE = build_struct(
    subscription_name=TEXT, message_id=TEXT, publish_time=LONG, attributes=TEXT
)

LANE = build_struct(
    samples=LONG,
    flow=LONG,
    average_occupancy=DOUBLE,
    average_speed=DOUBLE,
    observed=BOOLEAN,
)
STATION_TOTALS = build_struct(
    time=TEXT,
    station_id=LONG,
    district=LONG,
    freeway=LONG,
    direction=TEXT,
    lane_type=TEXT,
    station_length=DOUBLE,
    samples=LONG,
    percentage_observed=LONG,
    total_flow=LONG,
    average_occupancy=DOUBLE,
    average_speed=DOUBLE,
)
READING = build_struct(STATION_TOTALS, lanes=ArrayType(LANE))

# An incident's coordinates are [longitude, latitude].
_POINT = build_struct(coordinates=DOUBLES, type=TEXT)
_AREAS = ArrayType(build_struct(id=LONG, name=TEXT, url=TEXT))
_RECURRENCE = build_struct(
    start_date=TEXT,
    end_date=TEXT,
    daily_start_time=TEXT,
    daily_end_time=TEXT,
    days=TEXTS,
)
_ROAD = build_struct(
    name=TEXT,
    **{"from": TEXT},
    to=TEXT,
    state=TEXT,
    direction=TEXT,
    impacted_lane_type=TEXT,
    road_advisory=TEXT,
    lane_status=TEXT,
    article=TEXT,
    areas=_AREAS,
    lanes_open=LONG,
    lanes_closed=LONG,
    impacted_systems=TEXTS,
    restrictions=ArrayType(build_struct(restriction_type=TEXT, value=DOUBLE)),
)
INCIDENT = build_struct(
    url=TEXT,
    jurisdiction_url=TEXT,
    id=TEXT,
    status=TEXT,
    headline=TEXT,
    event_type=TEXT,
    severity=TEXT,
    geography_point=_POINT,
    closure_geometry_point=_POINT,
    created=TEXT,
    updated=TEXT,
    schedule=build_struct(
        recurring_schedules=ArrayType(_RECURRENCE), exceptions=TEXTS, intervals=TEXTS
    ),
    timezone=TEXT,
    description=TEXT,
    event_subtypes=TEXTS,
    grouped_events=TEXTS,
    detour=TEXT,
    roads=ArrayType(_ROAD),
    areas=_AREAS,
    attachments=TEXTS,
    source_type=TEXT,
    source_id=TEXT,
)

_PRECIPITATION = build_struct(last_1h=DOUBLE, last_3h=DOUBLE)
WEATHER_REPORT = build_struct(
    coord=build_struct(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(build_struct(id=LONG, main=TEXT, description=TEXT, icon=TEXT)),
    base=TEXT,
    main=build_struct(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=LONG,
        humidity=LONG,
        sea_level_pressure=LONG,
        ground_level_pressure=LONG,
    ),
    visibility=LONG,
    wind=build_struct(speed=DOUBLE, deg=LONG, gust=DOUBLE),
    rain=_PRECIPITATION,
    snow=_PRECIPITATION,
    clouds=build_struct(all=LONG),
    dt=LONG,
    sys=build_struct(type=LONG, id=LONG, country=TEXT, sunrise=LONG, sunset=LONG),
    timezone=LONG,
    id=LONG,
    name=TEXT,
    cod=LONG,
)

PAYLOADS = {READINGS: READING, INCIDENTS: INCIDENT, WEATHER: WEATHER_REPORT}
MESSAGES = {feed: build_struct(payload, ENVELOPE) for feed, payload in PAYLOADS.items()}

# ``coefficients`` holds the model's inputs, and ``timestamp`` is the window end in epoch seconds.
FEATURE = build_struct(
    coefficients=DOUBLES, metadata_version=LONG, timestamp=LONG, segment_id=LONG
)
PREDICTION = build_struct(
    output=DOUBLE, metadata_version=LONG, timestamp=LONG, segment_id=LONG
)
FEATURE_MESSAGE = build_struct(FEATURE, ENVELOPE)
PREDICTION_MESSAGE = build_struct(PREDICTION, ENVELOPE)

# A segment's points are [latitude, longitude], and ``station_ids`` maps each station to the miles it covers.
SEGMENT = build_struct(
    id=LONG,
    city=TEXT,
    start_postmile=DOUBLE,
    end_postmile=DOUBLE,
    representative_postmile=DOUBLE,
    start_point=DOUBLES,
    end_point=DOUBLES,
    representative_point=DOUBLES,
    station_ids=MapType(TEXT, DOUBLE),
)
NETWORK_DOCUMENT = build_struct(segments=ArrayType(SEGMENT), model=DOUBLES)
METADATA = build_struct(version=LONG, corridor_id=LONG, data=TEXT)

DETECTOR_LINE = build_struct(file_name=TEXT, line_no=LONG, line=TEXT)
INCIDENT_PAGE = build_struct(
    page_id=LONG, polled_at=INSTANT, district=LONG, page_offset=LONG, body=TEXT
)
WEATHER_RESPONSE = build_struct(
    response_id=LONG, polled_at=INSTANT, segment_id=LONG, body=TEXT
)
REPLAY_TICK = build_struct(
    tick_id=LONG,
    run_name=TEXT,
    tick=INSTANT,
    real_start=INSTANT,
    simulation_start=INSTANT,
    simulation_end=INSTANT,
    speed=LONG,
    fetch_minutes=LONG,
)
