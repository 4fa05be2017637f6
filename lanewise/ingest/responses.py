"""Decode the two JSON feeds: incident pages and individual weather observations.

A body with duplicate keys is malformed unless it is decoded within ``allow_duplicate_keys``, as in the load jobs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    from_json,
    lit,
    posexplode_outer,
    substr,
    try_variant_get,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.functions.common import first_failed_check
from lanewise.functions.json_decoding import JsonFormat, parse_document
from lanewise.operators.frames import with_expensive_column

BYTE_ORDER_MARK = "\ufeff"

# Each format maps stored field names to the feed's JSON keys where the two differ.
INCIDENT_FORMAT = JsonFormat(
    schemas.INCIDENT,
    {"geography_point": "geography", "closure_geometry_point": "closure_geometry"},
    lenient_keys=True,
)
WEATHER_FORMAT = JsonFormat(
    schemas.WEATHER_REPORT,
    {
        "sea_level_pressure": "sea_level",
        "ground_level_pressure": "grnd_level",
        "last_1h": "1h",
        "last_3h": "3h",
    },
)


def with_events(pages: DataFrame) -> DataFrame:
    """Add each page's BOM-stripped JSON ``text``, parsed ``document`` and ``events`` array (null if missing)."""
    body = col("body")
    return (
        pages.withColumn(
            "text",
            when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(
                body
            ),
        )
        .withColumn("document", parse_document("text"))
        .withColumn("events", try_variant_get("document", "$.events", "array<variant>"))
    )


def decode_incidents(
    pages: DataFrame, payload: StructType = schemas.INCIDENT, *carry: str
) -> DataFrame:
    """Explode pages into one row per event, with its ``position``. A page with no ``events`` array yields one row.

    Rejected rows have a ``reason`` and their raw text in ``body``. An invalid event does not invalidate its page.
    """
    feed_format = replace(INCIDENT_FORMAT, schema=payload)
    body = col("body")
    events = col("events")
    page_error = first_failed_check(
        malformed_body=col("document").isNotNull(), no_events=events.isNotNull()
    )
    event_texts = from_json("text", "events array<string>")["events"]
    parsed_df = with_events(pages).select(
        "page_id",
        "polled_at",
        *carry,
        page_error.alias("fault"),
        when(events.isNull(), body).alias("body"),
        arrays_zip(events.alias("document"), event_texts.alias("text")).alias("events"),
    )
    exploded_df = parsed_df.select(
        "*", posexplode_outer(events).alias("position", "event")
    )
    # A JSON string element loses its quotes when extracted as text, so it could be mistaken for an object.
    is_fast_path = (
        feed_format.plainly_fits("event.text")
        & col("event.document").try_cast("struct<>").isNotNull()
    )
    return _build_decoded_rows(
        exploded_df.filter(col("position").isNotNull() | col("fault").isNotNull()),
        origin=["page_id", "position", *carry],
        reason=coalesce(
            "fault", when(~is_fast_path, feed_format.problem("event.document"))
        ),
        payload=feed_format.decode("event.text"),
        raw_text=coalesce(body, "event.text"),
    )


def decode_weather(
    responses: DataFrame, payload: StructType = schemas.WEATHER_REPORT, *carry: str
) -> DataFrame:
    """Decode one row per response. Rows that fail schema validation get a ``reason`` and keep their raw ``body``."""
    feed_format = replace(WEATHER_FORMAT, schema=payload)
    prechecked_df = responses.withColumn("plain", feed_format.plainly_fits("body"))
    error = when(col("document").isNull(), "malformed_body").otherwise(
        feed_format.problem("document")
    )
    return _build_decoded_rows(
        prechecked_df.withColumn(
            "document", when(~col("plain"), parse_document("body"))
        ),
        origin=["response_id", *carry],
        reason=when(~col("plain"), error),
        payload=feed_format.decode("body"),
        raw_text=col("body"),
    )


def _build_decoded_rows(
    df: DataFrame, origin: list[str], reason: Column, payload: Column, raw_text: Column
) -> DataFrame:
    is_valid = col("reason").isNull()
    decoded_df = with_expensive_column(df, "reason", reason).withColumn(
        "payload", when(is_valid, payload)
    )
    publish_time = unix_micros("polled_at").alias("publish_time")
    return decoded_df.select(
        *origin,
        "payload.*",
        publish_time,
        "reason",
        when(~is_valid, raw_text).alias("body"),
    )
