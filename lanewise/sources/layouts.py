"""Schemas and partitioning of the application's tables.

``load_id`` identifies the file, micro-batch or run that a row came from. Every table supports exactly-once loads, but only
tables partitioned by ``load_id`` also allow a load to be overwritten with corrected data.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.config import INCIDENTS, READINGS, WEATHER
from lanewise.schemas import DATE, INSTANT, INT, LONG, TEXT, build_struct
from lanewise.sources.catalog import TableLayout

# A bucket can hold any number of files. More buckets only reduce how much of the table a small merge rewrites.
NUM_KEY_BUCKETS = 8
# Metadata columns that a table may store alongside a message.
LOAD_METADATA_COLUMNS = ("publish_date", "load_id", "schema_version")


def partitioned_by_date_and_load(schema: StructType) -> TableLayout:
    return TableLayout(
        build_struct(schema, publish_date=DATE, load_id=TEXT),
        ("publish_date", "load_id"),
    )


def partitioned_by_date(schema: StructType) -> TableLayout:
    return TableLayout(
        build_struct(schema, publish_date=DATE, load_id=TEXT), ("publish_date",)
    )


def partitioned_by_load(schema: StructType) -> TableLayout:
    return TableLayout(build_struct(schema, load_id=TEXT), ("load_id",))


def without_batch_number(partition: str) -> str:
    """Strip the batch number from a micro-batch's partition name, leaving the stream ID. Other names are unchanged."""
    return re.sub(r"\b(load_id=[0-9a-f-]{36})-\d{10}$", r"\1", partition)


def partitioned_by_key_bucket(schema: StructType) -> TableLayout:
    return TableLayout(build_struct(schema, bucket=INT), ("bucket",))


def key_bucket(key_column: str) -> Column:
    """Return the hash bucket of ``key_column``, used to partition a keyed table."""
    return pmod(F.hash(key_column), lit(NUM_KEY_BUCKETS))


ARCHIVES = {
    READINGS: partitioned_by_date(schemas.MESSAGES[READINGS]),
    INCIDENTS: partitioned_by_date_and_load(schemas.MESSAGES[INCIDENTS]),
    WEATHER: partitioned_by_date_and_load(schemas.MESSAGES[WEATHER]),
}
QUARANTINES = {
    READINGS: TableLayout(
        build_struct(file_name=TEXT, line=TEXT, reason=TEXT, load_id=TEXT)
    ),
    INCIDENTS: partitioned_by_date_and_load(
        build_struct(
            page_id=LONG, position=INT, body=TEXT, reason=TEXT, publish_time=LONG
        )
    ),
    WEATHER: partitioned_by_date_and_load(
        build_struct(response_id=LONG, body=TEXT, reason=TEXT, publish_time=LONG)
    ),
}
# A row with ``damage`` set records one version of a file, identified by its size, that failed to load.
LEDGER = TableLayout(
    build_struct(
        load_id=TEXT,
        n_loaded=LONG,
        n_rejected=LONG,
        recorded_at=INSTANT,
        damage=TEXT,
        file_size=LONG,
    )
)
FEATURES = TableLayout(
    build_struct(schemas.FEATURE_MESSAGE, publish_date=DATE),
    ("publish_date", "metadata_version"),
)
PREDICTIONS = partitioned_by_date_and_load(schemas.PREDICTION_MESSAGE)
REJECTED_FEATURES = partitioned_by_date_and_load(
    build_struct(schemas.FEATURE_MESSAGE, reason=TEXT)
)
