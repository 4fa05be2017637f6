"""Online schema evolution for feed archives, and recovery of responses quarantined for unknown fields."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lanewise import schemas
from lanewise.config import WEATHER
from lanewise.functions.json_decoding import SCALAR_TYPES, allow_duplicate_keys
from lanewise.ingest.loading import Destination, decode_messages
from lanewise.operators.frames import prevent_broadcast
from lanewise.sources import layouts
from lanewise.sources.archives import FeedSchema
from lanewise.sources.evolution import (
    IncompatibleSchemaError,
    find_added_fields,
    merge_schemas,
)
from lanewise.sources.tables import Load, Table
from lanewise.sources.workspace import intermediates

# Source metadata columns that loads carry alongside the payload.
_ORIGIN_COLUMNS = ("page_id", "position", "response_id", "file_name", "file_size")
_RESERVED_COLUMNS = {
    *schemas.ENVELOPE.names,
    *layouts.LOAD_METADATA_COLUMNS,
    *_ORIGIN_COLUMNS,
    "reason",
    "body",
    "line",
    "message",
}


def evolve_feed_schema(
    destination: Destination, payload_schema: StructType
) -> FeedSchema:
    """Add new optional fields from ``payload_schema``, at any depth, to a feed's archive and return the new schema.

    Existing files are not rewritten and return null for the new fields. Subsequent loads, including those of running
    streams, decode with the new schema and tag rows with its ``schema_version``. No version is created if no fields are
    added. Dropping a field or changing its type raises :class:`IncompatibleSchemaError` without applying any changes.
    """
    destination, current_schema = destination.current()
    if not find_added_fields(current_schema.payload, payload_schema):
        return current_schema
    if conflicts := _RESERVED_COLUMNS.intersection(
        name.lower() for name in payload_schema.names
    ):
        raise IncompatibleSchemaError(
            f"{min(conflicts)} is a column that loads keep beside the payload"
        )
    _require_decodable(payload_schema, "$")
    new_schema = FeedSchema(
        current_schema.version + 1,
        merge_schemas(current_schema.payload, payload_schema),
    )
    # Widen the archive first so that no load decodes a field it cannot store.
    new_schema.record_in(
        destination.archive.widen(
            schemas.build_struct(new_schema.payload, schema_version=schemas.INT)
        )
    )
    return new_schema


def read_versioned(archive: Table) -> DataFrame:
    """Read an archive using its latest schema, including the ``schema_version`` each row was loaded with."""
    df = archive.current().read()
    version = col("schema_version") if "schema_version" in df.columns else lit(None)
    return df.withColumn("schema_version", coalesce(version, lit(1)))


def recover_quarantined(destination: Destination) -> int:
    """Reprocess quarantined responses, move those now valid to the archive, and return the number of rows added.

    Invalid responses stay quarantined with their current rejection reason. Recovered rows keep their ``load_id``, and
    the ledger counts for those loads are adjusted. Rerunning after an interruption does not create duplicates. Only the
    weather feed rejects unknown fields, so this is a no-op for other feeds.
    """
    destination, schema = destination.current()
    archive = destination.archive
    quarantine = destination.quarantine
    spark = destination.archive.spark
    if destination.feed != WEATHER or schema.version == 1:
        return 0
    archive.journal.finish_interrupted()
    quarantine.finish_rewrites()
    with intermediates(spark, "recovery") as keep:
        with allow_duplicate_keys(spark):
            responses = quarantine.read().withColumn(
                "polled_at", timestamp_micros("publish_time")
            )
            decoded = keep(
                decode_messages(responses, WEATHER, schema, "load_id", "publish_date")
            )
        accepted, rejected = (
            decoded.filter(col("reason").isNull() == is_valid)
            for is_valid in (True, False)
        )
        load_ids, publish_dates = accepted.agg(
            collect_set("load_id"), collect_set("publish_date")
        ).first()
        if not load_ids:
            return 0
        n_recovered = _store_recovered(
            destination, keep(_exclude_archived(accepted, archive, publish_dates))
        )
        # Loads added by a running stream since the quarantine was read are left untouched.
        quarantine.swap_in(
            rejected.filter(col("load_id").isin(load_ids)), load_id=load_ids
        )
    return n_recovered


def _exclude_archived(
    accepted: DataFrame, archive: Table, publish_dates: Sequence[date]
) -> DataFrame:
    """Exclude rows already archived by a run that was interrupted before it updated the quarantine."""
    join_key = struct("message_id", "publish_time").alias("message")
    publish_date = col("publish_date")
    archived = archive.read().filter(col("schema_version") > 1)
    if "publish_date" in archived.columns:
        archived = archived.filter(
            publish_date.isin(publish_dates) | publish_date.isNull()
        )
    return (
        accepted.select("*", join_key)
        .join(prevent_broadcast(archived.select(join_key)), "message", "left_anti")
        .drop("message")
    )


def _store_recovered(destination: Destination, recovered: DataFrame) -> int:
    recovered_per_load = col("count")
    updates = {
        "n_loaded": col("n_loaded") + recovered_per_load,
        "n_rejected": col("n_rejected") - recovered_per_load,
        "recorded_at": current_timestamp(),
    }
    ledger_entries = (
        destination.load_counts()
        .join(recovered.groupBy("load_id").count(), "load_id")
        .withColumns(updates)
    )
    with Load(destination.archive.journal) as load:
        n_recovered = load.add(destination.archive, recovered, n_rows=count("*"))[
            "n_rows"
        ]
        if n_recovered:
            load.add(destination.ledger, ledger_entries)
            load.commit()
    return n_recovered


def _require_decodable(data_type: DataType, path: str) -> None:
    if isinstance(data_type, ArrayType):
        _require_decodable(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType) and len(data_type):
        for field in data_type:
            if not re.fullmatch(r"\w+", field.name, re.ASCII):
                raise IncompatibleSchemaError(
                    f"{path}.{field.name} must be named by letters, digits and underscores"
                )
            _require_decodable(field.dataType, f"{path}.{field.name}")
    elif data_type not in SCALAR_TYPES:
        raise IncompatibleSchemaError(
            f"{path} cannot be {data_type.simpleString()}, which no feed carries"
        )
