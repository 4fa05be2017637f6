"""Load raw payloads exactly once, writing valid rows to the feed's archive and invalid rows to its quarantine."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.config import INCIDENTS, WEATHER
from lanewise.functions.json_decoding import allow_duplicate_keys
from lanewise.functions.times import publish_date
from lanewise.ingest.readings import decode_readings
from lanewise.ingest.responses import decode_incidents, decode_weather
from lanewise.operators.frames import (
    cached,
    max_per_key,
    union_all,
    repartition_small_scan,
)
from lanewise.schemas import LONG, TEXT, build_struct
from lanewise.session import get_parallelism
from lanewise.sources import layouts
from lanewise.sources.archives import FeedSchema
from lanewise.sources.integrity import find_corrupt_files
from lanewise.sources.landing import list_daily_files, read_files, read_responses
from lanewise.sources.tables import Load, Table
from lanewise.sources.warehouse import Warehouse

# Lower and upper bounds on the target number of compressed bytes decoded per task.
GZIP_BYTES_PER_TASK = (2**19, 2**25)
FILES_PER_LOAD = 5000
FILE_REPORT_SCHEMA = build_struct(
    file_name=TEXT, n_loaded=LONG, n_rejected=LONG, status=TEXT
)

# Schema of the single quarantine row written in place of a corrupt file's lines.
_FILE_NOTICE_SCHEMA = build_struct(file_name=TEXT, reason=TEXT, publish_time=LONG)
# Maps each JSON feed to its decoder and the columns that identify a decoded row's source.
_DECODERS = {
    INCIDENTS: (decode_incidents, ("page_id", "position")),
    WEATHER: (decode_weather, ("response_id",)),
}


class RejectedPayloadError(ValueError):
    """Raised when a strict load encounters a payload or file that would otherwise be quarantined."""


@dataclass(frozen=True)
class Destination:
    """Target tables for a feed. The ledger records completed loads and corrupt files."""

    feed: str
    archive: Table
    quarantine: Table
    ledger: Table

    @classmethod
    def open(
        cls, spark: SparkSession, warehouse: Warehouse, feed: str
    ) -> "Destination":
        """Open the existing archive with its schema unchanged, and create the quarantine and ledger if needed."""
        return cls(
            feed,
            Table.open(spark, warehouse.archives.path(feed)),
            Table.create(spark, warehouse.quarantine(feed), layouts.QUARANTINES[feed]),
            Table.create(spark, warehouse.ledger(feed), layouts.LEDGER).widen(
                layouts.LEDGER.schema
            ),
        )

    def current(self) -> tuple["Destination", FeedSchema]:
        """Return the refreshed destination and latest feed schema. The archive contains every field of that schema."""
        schema = FeedSchema.of(self.archive.spark, self.archive.path, self.feed)
        return (
            Destination(
                self.feed, self.archive.current(), self.quarantine, self.ledger
            ),
            schema,
        )

    def add(
        self,
        decoded_df: DataFrame,
        parts: Mapping[str, Mapping],
        load_id: str | None = None,
        strict: bool = False,
    ) -> list[dict]:
        """Route rows to the archive or quarantine by ``reason`` and update the ledger, all in one atomic load.

        The ``load_id`` column identifies the part of the load that each row belongs to, such as its source file.
        Writes and returns one ledger entry per item in ``parts``, holding the given values and the row counts. In
        ``strict`` mode, a rejected row raises an error instead.
        """
        with cached(
            decoded_df.withColumn("publish_date", publish_date())
        ) as rows, Load(self.archive.journal) as load:
            routes = self._routes(rows, strict)
            count_expr = _rows_per_part(len(parts))
            # The first write fills the cache. A concurrent second write would wait on its blocks or decode them again.
            metrics = {
                name: load.add(*route, tally=count_expr)
                for name, route in routes.items()
            }
            entries = _build_ledger_entries(parts, metrics)
            load.add(
                self.ledger,
                _create_local_df(self.ledger.spark, entries, layouts.LEDGER.schema),
            )
            load.commit(load_id)
        return entries

    def replace(
        self, decoded_df: DataFrame, load_id: str, strict: bool = False
    ) -> None:
        """Write a single-part load like :meth:`add`, overwriting any earlier load with the same ID."""
        metrics = {}
        with cached(decoded_df.withColumn("publish_date", publish_date())) as rows:
            for name, (table, routed_df) in self._routes(rows, strict).items():
                observation = Observation()
                table.replace_partitions(
                    routed_df.observe(observation, _rows_per_part(1).alias("tally")),
                    load_id=[load_id],
                )
                metrics[name] = observation.get
        entries = _build_ledger_entries({load_id: {}}, metrics)
        self.ledger.append(
            _create_local_df(self.ledger.spark, entries, layouts.LEDGER.schema)
        )

    def load_counts(self) -> DataFrame:
        """Return ``load_id, n_loaded, n_rejected`` from the latest ledger entry of each completed load."""
        completed_df = self.ledger.read().where(col("damage").isNull())
        return max_per_key(
            completed_df, ["load_id"], ["recorded_at", "n_loaded", "n_rejected"]
        ).drop("recorded_at")

    def _routes(
        self, rows: DataFrame, strict: bool
    ) -> dict[str, tuple[Table, DataFrame]]:
        is_rejected = col("reason").isNotNull()
        if strict and (
            first_rejected := rows.where(is_rejected)
            .select("load_id", "reason")
            .first()
        ):
            raise RejectedPayloadError(
                f"{self.feed} load {first_rejected.load_id}: {first_rejected.reason}"
            )
        valid_df = rows.where(~is_rejected)
        rejected_df = rows.where(is_rejected)
        return {
            "n_loaded": (self.archive, valid_df),
            "n_rejected": (self.quarantine, rejected_df),
        }


def with_envelope(rows: DataFrame, subscription: str, *origin: str) -> DataFrame:
    """Add the remaining envelope columns to rows with a ``publish_time``. ``origin`` columns form the message ID."""
    return rows.withColumns(
        {
            "subscription_name": lit(subscription),
            "message_id": concat_ws(":", *origin),
            "attributes": to_json(struct(*origin)),
        }
    )


def decode_messages(
    responses: DataFrame, feed: str, schema: FeedSchema, *passthrough_cols: str
) -> DataFrame:
    """Decode incident pages or weather responses into archive rows using ``schema``. Invalid rows get a ``reason``."""
    decode, origin = _DECODERS[feed]
    decoded_df = decode(
        repartition_small_scan(responses), schema.payload, *passthrough_cols
    )
    return with_envelope(decoded_df, f"{feed}-archive", *origin).withColumn(
        "schema_version", lit(schema.version)
    )


def load_responses(
    responses: DataFrame,
    destination: Destination,
    load_id: str,
    strict: bool = False,
    replacing: bool = False,
) -> None:
    """Decode incident pages or weather responses with the feed's latest schema and write them as one load.

    If ``load_id`` already exists, the load is skipped, unless ``replacing`` is set to fully overwrite the earlier one.
    """
    destination, schema = destination.current()
    if not replacing and destination.archive.journal.finish(load_id) is not None:
        return
    with allow_duplicate_keys(responses.sparkSession):
        messages_df = decode_messages(responses, destination.feed, schema).withColumn(
            "load_id", lit(load_id)
        )
        if replacing:
            destination.replace(messages_df, load_id, strict)
        else:
            destination.add(messages_df, {load_id: {}}, load_id, strict)


def ingest_responses(
    landing: str, destination: Destination, load_id: str, strict: bool = False
) -> None:
    """Batch-load a complete directory of responses. Use ``streaming.ingest`` if files are still arriving.

    An existing load with the same ID is overwritten if the archive is partitioned by ``load_id``. In other archives,
    repeating a load is a no-op.
    """
    archive = destination.archive
    responses = read_responses(archive.spark, landing, destination.feed)
    load_responses(
        responses,
        destination,
        load_id,
        strict,
        replacing="load_id" in archive.layout.partition_by,
    )


def ingest_readings(
    landing: str,
    destination: Destination,
    days: Sequence[date] | None = (),
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed detector files for ``days`` (default: the local day before ``as_of``; ``None``: all days).

    The archive may have any layout. Files not yet in the ledger are loaded in batches of :data:`FILES_PER_LOAD`, and
    each batch is committed atomically to the archive, quarantine and ledger. A corrupt file is quarantined by name,
    does not block other files, and is retried on every later run.

    Returns ``file_name, n_loaded, n_rejected, status`` for every landed file of these days. The status is ``loaded``
    (by this run), ``skipped`` (with the counts from the run that loaded it) or ``damaged``. In ``strict`` mode, the run
    fails on a corrupt file or on any file reported by :func:`find_changed_files`.
    """
    spark = destination.archive.spark
    destination.archive.journal.finish_interrupted()
    files = _with_load_history(
        list_daily_files(spark, landing, days, as_of), destination.ledger
    ).collect()
    if strict and (
        changed := [
            file.load_id
            for file in files
            if file.loaded_size not in (None, file.file_size)
        ]
    ):
        raise RejectedPayloadError(
            f"{destination.feed} load {min(changed)}: changed since it was loaded"
        )

    results = {
        file.load_id: file.asDict() | {"status": "skipped"}
        for file in files
        if file.n_loaded is not None
    }
    pending_files = [file for file in files if file.n_loaded is None]
    results |= {
        file.load_id: {"n_loaded": 0, "n_rejected": 0, "status": "damaged"}
        for file in pending_files
    }
    for start in range(0, len(pending_files), FILES_PER_LOAD):
        entries = _load_files(
            landing, destination, pending_files[start : start + FILES_PER_LOAD], strict
        )
        results |= {
            entry["load_id"]: entry | {"status": "loaded"}
            for entry in entries
            if not entry["damage"]
        }
    return _create_local_df(
        spark,
        [result | {"file_name": name} for name, result in results.items()],
        FILE_REPORT_SCHEMA,
    )


def find_changed_files(
    landing: str,
    destination: Destination,
    days: Sequence[date] | None = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return ``file_name, loaded_size, file_size`` for landed files whose size has changed since they were loaded.

    A download truncated between two gzip members looks valid and is only detected once a later copy arrives. Files are
    never reloaded, so these need manual follow-up. The check does not open the files.
    """
    files_df = _with_load_history(
        list_daily_files(destination.ledger.spark, landing, days, as_of),
        destination.ledger,
    )
    changed_df = files_df.where(col("loaded_size") != col("file_size"))
    return changed_df.select(
        col("load_id").alias("file_name"), "loaded_size", "file_size"
    )


def _with_load_history(files: DataFrame, ledger: Table) -> DataFrame:
    """Join files to their latest load's counts and size. ``on_record`` flags files logged as corrupt at this size."""
    is_intact = col("damage").isNull()
    size = col("file_size")
    load_stats = struct(
        "recorded_at", "n_loaded", "n_rejected", size.alias("loaded_size")
    )
    history_df = (
        ledger.read()
        .groupBy("load_id")
        .agg(
            F.max(when(is_intact, load_stats)).alias("loaded"),
            collect_set(when(~is_intact, size)).alias("damaged_sizes"),
        )
    )
    joined_df = files.withColumnRenamed("file_name", "load_id").join(
        history_df, "load_id", "left"
    )
    return joined_df.select(
        "load_id",
        size,
        "loaded.*",
        array_contains("damaged_sizes", size).alias("on_record"),
    )


def _load_files(
    landing: str, destination: Destination, files: Sequence[Row], strict: bool
) -> list[dict]:
    """Load a batch of ``files`` and return their new ledger entries. Each corrupt file version is recorded once."""
    (destination, schema), spark = destination.current(), destination.archive.spark
    file_errors = find_corrupt_files(
        spark, landing, {file.load_id: file.file_size for file in files}
    )
    if strict and file_errors:
        raise RejectedPayloadError(
            f"{destination.feed} load {min(file_errors)}: {file_errors[min(file_errors)]}"
        )
    intact_files = {
        file.load_id: file.file_size
        for file in files
        if file.load_id not in file_errors
    }
    parts = {
        file.load_id: {
            "file_size": file.file_size,
            "damage": file_errors.get(file.load_id),
        }
        for file in files
        if file.load_id in intact_files or not file.on_record
    }
    error_rows = [
        {"file_name": name, "reason": file_errors[name]}
        for name in parts
        if name in file_errors
    ]
    dfs = (
        [_create_local_df(spark, error_rows, _FILE_NOTICE_SCHEMA)] if error_rows else []
    )
    if intact_files:
        lines = _repartition_large_files(
            read_files(spark, landing, list(intact_files)), sum(intact_files.values())
        )
        dfs.append(
            decode_readings(lines).withColumn(
                "line", when(col("reason").isNotNull(), col("line"))
            )
        )
    metadata_cols = {"load_id": col("file_name"), "schema_version": lit(schema.version)}
    return (
        destination.add(union_all(dfs).withColumns(metadata_cols), parts, strict=strict)
        if dfs
        else []
    )


def _build_ledger_entries(
    parts: Mapping[str, Mapping], metrics: Mapping[str, Mapping]
) -> list[dict]:
    row_counts = {name: dict(observed["tally"]) for name, observed in metrics.items()}
    now = datetime.now(UTC)
    return [
        {
            "load_id": part,
            "recorded_at": now,
            **values,
            **{name: row_counts[name].get(part, 0) for name in row_counts},
        }
        for part, values in parts.items()
    ]


def _rows_per_part(n_parts: int) -> Column:
    """Aggregate rows into ``(load_id, count)`` pairs. Counts are exact because the sketch can track every ID."""
    return expr(f"approx_top_k(load_id, {n_parts}, {2 * n_parts + 8})")


def _create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema))
    ).coalesce(1)


def _repartition_large_files(lines: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition the lines of large files before the much slower decoding step, since gzip is not splittable.

    Small files are not shuffled. The size filters are pushed down to the file listing, so no file is read twice.
    """
    min_bytes, max_bytes = GZIP_BYTES_PER_TASK
    bytes_per_slot = total_bytes // get_parallelism(lines.sparkSession)
    bytes_per_task = min(max(bytes_per_slot, min_bytes), max_bytes)
    is_large = col("file_size") > bytes_per_task
    # A gzip file is read sequentially by one task, so the salt is deterministic across task retries.
    salt = pmod(monotonically_increasing_id(), ceil(col("file_size") / bytes_per_task))
    n_tasks = total_bytes // bytes_per_task + 1
    partition_id = pmod(F.hash("file_name") + salt, lit(n_tasks)).cast("int")
    shuffled_df = (
        lines.where(is_large)
        .withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )
    return lines.where(~is_large).unionByName(shuffled_df)
