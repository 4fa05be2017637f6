"""Playback of archives and logs: each scheduled tick replays one time slice of every source, exactly once.

Each destination is a plain table of payloads, stored in large files sorted by tick. The manifest records each emitted
slice, its tick offset, and the files that contain it. ``streaming.ticks`` consumes the manifest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    dense_rank,
    lit,
    row_number,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.operators.frames import union_all
from lanewise.operators.timeline import (
    Slices,
    get_run_status,
    strip_envelope,
    compute_tick_slices,
)
from lanewise.schemas import INSTANT, LONG, TEXT, TEXTS, build_struct
from lanewise.session import run_concurrently
from lanewise.sources import layouts
from lanewise.sources.archives import Feeds
from lanewise.sources.catalog import TableLayout
from lanewise.sources.tables import Load, Table

_SLICE_SCHEMA = build_struct(
    tick_id=LONG, feed=TEXT, run_name=TEXT, slice_start=LONG, slice_end=LONG
)
_SLICE_STATS_SCHEMA = build_struct(
    n_rows=LONG, first_publish_time=LONG, last_publish_time=LONG
)
# ``offset`` numbers all ticks in emission order; ``sequence`` numbers them per run and feed. Both start at 1.
MANIFEST_LAYOUT = TableLayout(
    build_struct(
        _SLICE_SCHEMA,
        _SLICE_STATS_SCHEMA,
        tick=INSTANT,
        offset=LONG,
        sequence=LONG,
        destination=TEXT,
        files=TEXTS,
    )
)

_MANIFEST_KEY = ["tick_id", "feed"]


@dataclass(frozen=True)
class PlaybackSource:
    """An archive or log to replay, with its payload schema, destination and fetch interval per tick.

    If ``interval`` is not set, each tick's ``fetch_minutes`` is used.
    """

    rows: DataFrame
    payload: StructType
    destination: str
    interval: timedelta | None = None


@dataclass(frozen=True)
class PlaybackReport:
    """The result of one :func:`run_playback` call.

    ``n_emitted`` is the number of rows written per source by this call. ``slices`` holds the stored row count and
    publish time range for each requested active tick and ``feed``, including slices emitted by earlier calls. ``runs``
    indicates which of the requested runs are ``finished``.
    """

    n_emitted: dict[str, int]
    slices: DataFrame
    runs: DataFrame


def run_playback(
    sources: Mapping[str, PlaybackSource],
    ticks: DataFrame,
    manifest_table: str,
    include_start: bool = False,
    shift: timedelta = timedelta(),
) -> PlaybackReport:
    """Replay the slices of the active ``ticks`` that are not yet in the manifest, offset in time by ``shift``.

    Each output row holds the unchanged payload, its ``tick_id``, and its ``slice_offset`` in microseconds, which
    consumers can use for pacing. All destinations and the manifest are committed in one load. Concurrent calls must not
    share a manifest, and reusing a ``tick_id`` for a different slice raises ``ValueError``.
    """
    spark = ticks.sparkSession
    manifest = Table.create(spark, manifest_table, MANIFEST_LAYOUT)
    manifest.journal.finish_interrupted()
    manifest_df = manifest.read()
    requested_df = union_all(
        compute_tick_slices(ticks, source.interval, shift).withColumn("feed", lit(name))
        for name, source in sources.items()
    )
    pending_df = (
        _get_pending_slices(requested_df, manifest_df)
        if manifest_df.inputFiles()
        else requested_df
    )

    with Load(manifest.journal) as load:

        def stage_source(name: str) -> tuple[int, DataFrame] | None:
            source = sources[name]
            slices = Slices.of(pending_df.filter(col("feed") == name))
            layout = TableLayout(
                build_struct(source.payload, tick_id=LONG, slice_offset=LONG)
            )
            table = Table.create(spark, source.destination, layout)
            if not slices.count:
                return None
            payload_df = strip_envelope(
                slices.select(source.rows, include_start),
                source.payload,
                "tick_id",
                "slice_offset",
            )
            metrics = load.add(
                table, payload_df.sortWithinPartitions("tick_id"), n_rows=count("*")
            )
            return metrics["n_rows"], _add_output_stats(
                slices.rows, load.staged(table), table.address
            )

        results = {
            name: result
            for name, result in run_concurrently(spark, stage_source, sources).items()
            if result
        }
        if results:
            # Write the manifest last so that a tick becomes visible to readers only after all its rows are available.
            load.add(
                manifest,
                _assign_offsets(
                    manifest_df, union_all(entries for _, entries in results.values())
                ),
            )
            load.commit()

    n_emitted = {name: results[name][0] if name in results else 0 for name in sources}
    slices = (
        manifest.read()
        .join(requested_df, _MANIFEST_KEY, "left_semi")
        .select(*_SLICE_SCHEMA.names, *_SLICE_STATS_SCHEMA.names)
    )
    return PlaybackReport(n_emitted, slices, get_run_status(ticks))


def backfill_slices(
    feeds: Feeds,
    ticks: DataFrame,
    folder: str,
    include_start: bool = False,
    intervals: Mapping[str, timedelta] | None = None,
) -> PlaybackReport:
    """Replay feeds or logs to ``folder/<name>`` with :func:`run_playback`, keeping fields added by schema evolution."""
    sources = {
        name: PlaybackSource(
            df, _get_payload_schema(df), f"{folder}/{name}", (intervals or {}).get(name)
        )
        for name, df in feeds.items()
    }
    return run_playback(sources, ticks, get_manifest_path(folder), include_start)


def get_manifest_path(folder: str) -> str:
    """Return the manifest path for backfills written to ``folder``."""
    return f"{folder}/slices"


def _get_payload_schema(archive_df: DataFrame) -> StructType:
    return archive_df.drop(
        *schemas.ENVELOPE.names, *layouts.LOAD_METADATA_COLUMNS
    ).schema


def _get_pending_slices(requested_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    pending_df = requested_df.join(manifest_df, _SLICE_SCHEMA.names, "left_anti")
    if conflict := pending_df.join(manifest_df, _MANIFEST_KEY, "left_semi").first():
        raise ValueError(
            f"tick {conflict.tick_id} has emitted another slice of {conflict.feed} already"
        )
    return pending_df


def _add_output_stats(
    slices: DataFrame, output_df: DataFrame, destination: str
) -> DataFrame:
    """Add each slice's row count, publish time range, destination and file names. Scans only two output columns."""
    file_stats = output_df.groupBy("tick_id", "_metadata.file_name").agg(
        count("*").alias("n_rows"),
        F.min("slice_offset").alias("first"),
        F.max("slice_offset").alias("last"),
    )
    return (
        union_all([slices.select("tick_id", struct("*").alias("slice")), file_stats])
        .groupBy("tick_id")
        .agg(
            *(
                F.max(f"slice.{name}").alias(name)
                for name in slices.drop("tick_id").columns
            ),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            (F.max("slice.slice_start") + F.min("first")).alias("first_publish_time"),
            (F.max("slice.slice_start") + F.max("last")).alias("last_publish_time"),
            lit(destination).alias("destination"),
            collect_list("file_name").alias("files"),
        )
    )


def _assign_offsets(manifest_df: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Assign ``offset`` and ``sequence`` to new entries. With one row per tick and feed, they fit in a single file."""
    emission_window = Window.orderBy(asc_nulls_last("offset"), "tick", "tick_id")
    offset_columns = {
        "offset": dense_rank().over(emission_window),
        "sequence": row_number().over(emission_window.partitionBy("run_name", "feed")),
        "is_new": col("offset").isNull(),
    }
    all_entries = union_all(
        [manifest_df.select(*_MANIFEST_KEY, "run_name", "tick", "offset"), new_entries]
    )
    return all_entries.repartition(1).withColumns(offset_columns).filter("is_new")
