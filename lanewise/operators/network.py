"""The versioned road network and speed model, stored as one JSON document per version and corridor."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    map_values,
    octet_length,
    size,
    struct,
)

from lanewise import schemas
from lanewise.operators.frames import (
    get_broadcast_threshold,
    salted_join,
    prevent_broadcast,
)
from lanewise.sources.tables import read_with_schema
from lanewise.sources.workspace import Materializer, materialize


class UnknownVersionError(LookupError):
    """Raised when no metadata document has the requested version."""


def read_metadata(spark: SparkSession, location: str) -> DataFrame:
    return read_with_schema(spark, location, schemas.METADATA)


def parse_document_field(name: str, data: Column | str = "data") -> Column:
    """Parse the ``segments`` or ``model`` field of a JSON document using its declared schema."""
    return from_json(
        data, schemas.build_struct(**{name: schemas.NETWORK_DOCUMENT[name].dataType})
    )[name]


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Drop duplicate metadata documents."""
    return documents.select(schemas.METADATA.names).distinct()


def unnest_segments(documents: DataFrame, **document_cols: Column) -> DataFrame:
    """Return one row per version and segment with its JSON fields, coordinates, size and any ``document_cols``."""
    segments = deduplicate_documents(documents).withColumns(document_cols)
    segments = segments.select(
        "version",
        "corridor_id",
        *document_cols,
        inline(parse_document_field("segments")),
    )
    return segments.withColumnRenamed("id", "segment_id").withColumns(
        {
            "latitude": get("representative_point", 0),
            "longitude": get("representative_point", 1),
            "length": col("end_postmile") - col("start_postmile"),
            "n_stations": size("station_ids"),
            "total_weight": aggregate(
                map_values("station_ids"),
                lit(0.0),
                lambda total, weight: total + weight,
            ),
        }
    )


def build_station_bridge(segments: DataFrame) -> DataFrame:
    """Build the segment-to-station bridge table, where ``weight`` is the number of miles the station covers."""
    exploded = segments.select(
        "*", explode("station_ids").alias("station_key", "weight")
    )
    return exploded.withColumn("station_id", col("station_key").cast("long")).drop(
        "station_ids", "station_key"
    )


def get_stored_models(documents: DataFrame) -> DataFrame:
    """Return ``version, model``. All documents of a version contain the same model, so only one is parsed."""
    per_version = documents.groupBy("version").agg(F.min("data").alias("data"))
    return per_version.select("version", parse_document_field("model").alias("model"))


def list_stored_versions(documents: DataFrame) -> list[int]:
    """Collect the released versions in ascending order. The result does not grow with the size of the network."""
    return sorted(
        row.version for row in documents.select("version").distinct().collect()
    )


@dataclass(frozen=True)
class Network:
    """One version of the road network. Segments stay distributed; only the model weights are held on the driver."""

    version: int
    segments: DataFrame
    model: tuple[float, ...]
    n_bytes: int

    @classmethod
    def load(cls, documents: DataFrame, version: int) -> "Network":
        """Load a version and compute its size in bytes. Raise :class:`UnknownVersionError` if it does not exist."""
        version_docs = documents.filter(col("version") == version)
        n_bytes, model = version_docs.agg(
            F.sum(octet_length("data")), parse_document_field("model", F.min("data"))
        ).first()
        if n_bytes is None:
            raise UnknownVersionError(f"there is no metadata version {version}")
        # Coalesce documents that are small enough to broadcast, so deduplicating them needs no shuffle.
        segments = unnest_segments(
            version_docs.coalesce(1)
            if n_bytes <= get_broadcast_threshold(documents.sparkSession)
            else version_docs
        )
        return cls(version, segments, tuple(model or ()), n_bytes)

    def materialized(self) -> "Network":
        """Return a copy with materialized segments, so jobs that reuse the network parse its documents only once."""
        return replace(self, segments=materialize(self.segments, "segments"))

    def only(self, segment_ids: DataFrame, keep: Materializer) -> "Network":
        """Return a copy filtered to the segments in ``segment_ids`` and materialized with ``keep``."""
        return replace(
            self,
            segments=keep(self.segments.join(segment_ids, "segment_id", "left_semi")),
        )

    @property
    def stations(self) -> DataFrame:
        return build_station_bridge(self.segments)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` that has a few narrow rows per segment of this network.

        The network grows with the data, so the lookup is broadcast only if its measured size fits the session's
        broadcast threshold. Otherwise both sides are shuffled. If ``df`` is not already aggregated per key, pass the
        columns to salt on as ``spread_by`` to split hot keys.
        """
        if self.fits_broadcast(lookup):
            return df.join(broadcast(lookup), list(on), how)
        if spread_by:
            return salted_join(df, lookup, on, spread_by, how)
        return df.join(prevent_broadcast(lookup), list(on), how)

    def attach_segment(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Inner join ``df`` to this network's segments on ``segment_id``, adding the given segment ``columns``."""
        return self.join(
            df, self.segments.select("segment_id", *columns), ["segment_id"]
        )

    def fits_broadcast(self, lookup: DataFrame) -> bool:
        """Check whether ``lookup`` fits the broadcast threshold.

        No Spark job is needed if the documents already fit. Otherwise the much narrower lookup itself is measured.
        """
        threshold = get_broadcast_threshold(lookup.sparkSession)
        if threshold < 0 or self.n_bytes <= threshold:
            return threshold >= 0
        row_bytes = octet_length(struct("*").cast("string")) + 8 * (
            len(lookup.columns) + 1
        )
        return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
