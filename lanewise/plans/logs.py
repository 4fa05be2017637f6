"""Sorted compaction and bucketing of the feature and prediction logs for efficient dashboard queries."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
    percentile_approx,
    unix_micros,
)
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.operators.dashboard import SegmentSelection, segment_overview
from lanewise.operators.frames import max_per_key, prevent_broadcast
from lanewise.operators.network import Network, read_metadata
from lanewise.operators.scoring import predict_speed, rejection_reason
from lanewise.plans.predictions import (
    to_prediction_messages,
    quarantine_rejected_features,
)
from lanewise.session import session_setting
from lanewise.sources import compaction, layouts
from lanewise.sources.catalog import BucketSpec, TableLayout
from lanewise.sources.tables import Load, Table, append_atomically

PANEL_ORDER = ("segment_id", "timestamp")
# The ``load_id`` of the predictions that :func:`score_missed_features` appends.
CATCH_UP_LOAD_ID = "missed-windows"


@dataclass(frozen=True)
class SegmentScanCost:
    """Scan metrics for one segment: the log's total files and rows, files containing the segment, and rows scanned."""

    n_files: int
    n_rows: int
    files_with_segment: int
    rows_read: int

    @property
    def share_read(self) -> float:
        return self.rows_read / max(self.n_rows, 1)


@dataclass(frozen=True)
class CompactionReport:
    """The rewritten partitions, and the scan cost of one segment before and after compaction."""

    partitions: list[str]
    segment_id: int
    before: SegmentScanCost
    after: SegmentScanCost


def measure_segment_scan_cost(log: Table, segment_id: int) -> SegmentScanCost:
    """Query one segment and use the scan metrics to measure the rows read after statistics-based data skipping."""
    log_df = log.read()
    segment_df = log_df.filter(col("segment_id") == segment_id).select(
        "_metadata.file_path"
    )
    plan = segment_df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    rows_read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    return SegmentScanCost(
        len(log_df.inputFiles()),
        log_df.count(),
        segment_df.distinct().count(),
        rows_read,
    )


def compact_log(
    log: Table, rows_per_file: int | None = None, segment_id: int | None = None
) -> CompactionReport:
    """Compact a log's small files, sorting by segment and time.

    Scan cost is measured on ``segment_id``, which defaults to the median segment. Per-micro-batch partitions are merged
    into one per stream and date, and take the stream's ``load_id``. Batch loads keep separate partitions so that they
    can still be overwritten.
    """
    if segment_id is None:
        segment_id = (
            log.read().agg(percentile_approx("segment_id", 0.5)).first()[0] or 0
        )
    cost_before = measure_segment_scan_cost(log, segment_id)
    partitions = compaction.compact_small_files(
        log, PANEL_ORDER, rows_per_file, layouts.without_batch_number
    )
    return CompactionReport(
        partitions, segment_id, cost_before, measure_segment_scan_cost(log, segment_id)
    )


@dataclass(frozen=True)
class ColocatedLogs:
    """Both logs as catalog tables bucketed identically by segment. Joins use one task per bucket and no shuffle."""

    features: Table
    predictions: Table

    def __post_init__(self):
        buckets = self.features.layout.buckets
        if (
            not buckets
            or buckets.order != PANEL_ORDER
            or buckets != self.predictions.layout.buckets
        ):
            raise ValueError(
                f"{self.features.address} and {self.predictions.address} need the same segment buckets"
            )

    @classmethod
    def open(
        cls, spark: SparkSession, features_table: str, predictions_table: str
    ) -> "ColocatedLogs":
        return cls(
            Table.open(spark, features_table), Table.open(spark, predictions_table)
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        features_table: str,
        predictions_table: str,
        n_buckets: int,
    ) -> "ColocatedLogs":
        """Create the log tables if they do not exist. ``n_buckets`` determines the join parallelism."""

        def create_table(name: str, schema: StructType) -> Table:
            layout = TableLayout(
                schemas.build_struct(schema, load_id=schemas.TEXT),
                buckets=BucketSpec(n_buckets, PANEL_ORDER),
            )
            return Table.create(spark, name, layout)

        return cls(
            create_table(features_table, schemas.FEATURE_MESSAGE),
            create_table(predictions_table, schemas.PREDICTION_MESSAGE),
        )

    def append_once(
        self, features: DataFrame, predictions: DataFrame, load_id: str
    ) -> None:
        """Append to both logs in one load, with one new file per bucket. This is the only shuffle the rows need."""
        n_buckets = self.features.layout.buckets.count
        features, predictions = (
            df.repartition(n_buckets, "segment_id") for df in (features, predictions)
        )
        append_atomically(
            load_id, (self.predictions, predictions), (self.features, features)
        )

    def overview(self, segments: SegmentSelection = None) -> DataFrame:
        """Return the dashboard overview without a shuffle. Filtering by ``segments`` enables bucket pruning."""
        return segment_overview(
            self.features.read(), self.predictions.read(), segments, colocated=True
        )

    def missed_features(self, network: Network) -> DataFrame:
        """Return one scorable feature row for each segment and window with no logged output from this model.

        Deduplication keeps the latest published row, breaking ties by the greatest feature vector.
        """
        is_scored = (col("metadata_version") == network.version) & col(
            "output"
        ).isNotNull()
        scored_keys = self.predictions.read().filter(is_scored).select(*PANEL_ORDER)
        scorable_df = self.features.read().filter(rejection_reason(network).isNull())
        unscored_df = scorable_df.join(
            prevent_broadcast(scored_keys), list(PANEL_ORDER), "left_anti"
        )
        return max_per_key(
            unscored_df,
            PANEL_ORDER,
            ["publish_time", "coefficients", "metadata_version", "message_id"],
        )


def score_missed_features(
    logs: ColocatedLogs, version: int, metadata: str, quarantine_table: str
) -> int:
    """Append one prediction for each row of :meth:`~ColocatedLogs.missed_features`, and return the number appended.

    Existing prediction files are not rewritten. Feature rows with a mismatched version or vector length are written to
    ``quarantine_table`` with their rejection reason. An unknown version fails the job before any write, and retrying an
    interrupted run creates no duplicate predictions.
    """
    spark = logs.features.spark
    network = Network.load(read_metadata(spark, metadata), version)
    quarantine_rejected_features(
        logs.features.read(),
        network,
        Table.create(spark, quarantine_table, layouts.REJECTED_FEATURES),
    )
    logs.predictions.journal.finish_interrupted()
    scored_df = predict_speed(logs.missed_features(network), network).withColumn(
        "load_id", lit(CATCH_UP_LOAD_ID)
    )
    message_id = concat_ws(":", "load_id", "metadata_version", *PANEL_ORDER)
    messages = to_prediction_messages(
        scored_df, message_id, unix_micros(current_timestamp())
    )
    with allow_bucketed_join(spark), Load(logs.predictions.journal) as load:
        n_scored = load.add(logs.predictions, messages, n_rows=count("*"))["n_rows"]
        if n_scored:
            load.commit()
    return n_scored


def allow_bucketed_join(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow joins on segment and time to use segment-only bucketing without a shuffle."""
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )
