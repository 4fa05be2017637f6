"""Nightly job: load yesterday's detector files, then append features for the day before yesterday."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from lanewise.config import FEEDS, READINGS
from lanewise.ingest.loading import Destination, find_changed_files, ingest_readings
from lanewise.operators.network import Network, read_metadata
from lanewise.plans.features import DAILY_LAG, append_day
from lanewise.sources.archives import Archives
from lanewise.sources.tables import Table, require_readable
from lanewise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyTables:
    """Catalog names or paths of the tables used by the nightly job. All must already exist.

    Incidents, weather and metadata are read-only inputs, so they may also be views or tables in another format.
    """

    archives: Archives
    metadata: str
    features: str
    quarantine: str
    ledger: str

    @classmethod
    def of(cls, warehouse: Warehouse, metadata: str) -> "NightlyTables":
        audit_tables = warehouse.quarantine(READINGS), warehouse.ledger(READINGS)
        return cls(warehouse.archives, metadata, warehouse.features, *audit_tables)


@dataclass(frozen=True)
class NightlyReport:
    """Metrics for one attempt of a nightly run: rows written per table, and counts of corrupt and changed files."""

    night: date
    rows_written: dict[str, int]
    n_damaged_files: int
    n_changed_files: int


def run_nightly_load(
    spark: SparkSession,
    run_date: date,
    version: int,
    landing_dir: str,
    tables: NightlyTables,
) -> NightlyReport:
    """Run the nightly job for the local ``run_date``, appending with each table's existing schema and partitioning.

    A missing table or an unknown version fails the run before any write. Features are built even if no files arrived.
    Reruns and retries are idempotent: each file is loaded once, and each day and version is appended once.
    """
    for feed in FEEDS:
        require_readable(spark, tables.archives.path(feed))
    features, quarantine, ledger = (
        Table.open(spark, address)
        for address in (tables.features, tables.quarantine, tables.ledger)
    )
    network = Network.load(read_metadata(spark, tables.metadata), version)

    destination = Destination(
        READINGS, Table.open(spark, tables.archives.readings), quarantine, ledger
    )
    days = [run_date - timedelta(days=1)]
    files = ingest_readings(landing_dir, destination, days)
    status = col("status")
    line_totals = (
        zeroifnull(F.sum(when(status == "loaded", col(name))))
        for name in ("n_loaded", "n_rejected")
    )
    n_loaded, n_rejected, n_damaged = files.agg(
        *line_totals, count_if(status == "damaged")
    ).first()
    n_changed = find_changed_files(landing_dir, destination, days).count()

    n_features = append_day(run_date - DAILY_LAG, network, tables.archives, features)
    rows_written = {
        destination.archive.address: n_loaded,
        quarantine.address: n_rejected,
        features.address: n_features,
    }
    return NightlyReport(run_date, rows_written, n_damaged, n_changed)
