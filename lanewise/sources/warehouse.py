"""Standard addresses of the application's tables, either under a root directory or in a catalog database."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lanewise.config import FEEDS
from lanewise.sources import layouts
from lanewise.sources.archives import Archives
from lanewise.sources.catalog import is_catalog_name
from lanewise.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """Resolves table addresses under ``root``: a directory path or, if it contains no slash, an existing database."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Create each feed's archive, quarantine and ledger tables, plus the feature and prediction tables, if missing."""
        warehouse = cls(root)
        for feed in FEEDS:
            Table.create(spark, warehouse.table(feed), layouts.ARCHIVES[feed])
            Table.create(spark, warehouse.quarantine(feed), layouts.QUARANTINES[feed])
            Table.create(spark, warehouse.ledger(feed), layouts.LEDGER)
        Table.create(spark, warehouse.features, layouts.FEATURES)
        Table.create(spark, warehouse.predictions, layouts.PREDICTIONS)
        return warehouse

    def table(self, *parts: str) -> str:
        """Return a table address: ``root/a/b`` for a directory, or ``root.a_b`` for a database."""
        return (
            f"{self.root}.{'_'.join(parts)}"
            if is_catalog_name(self.root)
            else "/".join([str(self.root), *parts])
        )

    @property
    def archives(self) -> Archives:
        return Archives(*map(self.table, FEEDS))

    @property
    def features(self) -> str:
        return self.table("features")

    @property
    def predictions(self) -> str:
        return self.table("predictions")

    @property
    def set_aside(self) -> str:
        return self.table("set_aside")

    def ledger(self, feed: str) -> str:
        return self.table("ledgers", feed)

    def quarantine(self, table_name: str) -> str:
        return self.table("quarantine", table_name)

    def checkpoints(self, spark: SparkSession) -> str:
        """Return the root directory for streaming checkpoints."""
        return f"{spark.catalog.getDatabase(self.root).locationUri if is_catalog_name(self.root) else self.root}/checkpoints"
