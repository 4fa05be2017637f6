"""The cluster's shared working directory, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lanewise.session import session_setting
from lanewise.sources.files import ScratchFolder

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lanewise-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. An application's paths share a parent so they can expire together."""
    return f"{get_checkpoint_dir(spark)}/lanewise-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty catalog database located in the shared directory and return its name."""
    name = f"lanewise_{purpose}_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(?) LOCATION ?", [name, new_folder(spark, purpose)]
    )
    return name


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to the shared directory and reading it back.

    This truncates the lineage, gives the optimizer accurate size statistics and allows column pruning on each later read.
    """
    return _write_and_read_back(df, new_folder(df.sparkSession, purpose))


@contextmanager
def intermediates(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose outputs are deleted when the context exits.

    Each step's shuffle files are cleaned up once its output is written, so a long job retains only one step's at a time.
    Any result needed after the context exits must be saved with :func:`materialize` inside it.
    """
    scratch_dir = ScratchFolder(spark, new_folder(spark, purpose))

    def materialize_intermediate(df: DataFrame) -> DataFrame:
        with session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            return _write_and_read_back(df, f"{scratch_dir.path}/{uuid.uuid4().hex}")

    try:
        yield materialize_intermediate
    finally:
        scratch_dir.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
