"""Materialize intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import temporary_defaults
from shelfcast.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result has been written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def enable_checkpoints(spark: SparkSession) -> str:
    """Enable checkpointing in the session's configured shared directory and return its path.

    Only a local-mode session may fall back to a local temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder under the checkpoint directory that is deleted at application exit."""
    return Folder(spark, enable_checkpoints(spark)).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage and freezes nondeterministic values that could change on a task retry.
    Downstream steps read only the columns they need, and Spark plans joins using the actual size.
    """
    return _store(rows, scratch_folder(rows.sparkSession))


class Scratch:
    """A context manager that stores intermediate results and deletes them on exit.

    Results needed after the block must be written elsewhere, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = scratch_folder(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the duration of the ``with`` block."""
        return _store(rows, self._folder)


def _store(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    with temporary_defaults(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
