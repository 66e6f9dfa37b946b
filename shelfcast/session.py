"""Spark session creation and performance tuning.

These settings affect performance but not results, so jobs also work without them.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULTS = {
    # Sales rows compress to a few bytes each, so even a small split contains millions of them.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "512k",
    # Most aggregations have millions of groups, so the small first-level hash map is just overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Listing a few years of weekly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Optimize skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Shuffle data can be up to ten times the size of the Parquet input.
INPUT_BYTES_PER_PARTITION = 16 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

# Spark sizes tasks by compressed bytes. Narrow rows expand up to 50x when hashed, sorted or
# exploded, so typical 64 to 128 MB tasks need gigabytes of memory and spill to disk.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
INPUT_ROWS_PER_PARTITION = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Caller and cluster settings take precedence over ``DEFAULTS``."""
    builder = SparkSession.builder.appName("shelfcast")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for unset config keys and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys for the duration of a ``with`` block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Return a partition count that uses every core and keeps partitions small.

    Adaptive query execution coalesces any excess partitions.
    """
    return min(
        max(cores, input_bytes // INPUT_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    num_partitions = shuffle_partitions(
        input_bytes, spark.sparkContext.defaultParallelism
    )
    apply_defaults(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count that limits rows per task, in multiples of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * (1 + rows // (cores * INPUT_ROWS_PER_PARTITION)), MAX_SHUFFLE_PARTITIONS
    )


@contextmanager
def use_small_tasks(spark: SparkSession, input_rows: int) -> Iterator[None]:
    """Keep tasks small within a ``with`` block by scaling the task count with the input size.

    Settings that are already configured on the session are not overridden.
    """
    min_partitions = min(input_rows // INPUT_ROWS_PER_PARTITION, MAX_SHUFFLE_PARTITIONS)
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    aqe_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    with temporary_defaults(spark, SMALL_TASK_SETTINGS | aqe_conf):
        yield
