"""Helpers for running NumPy code in Spark tasks on size-limited batches.

Each ``work`` callback takes Arrow batches and produces lists of columns in schema order.
"""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.joins import get_shuffle_partitions
from shelfcast.llm.arrays import run_offsets
from shelfcast.llm.texts import Texts
from shelfcast.session import apply_defaults
from shelfcast.sources.scratch import scratch_folder

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Small enough that the arrays derived from a batch of text fit in the CPU cache.
BATCH_BYTES = 2**19

# Spark's default 64 MB batches would be held in memory several times, in the JVM and in Python.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream each partition through ``work``, in batches produced by ``split``."""
    _ship_package(rows.sparkSession)
    apply_defaults(rows.sparkSession, ARROW_BATCH_CONF)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in work(
            part for batch in batches for part in split(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` independently to each batch from ``map_partitions``."""
    return map_partitions(rows, lambda batches: map(work, batches), schema, batch_bytes)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group as a single batch. The caller must limit the group size."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        _release_memory()
        return pa.table(
            _to_record_batch(work(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return (
        rows.repartition(get_shuffle_partitions(rows), *keys)
        .groupBy(keys)
        .applyInArrow(process_group, schema)
    )


def split(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices that each hold about ``batch_bytes`` of the ``text`` column.

    A batch without a ``text`` column is not split.
    """
    if "text" in batch.schema.names:
        slice_ids = Texts.of(batch["text"]).offsets[:-1] // batch_bytes
        for start, end in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, end - start)
    elif batch.num_rows:
        yield batch


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_memory() -> None:
    """Return freed memory to the OS, since allocators in reused workers retain it across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Send shelfcast's source to the executors once, unless it was submitted as an archive."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark)
    zip_name = f"{Path(folder.path).name}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).path)
    _contexts_with_package.add(spark.sparkContext)
