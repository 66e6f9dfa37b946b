"""Streaming Parquet sources with bounded micro-batch sizes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.versions import Versions

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
MAX_ROWS_PER_FILE = 125_000


def parquet_stream(
    source: Folder,
    schema: StructType,
    staging_folder: Folder,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder.

    By default, existing files are spread over several micro-batches, so an interrupted initial
    backfill doesn't lose all its progress. If ``source`` is a single file, it is split into
    smaller files under ``staging_folder`` for the same reason.
    """
    if source.is_file():
        source = _split_file(source, schema, Versions(staging_folder))
    if files_per_batch is None:
        files_per_batch = min(
            MAX_FILES_PER_BATCH, max(1, source.file_count() // BACKLOG_BATCHES)
        )
    # With the default maxFileAge, Spark would ignore files over a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        source.spark.readStream.schema(schema).options(**options).parquet(source.path)
    )


def _split_file(file: Folder, schema: StructType, staging: Versions) -> Folder:
    """Split the file once and reuse the result, since a resumed stream needs the same files."""
    if staging.latest() == 0:
        df = file.spark.read.schema(schema).parquet(file.path)
        rows_per_batch = max(1, math.ceil(df.count() / BACKLOG_BATCHES))
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / MAX_ROWS_PER_FILE)
        )
        write_name = staging.new_data_name()
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging.data_path(write_name)
        )
        staging.publish(1, {"pieces": write_name, "source_size": file.size()})
    manifest = staging.read(1)
    if manifest["source_size"] != file.size():
        raise ValueError(
            f"{file.path} changed after streaming began; add new files to a folder"
        )
    return Folder(file.spark, staging.data_path(manifest["pieces"]))
