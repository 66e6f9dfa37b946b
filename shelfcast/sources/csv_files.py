"""Readers for inbound CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.functions.csv_fields import null_if_missing
from shelfcast.functions.joins import broadcast_if_small, union_all
from shelfcast.schemas import SERIES_META
from shelfcast.sources.deliveries import parse_lines, rejected
from shelfcast.sources.feeds import SALES, Feed
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import materialize


def read_lines(folder: Folder, feed: Feed) -> DataFrame:
    """Read the lines of a feed's files, numbered from 1 within each file.

    Large files are read in multiple splits. Lines are numbered within each split and offset by
    the line counts of the preceding splits, so no single task has to process a whole file.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        _read_text(folder, feed.files, feed.name).select(
            _file_name(),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_keys, (cumulative_lines - col("last_position")).alias("shift"))
    )
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        "file_name",
        (col("position") + col("shift")).alias("line_no"),
        lit(feed.name).alias("feed"),
        "line_text",
    )


def read_csv_table(folder: Folder, pattern: str, schema: StructType) -> DataFrame:
    """Read CSV files into ``schema``, matching columns by header name. Fail on any invalid line."""
    feed = Feed(pattern, pattern, schema)
    parsed_df = materialize(parse_lines(read_lines(folder, feed), feed))
    if bad_row := rejected(parsed_df).first():
        raise ValueError(
            f"Line {bad_row.line_no} of {bad_row.file_name} is bad: {bad_row.reason}"
        )
    return parsed_df.select(schema.names)


def read_sales_matrix(folder: Folder, pattern: str = SALES.files) -> DataFrame:
    """Read the wide sales files as one DataFrame of strings, matching columns by header name.

    Files with the same header share one scan. All files must cover the same days, and a malformed
    line fails the job.
    """
    reader = folder.spark.read.options(header=True, escape='"', mode="FAILFAST")
    dfs = [
        reader.csv([f"{folder.path}/{name}" for name in file_names])
        for file_names in _group_files_by_header(folder, pattern)
    ]
    if any(set(df.columns) != set(dfs[0].columns) for df in dfs):
        raise ValueError(
            f"The files {pattern} in {folder.path} differ in their columns; choose with sales_files"
        )
    id_columns = {name: null_if_missing(col(name)) for name in SERIES_META.names}
    return union_all(dfs).withColumns(id_columns)


def _group_files_by_header(folder: Folder, pattern: str) -> list[list[str]]:
    """Group the sales files by header. File names are collected only if the headers differ."""
    headers = (
        _read_text(folder, pattern, SALES.name)
        .filter(col("value").contains("item_id"))
        .select(_file_name(), "value", monotonically_increasing_id().alias("position"))
        .groupBy("file_name")
        .agg(min_by(xxhash64("value"), "position").alias("header"))
    )
    counts = dict(headers.groupBy("header").count().collect())
    if sum(counts.values()) != folder.count(pattern):
        raise ValueError(f"A sales file in {folder.path} has no header")
    if len(counts) == 1:
        return [[pattern]]
    files = headers.collect()
    return [
        [name for name, file_header in files if file_header == header]
        for header in counts
    ]


def _read_text(folder: Folder, pattern: str, feed_name: str) -> DataFrame:
    if not folder.count(pattern):
        raise FileNotFoundError(
            f"The feed '{feed_name}' has no file {pattern} in {folder.path}"
        )
    return folder.spark.read.text(f"{folder.path}/{pattern}")


def _file_name() -> Column:
    """Decode Spark's percent-encoded file name, preserving literal plus signs."""
    escaped = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")
