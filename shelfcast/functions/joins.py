"""Join and union helpers that preserve parallelism on skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_ROWS = 200_000


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return reduce(
        and_,
        [
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in join_keys
        ],
    )


def is_broadcastable(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a narrow DataFrame is small enough to broadcast, using a bounded count."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for small subsets of large tables. Spark estimates them at the full table size and
    would shuffle the other side of the join before learning the actual size. DataFrames above the
    limit are left for Spark to shuffle.
    """
    return broadcast(df) if is_broadcastable(df, max_rows) else df


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side has to fit in memory.

    Spark chooses broadcast joins by file size. Sales and prices compress to a few bytes per row or
    less, and a matrix's size is estimated before it is exploded, so millions of rows can fall
    under the broadcast threshold.
    """
    return df.hint("merge")


def broadcast_or_merge(df: DataFrame) -> DataFrame:
    """Choose a broadcast or sort-merge join by row count rather than compressed size.

    Expects a narrow, materialized DataFrame.
    """
    return broadcast(df) if is_broadcastable(df) else force_sort_merge_join(df)


def prepare_skew_join_lookup(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a lookup with one row per key before joining it to potentially skewed data.

    Spark splits skewed partitions only if both join inputs come directly from a shuffle. An
    aggregate or window already partitioned by the join key would skip that shuffle and prevent
    the optimization.
    """
    return lookup_df.hint("rebalance")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    Spark coalesces partitions by size unless given an explicit partition count. Pass this value
    when repartitioning data that is small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
