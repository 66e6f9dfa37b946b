"""Distributed cumulative sums that scale to any number of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.functions.joins import null_safe_join_condition
from shelfcast.sources.scratch import Scratch


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str | Column],
    scratch: Scratch,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows of the same group.

    Rows are range-partitioned evenly, regardless of group size. Only the partition totals are
    combined in a single task. The partitions are materialized, because Spark samples the range
    boundaries and a retry could pick different ones. Tied rows are accumulated one at a time.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = scratch.keep(
        partitioned.withColumns({"_slice": spark_partition_id(), "_amount": amount})
    )
    partition_keys = [*group_by, "_slice"]
    totals = partitioned.groupBy(partition_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        *partition_keys, _exclusive_cumsum(group_by, ["_slice"]).alias("_base")
    )
    joined = partitioned.alias("row").join(
        offsets.alias("base"), null_safe_join_condition("row", "base", partition_keys)
    )
    cumsum = col("_base") + _exclusive_cumsum(partition_keys, order_by)
    return joined.select("row.*", "_base").select(*df.columns, cumsum.alias(output_col))


def _exclusive_cumsum(
    group_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - col("_amount")
