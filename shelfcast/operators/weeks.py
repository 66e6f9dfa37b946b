"""Week code helpers. The calendar bounds their cardinality, so the codes are safe to collect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def distinct_weeks(df: DataFrame) -> list[int]:
    """Collect the distinct week codes in ascending order."""
    return sorted(week for (week,) in df.select("wm_yr_wk").distinct().collect())


def filter_weeks(df: DataFrame, weeks: list[int]) -> DataFrame:
    """Filter to the given weeks. Unlike a join, this allows partition pruning and data skipping."""
    return df.filter(col("wm_yr_wk").isin(weeks))


def partition_by_week(df: DataFrame) -> DataFrame:
    """Rebalance by week before writing, so each partition gets a few reasonably sized files."""
    return df.hint("rebalance", "wm_yr_wk")
