"""Feature vector assembly and training data partitioning for MLlib."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from shelfcast.functions.numeric import to_feature_value

ROWS_PER_TASK = 40_000
SOFT_MAX_TASKS = 20_000
MAX_ROWS_PER_TASK = 2_000_000


def build_feature_vector(cols: Sequence[Column | str]) -> Column:
    """Assemble columns into an MLlib ``features`` vector, replacing null and NaN with 0."""
    return array_to_vector(array(*map(to_feature_value, cols))).alias("features")


def repartition_for_training(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    soft_max_tasks: int = SOFT_MAX_TASKS,
) -> DataFrame:
    """Hash-partition rows by their unique key and sort within each partition.

    MLlib samples per partition. Deterministic partitioning and ordering ensure that a seed gives
    the same samples regardless of the input file layout or cluster.
    """
    num_partitions = num_training_partitions(row_count, soft_max_tasks)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def num_training_partitions(
    row_count: int, soft_max_tasks: int = SOFT_MAX_TASKS
) -> int:
    """Scale partitions with row count, exceeding the soft cap only past ``MAX_ROWS_PER_TASK``."""
    target_partitions = min(math.ceil(row_count / ROWS_PER_TASK), soft_max_tasks)
    return max(1, target_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
