"""Time-based train/test splits and training data preparation for the feature table."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, when, xxhash64

from shelfcast.functions.joins import union_all
from shelfcast.functions.numeric import to_feature_value
from shelfcast.operators.sequences import SlicedSequences
from shelfcast.operators.weeks import distinct_weeks
from shelfcast.schemas import FACT_GROUP, MODEL_INPUTS, SERIES

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = Fraction(4, 5)

# Default row limits for the training and test samples.
MAX_TRAIN_ROWS = 300_000
MAX_TEST_ROWS = 80_000
SEED = 42

SAMPLE_COLUMNS = [
    "split",
    *FACT_GROUP,
    "week_start_date",
    "units_sold",
    "sell_price",
    *[name for name in MODEL_INPUTS if name != "sell_price"],
]


def split_label(max_train_week: Column) -> Column:
    """Return the train/test label for the row's week, or null if the cutoff is null."""
    week = col("wm_yr_wk")
    return when(week <= max_train_week, TRAIN).when(week > max_train_week, TEST)


def rank_weeks(weekly: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Add the week rank, total week count, last training week and split label.

    The windows are unpartitioned, so pass an aggregate with a few rows per week.
    """
    global_window = Window.partitionBy()
    week_count = col("total_week_rows")
    is_train = (
        col("wk_rank") * train_share.denominator <= week_count * train_share.numerator
    )
    return (
        weekly.withColumn("wk_rank", dense_rank().over(Window.orderBy("wm_yr_wk")))
        .withColumn(
            "total_week_rows", F.max("wk_rank").over(global_window).cast("long")
        )
        .withColumn(
            "max_train_week", F.max(when(is_train, col("wm_yr_wk"))).over(global_window)
        )
        .withColumn("split", split_label(col("max_train_week")))
    )


def week_split(features: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Rank and label the distinct weeks, assigning the first ``train_share`` to training."""
    return rank_weeks(features.select("wm_yr_wk").distinct(), train_share)


def cutoff_week(weeks: list[int], train_share: Fraction) -> int | None:
    """Return the last week in the first ``train_share`` of weeks (rounded down); None if empty."""
    rank = math.floor(train_share * len(weeks))
    return weeks[rank - 1] if rank else None


def time_split(features: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Label each row with its ``split``. The cutoff is a literal to allow predicate pushdown."""
    cutoff = cutoff_week(distinct_weeks(features), train_share)
    return features.withColumn("split", split_label(lit(cutoff)))


def split_summary(
    features: DataFrame, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Compute the row count and week range of the training and test sets in one pass."""
    return (
        rank_weeks(features.groupBy("wm_yr_wk").count(), train_share)
        .dropna(subset="split")
        .groupBy("split")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("wm_yr_wk").alias("first_week"),
            F.max("wm_yr_wk").alias("last_week"),
        )
    )


def bounded_sample(features: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest key hashes, so the result is independent of row order.
    A hash threshold prefilters the candidates, with a margin of ten standard deviations.
    Only about ``size`` rows are therefore ranked, in slices, regardless of the table size.
    """
    row_count = features.count()
    if row_count <= size:
        return features
    key_columns = [*SERIES, "row_no"]
    row_hash = xxhash64(lit(seed), *key_columns)
    candidate_fraction = (size + 10 * math.sqrt(size) + 100) / row_count
    max_hash = min(int(candidate_fraction * 2**64), 2**64 - 1) - 2**63
    candidates = SlicedSequences.cut(
        features.filter(row_hash <= max_hash), [], [row_hash, *map(col, key_columns)]
    )
    ranked = candidates.running_sums({"draw_no": lit(1)}).to_frame()
    return ranked.filter(col("draw_no") <= size).select(features.columns)


def training_sample(
    split_df: DataFrame,
    max_train: int = MAX_TRAIN_ROWS,
    max_test: int = MAX_TEST_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return size-limited training and test samples from the output of ``time_split``."""
    samples = [
        bounded_sample(split_df.filter(col("split") == split_name), size, seed)
        for split_name, size in [(TRAIN, max_train), (TEST, max_test)]
    ]
    return union_all(samples).select(SAMPLE_COLUMNS)


def feature_matrix(split_df: DataFrame) -> DataFrame:
    """Select the label and ordered model inputs (nulls as 0) from the output of ``time_split``."""
    inputs = [to_feature_value(name).alias(name) for name in MODEL_INPUTS]
    return split_df.select(
        *SERIES, "row_no", "wm_yr_wk", "split", "units_sold", *inputs
    )
