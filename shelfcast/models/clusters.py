"""Cluster series by their day-of-week sales distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    struct,
    weekday,
    when,
)

from shelfcast.concurrency import side_by_side
from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.models.layout import build_feature_vector, repartition_for_training
from shelfcast.operators.daily_demand import dated_sales
from shelfcast.operators.splits import SEED
from shelfcast.schemas import SERIES
from shelfcast.sources.scratch import materialize

NUM_CLUSTERS = 4
MIN_UNITS = 100
NUM_RESTARTS = 3
SHARE_COLUMNS = [f"share_{day}" for day in range(DAYS_PER_WEEK)]


def weekday_profiles(
    daily: DataFrame, calendar: DataFrame, min_units: int = MIN_UNITS
) -> DataFrame:
    """Compute sales shares by weekday (Monday is 0) for series with at least ``min_units`` sold."""
    units = col("units_sold")
    shares = [
        (F.sum(when(weekday("date") == day, units).otherwise(0)) / F.sum(units)).alias(
            name
        )
        for day, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        dated_sales(daily.filter(units > 0), calendar)
        .groupBy(SERIES)
        .agg(F.sum(units).alias("total_units"), *shares)
        .filter(col("total_units") >= min_units)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each series to a k-means cluster and compute its distance to the centroid."""
    assigned = _assign_clusters(materialize(profiles), num_clusters)
    centroids = assigned.groupBy("cluster_no").agg(
        array(*map(avg, SHARE_COLUMNS)).alias("mean")
    )
    squared_diffs = [
        F.pow(col(name) - col("mean")[day], 2) for day, name in enumerate(SHARE_COLUMNS)
    ]
    # Safe to broadcast: there is one centroid row per cluster, regardless of input size.
    return assigned.join(broadcast(centroids), "cluster_no").select(
        *SERIES, "total_units", "cluster_no", sqrt(sum(squared_diffs)).alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no``, using the best of several restarts to avoid poor local optima."""
    profile = struct(*SHARE_COLUMNS)
    row_count, has_variance = profiles.agg(
        count("*"), F.min(profile) != F.max(profile)
    ).first()
    if not has_variance:
        return profiles.withColumn("cluster_no", lit(0))
    train_df = repartition_for_training(profiles, SERIES, row_count).select(
        build_feature_vector(SHARE_COLUMNS)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=50).fit(train_df)

    models = side_by_side(
        profiles.sparkSession, fit_kmeans, range(SEED, SEED + NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assigned = best_model.transform(
        profiles.select("*", build_feature_vector(SHARE_COLUMNS))
    )
    return assigned.withColumnRenamed("prediction", "cluster_no")
