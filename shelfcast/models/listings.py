"""Cold-start demand prediction for an item in a store that has never sold it.

A series' mean weekly units are modelled as global mean * item factor * store factor. The factors
are fitted alternately as ratios of observed to expected units, and shrunk towards 1 to regularize
items sold in few stores. An unknown item or store has a factor of 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, nvl, var_samp

from shelfcast.functions.numeric import zero_if_null
from shelfcast.schemas import SERIES
from shelfcast.sources.scratch import Scratch, materialize

NUM_ITERATIONS = 3
MAX_PRIOR_SERIES = 20


def mean_demand_while_priced(fact: DataFrame) -> DataFrame:
    """Compute each series' mean weekly ``units`` over the weeks with a positive price."""
    return (
        fact.filter("sell_price > 0")
        .groupBy(SERIES)
        .agg(avg("units_sold").alias("units"))
    )


def find_new_listings(prices: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the series that have a positive price but no sales rows.

    ``peer_stores`` is the number of stores with sales rows for the same item.
    """
    existing_series = daily.select(SERIES).distinct()
    peer_counts = existing_series.groupBy("item_id").agg(
        count("*").alias("peer_stores")
    )
    priced_series = prices.filter("sell_price > 0").select(SERIES).distinct()
    new_series = priced_series.join(existing_series, SERIES, "left_anti")
    return new_series.join(peer_counts, "item_id", "left").fillna({"peer_stores": 0})


def predict_listings(listings: DataFrame, fact: DataFrame) -> DataFrame:
    """Add weekly ``predicted_units`` to each listing, using factors fitted on the fact table."""
    with Scratch(fact.sparkSession) as scratch:
        demand = (
            mean_demand_while_priced(fact)
            .dropna()
            .withColumn("units", greatest("units", lit(0.0)))
        )
        demand = scratch.keep(demand)
        mean = demand.agg(zero_if_null(avg("units"))).first()[0]
        prior_weight = _estimate_prior_weight(demand)

        def fit_factors(key: str, fixed_factors: DataFrame) -> DataFrame:
            factor = (F.sum("units") / (mean or 1) + prior_weight) / (
                F.sum("factor") + prior_weight
            )
            joined_df = demand.join(fixed_factors, fixed_factors.columns[0])
            return scratch.keep(joined_df.groupBy(key).agg(factor.alias("factor")))

        store_factors = demand.select("store_id", lit(1.0).alias("factor")).distinct()
        for _ in range(NUM_ITERATIONS):
            item_factors = fit_factors("item_id", store_factors)
            store_factors = fit_factors("store_id", item_factors)
        predicted = mean * nvl("item_factor", lit(1.0)) * nvl("store_factor", lit(1.0))
        return materialize(
            listings.join(
                item_factors.toDF("item_id", "item_factor"), "item_id", "left"
            )
            .join(store_factors.toDF("store_id", "store_factor"), "store_id", "left")
            .select(*listings.columns, predicted.alias("predicted_units"))
        )


def _estimate_prior_weight(demand: DataFrame) -> float:
    """Estimate the prior weight, in number of series, as within-item / between-item variance.

    This is the Buhlmann credibility constant, clipped to ``[1, MAX_PRIOR_SERIES]``.
    """
    item_stats = demand.groupBy("item_id").agg(
        avg("units").alias("mean"),
        var_samp("units").alias("spread"),
        count("*").alias("n"),
    )
    moments = avg("spread"), var_samp("mean"), avg(1 / col("n"))
    within_var, var_of_means, mean_inverse_n = item_stats.agg(
        *map(zero_if_null, moments)
    ).first()
    between_var = max(
        var_of_means - within_var * mean_inverse_n, within_var / MAX_PRIOR_SERIES
    )
    return max(1.0, within_var / between_var) if between_var else 1.0
