"""Demand forecast reconciliation across the series, item, store and chain levels.

Each node is forecast independently. The reconciled forecast is the coherent forecast closest to
these base forecasts, by weighted least squares with structural scaling: each node's squared error
is divided by its number of series (Athanasopoulos et al., 2017). At the optimum, every series gets
an additive *shift* for its item, its store and the chain. A node's shift is its base forecast minus
its reconciled forecast, divided by its number of series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from shelfcast.functions.joins import prepare_skew_join_lookup, null_safe_join_condition
from shelfcast.operators.smoothing import smooth, weekly_units
from shelfcast.operators.weeks import distinct_weeks, filter_weeks
from shelfcast.schemas import SERIES
from shelfcast.sources.scratch import Scratch, materialize

CURRENT_WEEKS = 4
NODE_KEYS = ["node_level", *SERIES]
LEVELS = {"series": SERIES, "item": ["item_id"], "store": ["store_id"], "all": []}

# Each iteration reduces the error by a factor of at least 4, so this many reach double precision.
MAX_ITERATIONS = 27
TOLERANCE = 1e-8


def reconciled_forecast(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each node's ``series_count``, smoothed ``base_units`` and ``reconciled_units``.

    Only series with sales rows in any of the last four weeks are included.
    """
    with Scratch(daily.sparkSession) as scratch:
        weekly = scratch.keep(weekly_units(daily, calendar))
        active_series = filter_weeks(
            weekly, distinct_weeks(weekly)[-CURRENT_WEEKS:]
        ).select(SERIES)
        totals = _sum_units_by_node(
            weekly.join(active_series, SERIES, "left_semi"), "wm_yr_wk"
        )
        base = smooth(totals, NODE_KEYS).select(
            *NODE_KEYS, col("forecast_units").alias("base_units")
        )
        base = scratch.keep(base)
        reconciled = _sum_units_by_node(_reconcile(base, scratch)).alias("plan")
        joined = reconciled.join(
            base.alias("base"), null_safe_join_condition("plan", "base", NODE_KEYS)
        )
        node_cols = [f"plan.{name}" for name in NODE_KEYS]
        reconciled_units = col("units").alias("reconciled_units")
        return materialize(
            joined.select(*node_cols, "series_count", "base_units", reconciled_units)
        )


def _sum_units_by_node(series: DataFrame, *keys: str) -> DataFrame:
    """Roll up series-level ``units`` to every node of the hierarchy."""
    nodes = [
        struct(
            lit(level).alias("node_level"),
            *[when(lit(name in level_keys), col(name)).alias(name) for name in SERIES],
        )
        for level, level_keys in LEVELS.items()
    ]
    grouped = series.select(inline(array(nodes)), *keys, "units").groupBy(
        *NODE_KEYS, *keys
    )
    return grouped.agg(F.sum("units").alias("units"), count("*").alias("series_count"))


def _reconcile(base: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each series' reconciled ``units``, solving alternately for item and store shifts."""
    series = base.filter("node_level = 'series'").select(
        *SERIES, col("base_units").alias("units")
    )
    bottom_up = (
        _sum_units_by_node(series).filter("node_level != 'series'").alias("summed")
    )
    residual = ((col("base_units") - col("units")) / col("series_count")).alias("gap")
    residuals = bottom_up.join(
        base.alias("base"), null_safe_join_condition("summed", "base", NODE_KEYS)
    )
    residuals = scratch.keep(residuals.select("summed.*", residual))
    mean_residual = F.sum(col("gap") * col("series_count")) / F.sum("series_count")
    level_means = dict(residuals.groupBy("node_level").agg(mean_residual).collect())
    chain_shift = level_means.get("all", 0.0) - sum(level_means.values()) / len(LEVELS)

    def solve_shifts(level: str, other_shifts: DataFrame) -> DataFrame:
        """Compute each node's shift as half of its residual after subtracting the other shifts."""
        (key,), other_key = LEVELS[level], other_shifts.columns[0]
        other_means = (
            series.join(other_shifts, other_key)
            .groupBy(key)
            .agg(avg("shift").alias("given"))
        )
        shift = ((col("gap") - chain_shift - col("given")) / 2).alias("shift")
        level_residuals = residuals.filter(col("node_level") == level).join(
            other_means, key
        )
        return level_residuals.select(key, shift, "series_count")

    store_shifts = residuals.filter("node_level = 'store'").select(
        "store_id", lit(0.0).alias("shift")
    )
    for _ in range(MAX_ITERATIONS):
        previous_shifts = store_shifts.select("store_id", col("shift").alias("before"))
        store_shifts = scratch.keep(
            solve_shifts(
                "store", prepare_skew_join_lookup(solve_shifts("item", store_shifts))
            )
        )
        delta = F.sum(F.abs(col("shift") - col("before")) * col("series_count"))
        if (
            store_shifts.join(previous_shifts, "store_id").agg(delta).first()[0] or 0
        ) < TOLERANCE:
            break
    item_shifts = prepare_skew_join_lookup(solve_shifts("item", store_shifts)).select(
        "item_id", col("shift").alias("item_shift")
    )
    reconciled_units = col("units") + chain_shift + col("item_shift") + col("shift")
    joined = series.join(item_shifts, "item_id").join(store_shifts, "store_id")
    return joined.select(*SERIES, reconciled_units.alias("units"))
