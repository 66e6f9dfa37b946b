"""Point-in-time snapshots of each series' latest state as of each past Sunday.

Rebuilding the fact table for each Sunday would be quadratic in the length of the history. The
latest state depends only on a series' last few rows, so each weekly group is replayed only until
five later groups have units, usually for six Sundays. Only the price bounds need the full history,
and they are computed as running aggregates.

Sundays are indexed from 0 as *cutoffs*. A row is visible from the first cutoff after it is loaded.
"""

from bisect import bisect_right
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc_nulls_first,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
)

from shelfcast.functions.calendar import DAYS_PER_WEEK, utc_date
from shelfcast.functions.joins import force_sort_merge_join, union_all
from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.facts import join_calendar
from shelfcast.operators.features import ROLLING_ROWS, latest_state, with_features
from shelfcast.operators.sequences import top_n_per_key
from shelfcast.schemas import (
    FACT_GROUP,
    MODEL_INPUTS,
    PRICE_BOUNDS,
    SERIES,
    SERIES_WEEK,
)
from shelfcast.sources.scratch import Scratch

SUNDAY = 6
# A row no longer affects the latest state once this many later rows have units.
SUCCESSOR_ROWS = ROLLING_ROWS + 1

_PRICE_ARRIVAL_KEYS = [*SERIES_WEEK, "known"]


def point_in_time_states(
    daily: DataFrame, calendar: DataFrame, prices: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each series' latest state per ``as_of_date`` from rows loaded before that UTC date."""
    sundays = (
        calendar.filter(weekday("date") == SUNDAY).select("date").distinct().collect()
    )
    sundays = sorted(day for (day,) in sundays)
    daily, prices = (
        df.withColumn("known", _first_cutoff(sundays)).filter(
            col("known") < len(sundays)
        )
        for df in (daily, prices)
    )
    arrivals = join_calendar(daily, calendar).withColumnRenamed(
        "date", "week_start_date"
    )
    arrivals = _aggregate_sales(arrivals, "known").repartition(*SERIES)
    groups = scratch.keep(_with_last_cutoff(arrivals, len(sundays) - 1))
    price_ranges = prices.groupBy(_PRICE_ARRIVAL_KEYS).agg(
        F.min("sell_price").alias("lowest"),
        F.max("sell_price").alias("highest"),
        count("*").alias("rows"),
    )
    fact = _fact_at_cutoffs(groups, _boundary_prices(prices, price_ranges))
    states = latest_state(with_features(fact, [*SERIES, "cutoff"]))
    states = _with_price_bounds(states.drop(*PRICE_BOUNDS), groups, price_ranges)
    as_of_date = lit(sundays).cast("array<date>")[col("cutoff")].alias("as_of_date")
    week_cols = ["wm_yr_wk", "week_start_date", "units_sold"]
    return states.select(as_of_date, *SERIES, *week_cols, *MODEL_INPUTS, *PRICE_BOUNDS)


def _first_cutoff(sundays: list[date]) -> Column:
    """Count the Sundays up to ``loaded_at``, using a lookup by week because some may be missing."""
    if not sundays:
        return lit(0)
    weeks = range((sundays[-1] - sundays[0]).days // DAYS_PER_WEEK + 1)
    cutoff_by_week = [
        bisect_right(sundays, sundays[0] + timedelta(weeks=week)) for week in weeks
    ]
    week = floor(datediff(utc_date(col("loaded_at")), lit(sundays[0])) / DAYS_PER_WEEK)
    return when(week < 0, 0).otherwise(lit(cutoff_by_week)[least(week, lit(weeks[-1]))])


def _aggregate_sales(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(*FACT_GROUP, key).agg(
        F.min("week_start_date").alias("week_start_date"),
        F.sum("units_sold").alias("units_sold"),
        F.max("snap_flag").alias("snap_flag"),
    )


def _with_last_cutoff(arrivals: DataFrame, final_cutoff: int) -> DataFrame:
    """Collect each group's ``arrivals`` and the ``first`` and ``last`` cutoff it can affect.

    Late-arriving rows can make a group's start date earlier. A group therefore counts as a
    successor only if its earliest start date is after the other group's latest.
    """
    start = col("week_start_date")
    units_cutoff = when(isnotnull("units_sold"), col("known"))
    groups = arrivals.groupBy(FACT_GROUP).agg(
        collect_list(struct("known", start, "units_sold", "snap_flag")).alias(
            "arrivals"
        ),
        F.min("known").alias("first"),
        F.min(units_cutoff).alias("sold"),
        F.min(start).alias("earliest"),
        F.max(start).alias("latest"),
    )
    lookahead = (
        Window.partitionBy(SERIES)
        .orderBy("earliest")
        .rowsBetween(1, 2 * SUCCESSOR_ROWS)
    )
    successors = F.filter(
        "next",
        lambda group: group["sold"].isNotNull() & (group["earliest"] > col("latest")),
    )
    superseded_at = get(sort_array(successors["sold"]), SUCCESSOR_ROWS - 1)
    last_cutoff = coalesce(superseded_at - 1, lit(final_cutoff))
    groups = groups.withColumn(
        "next", collect_list(struct("earliest", "sold")).over(lookahead)
    )
    return groups.select(*FACT_GROUP, "arrivals", "first", last_cutoff.alias("last"))


def _boundary_prices(prices: DataFrame, price_ranges: DataFrame) -> DataFrame:
    """Prune prices that cannot affect the latest state, to avoid hot keys.

    For each series, week and arrival cutoff, keep the last few prices in series order, plus the
    first, which determines the state when units are null.
    """
    last = top_n_per_key(
        prices,
        _PRICE_ARRIVAL_KEYS,
        [desc_nulls_first("sell_price")],
        SUCCESSOR_ROWS + 1,
    )
    first = price_ranges.filter(col("rows") > SUCCESSOR_ROWS + 1).select(
        *_PRICE_ARRIVAL_KEYS, "lowest"
    )
    return last.select(*_PRICE_ARRIVAL_KEYS, "sell_price").union(first)


def _fact_at_cutoffs(groups: DataFrame, prices: DataFrame) -> DataFrame:
    """Rebuild the required fact rows as of each ``cutoff``, partitioned by series.

    Groups and prices are co-partitioned in one shuffle. Rows are exploded per cutoff afterwards,
    so the copies are never shuffled.
    """

    def filter_to_cutoff(array_col: str) -> Column:
        return F.filter(array_col, lambda arrival: arrival["known"] <= col("cutoff"))

    prices = prices.select(*SERIES_WEEK, struct("known", "sell_price").alias("price"))
    units = array_compact("arrivals.units_sold")
    total_units = aggregate(
        units, lit(None).cast("long"), lambda acc, x: zero_if_null(acc) + x
    )
    return (
        union_all([groups, prices])
        .repartition(*SERIES)
        .withColumn(
            "prices", collect_list("price").over(Window.partitionBy(SERIES_WEEK))
        )
        .filter("first <= last")
        .withColumn("cutoff", explode(sequence("first", "last")))
        .withColumn("arrivals", filter_to_cutoff("arrivals"))
        .select(
            *FACT_GROUP,
            "cutoff",
            array_min("arrivals.week_start_date").alias("week_start_date"),
            total_units.alias("units_sold"),
            array_max("arrivals.snap_flag").alias("snap_flag"),
            explode_outer(filter_to_cutoff("prices")["sell_price"]).alias("sell_price"),
        )
    )


def _with_price_bounds(
    states: DataFrame, groups: DataFrame, price_ranges: DataFrame
) -> DataFrame:
    """Add the running min and max price. A price counts once its week also has a sales row."""
    weeks = groups.groupBy(SERIES_WEEK).agg(F.min("first").alias("first"))
    cutoff = greatest("known", "first").alias("cutoff")
    price_ranges = price_ranges.join(force_sort_merge_join(weeks), SERIES_WEEK)
    price_ranges = price_ranges.select(*SERIES, cutoff, "lowest", "highest")
    window = Window.partitionBy(SERIES).orderBy("cutoff")
    bounds = zip(
        PRICE_BOUNDS, [F.min("lowest").over(window), F.max("highest").over(window)]
    )
    return (
        union_all([states, price_ranges])
        .withColumns(dict(bounds))
        .dropna(subset="wm_yr_wk")
    )
