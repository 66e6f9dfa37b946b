"""The weekly sales fact table: daily sales aggregated by retail week and joined to prices."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    element_at,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.calendar import snap_flag
from shelfcast.functions.joins import force_sort_merge_join, get_shuffle_partitions
from shelfcast.functions.numeric import zero_if_null
from shelfcast.operators.reshape import day_columns, unpivot_weekly_sales
from shelfcast.schemas import (
    EVENTS,
    FACT_COLUMNS,
    FACT_GROUP,
    HIERARCHY,
    REVENUE,
    SERIES,
    SERIES_HASH,
    SERIES_WEEK,
)
from shelfcast.sources.scratch import materialize

EventRule = Callable[[str], Column]

# Salts are hash-partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 8


def greatest_event(column: str) -> Column:
    """Return a ranking key whose maximum is the week's lexicographically greatest event."""
    return when(col(column).isNotNull(), struct(col(column).alias("text")))


def earliest_event(column: str) -> Column:
    """Return a ranking key whose maximum is the week's earliest non-null event."""
    negated_date = (-unix_date("date")).alias("earliness")
    return when(
        col(column).isNotNull(), struct(negated_date, col(column).alias("text"))
    )


def join_calendar(
    daily: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the calendar columns by day and add the SNAP flag for each row's state."""
    return daily.join(broadcast(calendar), "d", how).withColumn(
        "snap_flag", snap_flag()
    )


def enrich_daily_sales(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the date, week, events and SNAP flag to every daily row; null for unknown days."""
    sales_cols = ["item_id", "store_id", "state_id", "d", "units_sold"]
    calendar_cols = ["date", "wm_yr_wk", "month", "year", *EVENTS, "snap_flag"]
    return join_calendar(daily, calendar, "left").select(*sales_cols, *calendar_cols)


def weekly_rollup(
    daily: DataFrame, calendar: DataFrame, event_rule: EventRule = greatest_event
) -> DataFrame:
    """Aggregate to one row per hierarchy path and week, choosing events by ``event_rule``.

    Days missing from the calendar are dropped. Null identifiers form their own groups, and rows
    are not deduplicated.

    Aggregating strings would force a sort aggregate over all daily rows. Instead, each event is
    encoded as its rank within the week, a hash aggregate takes the maximum rank, and the string
    is looked up afterwards. Spark prunes the lookup from queries that use no event columns.
    """
    events = {name: event_rule(name) for name in EVENTS}
    week_window = Window.partitionBy("wm_yr_wk")
    event_ranks = {
        name: array_position(
            sort_array(collect_set(event).over(week_window)), event
        ).cast("int")
        for name, event in events.items()
    }
    event_lookup = calendar.groupBy("wm_yr_wk").agg(
        *[
            sort_array(collect_set(event))["text"].alias(f"{name}_texts")
            for name, event in events.items()
        ]
    )
    weekly = (
        join_calendar(daily, calendar.withColumns(event_ranks))
        .groupBy(FACT_GROUP)
        .agg(
            F.min("date").alias("week_start_date"),
            F.sum("units_sold").alias("units_sold"),
            *[F.max(name).alias(name) for name in events],
            F.max("snap_flag").alias("snap_flag"),
        )
    )
    return weekly.join(event_lookup, "wm_yr_wk", "left").select(
        *FACT_GROUP,
        "week_start_date",
        "units_sold",
        *[element_at(f"{name}_texts", col(name)).alias(name) for name in events],
        "snap_flag",
    )


def weekly_rollup_first_event(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate daily sales by week using the rules for wide-format feeds.

    Unlike ``weekly_rollup``, this keeps each week's first event, drops rows with an incomplete
    hierarchy, and treats an all-null week as 0 units.
    """
    weekly = weekly_rollup(daily.dropna(subset=HIERARCHY), calendar, earliest_event)
    return weekly.withColumn("units_sold", zero_if_null("units_sold"))


def combine_rollups(partial_rollups: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial roll-ups of disjoint sets of daily rows into a single roll-up."""
    return partial_rollups.groupBy(FACT_GROUP).agg(
        F.min("week_start_date").alias("week_start_date"),
        F.sum("units_sold").alias("units_sold"),
        *[F.max(name).alias(name) for name in [*EVENTS, "snap_flag"]],
        *extra_aggs,
    )


def join_prices(
    weekly: DataFrame,
    prices: DataFrame,
    hot: DataFrame | None = None,
    layout: Sequence[str] = (),
) -> DataFrame:
    """Left join prices to weekly sales and compute revenue.

    Unmatched weeks get a null price. A week with several price rows appears once for each.
    ``hot`` lists the skewed series with too many price rows for one task. ``layout`` names
    columns, derived from the series and week, on which both sides are already co-partitioned.
    """
    if hot is None:
        join_keys = [*layout, *SERIES_WEEK]
        joined = weekly.join(
            force_sort_merge_join(prices.select(*join_keys, "sell_price")),
            join_keys,
            "left",
        )
    else:
        joined = _join_salted(weekly, prices.select(*SERIES_WEEK, "sell_price"), hot)
    revenue = (col("units_sold") * col("sell_price")).cast(REVENUE)
    extra_cols = [name for name in weekly.columns if name not in FACT_COLUMNS]
    return joined.withColumn("revenue", revenue).select(*FACT_COLUMNS, *extra_cols)


def weekly_fact(
    daily: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    hot: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the weekly fact table from long-format daily sales.

    Prices are joined after aggregation, on far fewer rows. If ``num_partitions`` is set, that join
    preserves the partitioning from ``partition_by_series``.
    """
    weekly = weekly_rollup(daily, calendar)
    if num_partitions is None:
        return join_prices(weekly, prices, hot)
    weekly, prices = (
        partition_by_series(df, num_partitions) for df in (weekly, prices)
    )
    return join_prices(weekly, prices, hot, [SERIES_HASH])


def partition_by_series(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``SERIES_HASH`` column and repartition by it, keeping each series in one partition.

    Joins and windows whose keys start with it avoid a shuffle and sort on an integer, not strings.
    """
    return df.withColumn(SERIES_HASH, F.hash(*SERIES)).repartitionById(
        num_partitions, SERIES_HASH
    )


def weekly_fact_from_wide(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Build the weekly fact table from wide-format sales, matching ``weekly_rollup_first_event``.

    Every row has the same day columns, so weekly units are summed row-wise, and each week's date,
    events and flags are computed once from the calendar.
    """
    day_cols = set(day_columns(wide))
    days_by_week = defaultdict(list)
    for week, day in calendar.select("wm_yr_wk", "d").collect():
        if day in day_cols:
            days_by_week[week].append(day)
    weeks = calendar.filter(col("d").isin(day_cols)).groupBy("wm_yr_wk")
    weeks = weeks.agg(
        F.min("date").alias("week_start_date"),
        *[F.max(earliest_event(name))["text"].alias(name) for name in EVENTS],
        *[F.max(name).alias(name) for name in ["snap_ca", "snap_tx", "snap_wi"]],
    )
    totals = unpivot_weekly_sales(wide.dropna(subset=HIERARCHY), days_by_week).groupBy(
        FACT_GROUP
    )
    totals = totals.agg(F.sum("units_sold").alias("units_sold"))
    totals = totals.join(broadcast(weeks), "wm_yr_wk").withColumn(
        "snap_flag", snap_flag()
    )
    return join_prices(totals, prices, hot).select(FACT_COLUMNS)


def _join_salted(weekly: DataFrame, prices: DataFrame, hot: DataFrame) -> DataFrame:
    """Left join prices to weekly sales, salting the hot keys.

    Spark cannot split a skewed key on the nullable side of an outer join. The hot series' price
    rows are salted across all tasks, and materialized because a retry could assign different
    salts. Their weekly rows are replicated once per assigned salt. All other rows use salt 0.
    """
    salt = (
        monotonically_increasing_id()
        % (SALTS_PER_TASK * get_shuffle_partitions(prices))
    ).cast("int")
    hot_prices = materialize(
        prices.join(hot, hot.columns, "left_semi").withColumn("_salt", salt)
    )
    other_prices = prices.join(hot, hot.columns, "left_anti").withColumn(
        "_salt", lit(0)
    )
    salts = materialize(hot_prices.select(*SERIES_WEEK, "_salt").distinct())
    salted_weekly = weekly.join(salts, SERIES_WEEK, "left").fillna({"_salt": 0})
    salted_prices = force_sort_merge_join(other_prices.unionByName(hot_prices))
    return salted_weekly.join(salted_prices, [*SERIES_WEEK, "_salt"], "left")
