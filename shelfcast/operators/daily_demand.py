"""Daily demand analysis: event lift, SNAP benefit days and stock-outs.

Rows with an unknown day or null units are excluded, and duplicate rows are summed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode,
    unix_date,
    when,
)

from shelfcast.functions.calendar import DAYS_PER_WEEK, snap_flag
from shelfcast.functions.numeric import safe_divide
from shelfcast.schemas import SERIES

RATE_WINDOW_DAYS = 28
# With an expected demand of 7 units, the Poisson probability of zero sales is below 0.1%.
MIN_EXPECTED_UNITS = 7
# Thresholds from Syntetos, Boylan and Croston (2005) for the average demand interval (ADI) and
# the squared coefficient of variation (CV2) of demand sizes.
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def dated_sales(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join daily sales to the calendar, dropping rows with null units or an unknown day."""
    return daily.filter(col("units_sold").isNotNull()).join(calendar, "d")


def daily_totals(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum ``units`` per series and ``date``, partitioned by series for downstream windows.

    Each week is packed into one row for both shuffles and exploded afterwards. Regardless of input
    size, a series contributes at most one row per calendar day to its partition.
    """
    weekday = col("weekday")
    weekday_sums = [
        F.sum(when(weekday == day, col("units_sold"))) for day in range(DAYS_PER_WEEK)
    ]
    return (
        dated_sales(
            daily, calendar.select("d", "date", F.weekday("date").alias("weekday"))
        )
        .groupBy(*SERIES, date_sub("date", weekday).alias("monday"))
        .agg(array(*weekday_sums).alias("days"))
        .repartition(*SERIES)
        .sortWithinPartitions(*SERIES, "monday")
        .select(*SERIES, "monday", posexplode("days").alias("weekday", "units"))
        .filter(col("units").isNotNull())
        .select(*SERIES, date_add("monday", "weekday").alias("date"), "units")
    )


def positive_daily_totals(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return positive ``daily_totals``. Zero-unit rows affect no sum and are filtered at the scan."""
    return daily_totals(daily.filter(col("units_sold") != 0), calendar).filter(
        col("units") > 0
    )


def event_lift(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each store's units on event days with the same weekday one week earlier.

    A calendar lookup maps each event day and reference day to its event date. Both are then summed
    in one aggregation, and days unrelated to any event are never shuffled.
    """
    event_names = array_distinct(array_compact(array("event_name_1", "event_name_2")))
    event_lookup = (
        calendar.select(
            col("date").alias("event_date"), explode(event_names).alias("event_name")
        )
        .withColumn("days_before", explode(lit([0, DAYS_PER_WEEK])))
        .withColumn("date", date_sub("event_date", "days_before"))
    )
    is_event_day = col("days_before") == 0
    return (
        dated_sales(daily, calendar)
        .join(event_lookup, "date")
        .groupBy(*SERIES, "event_name", "event_date")
        .agg(
            F.sum(when(is_event_day, col("units_sold"))).alias("event_units"),
            F.sum(when(~is_event_day, col("units_sold"))).alias("reference_units"),
        )
        .dropna(subset=["event_units", "reference_units"])
        .groupBy("event_name", "store_id")
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("event_units").alias("event_units"),
            F.sum("reference_units").alias("reference_units"),
        )
        .withColumn("lift", safe_divide("event_units", "reference_units"))
    )


def snap_lift(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare average daily units on SNAP benefit days with other days, by state and category."""
    is_snap_day = snap_flag() == 1
    is_non_snap_day = snap_flag() == 0
    return (
        dated_sales(daily, calendar)
        .filter(is_snap_day | is_non_snap_day)
        .groupBy("state_id", "cat_id")
        .agg(
            count_if(is_snap_day).alias("snap_rows"),
            count_if(is_non_snap_day).alias("other_rows"),
            avg(when(is_snap_day, col("units_sold"))).alias("avg_snap_units"),
            avg(when(is_non_snap_day, col("units_sold"))).alias("avg_other_units"),
        )
        .withColumn("lift", safe_divide("avg_snap_units", "avg_other_units"))
    )


def zero_sales_runs(
    daily: DataFrame, calendar: DataFrame, min_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find likely stock-outs: runs of consecutive zero-sales days in series with earlier sales."""
    return _find_zero_sales_runs(daily, calendar, min_days).drop("daily_rate")


def estimate_stockout_losses(
    daily: DataFrame, calendar: DataFrame, min_expected_units: int = MIN_EXPECTED_UNITS
) -> DataFrame:
    """Find statistically unlikely zero-sales runs and estimate their lost units.

    A run of any length qualifies if its expected demand, at the series' rate over the preceding
    four weeks, is at least ``min_expected_units``. Three days can thus qualify for a fast seller
    while two weeks do not for a slow one. ``chance`` is the Poisson probability of zero sales at
    that rate.
    """
    lost_units = col("run_days") * col("daily_rate")
    return (
        _find_zero_sales_runs(daily, calendar, 1)
        .filter(F.round(lost_units, 9) >= min_expected_units)
        .select(
            *SERIES,
            "first_date",
            "last_date",
            "run_days",
            "daily_rate",
            lost_units.alias("lost_units"),
            exp(-lost_units).alias("chance"),
            isnotnull("next_sale_date").alias("recovered"),
        )
    )


def demand_classes(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each series by its average demand interval and demand size variability.

    ``smooth`` and ``erratic`` series sell on most days, in steady or varying amounts;
    ``intermittent`` and ``lumpy`` are their counterparts with gaps. Series with too few sales to
    compute an interval are ``single_sale`` or ``no_sales``.
    """
    count = F.count("*")
    is_high_adi = col("mean_gap_days") >= ADI_THRESHOLD
    is_high_cv2 = col("size_variation") >= CV2_THRESHOLD
    demand_class = (
        when(col("sale_days") == 0, "no_sales")
        .when(col("sale_days") == 1, "single_sale")
        .when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
    )
    units = col("units").cast("decimal(19)")
    squared_total = F.sum(units) * F.sum(units)
    variance_numerator = count * F.sum(units * units) - squared_total
    return (
        positive_daily_totals(daily, calendar)
        .groupBy(SERIES)
        .agg(
            count.alias("sale_days"),
            safe_divide(datediff(F.max("date"), F.min("date")), count - 1).alias(
                "mean_gap_days"
            ),
            avg("units").alias("mean_size"),
            safe_divide(variance_numerator, squared_total).alias("size_variation"),
        )
        .join(daily.select(SERIES).distinct(), SERIES, "right")
        .fillna({"sale_days": 0})
        .withColumn("demand_class", demand_class)
    )


def _find_zero_sales_runs(
    daily: DataFrame, calendar: DataFrame, min_days: int
) -> DataFrame:
    """Find zero-sales runs after a sale, with the adjacent sale dates and the prior daily rate.

    Uses gaps and islands: the date minus the running count of zero-sales days is constant within
    a run, so it serves as the run ID.
    """
    series_window = Window.partitionBy(SERIES).orderBy("day")
    cumulative_frame = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_zero = col("units") == 0
    return (
        daily_totals(daily, calendar)
        .withColumn("day", unix_date("date"))
        .withColumn("sale_date", when(col("units") > 0, col("date")))
        .withColumns(
            {
                "run": col("day") - count_if(is_zero).over(cumulative_frame),
                "last_sale_date": F.max("sale_date").over(cumulative_frame),
                "next_sale_date": expr("lead(sale_date) IGNORE NULLS").over(
                    series_window
                ),
                "daily_rate": avg("units").over(
                    series_window.rangeBetween(-RATE_WINDOW_DAYS, -1)
                ),
            }
        )
        .filter(is_zero & col("last_sale_date").isNotNull())
        .groupBy(*SERIES, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("run_days"),
            F.max("last_sale_date").alias("last_sale_date"),
            F.max("next_sale_date").alias("next_sale_date"),
            min_by("daily_rate", "date").alias("daily_rate"),
        )
        .filter(col("run_days") >= min_days)
        .drop("run")
    )
