"""Running aggregates over the sales, price and order line streams.

Every metric is a sum, count, minimum or maximum, so neither arrival order nor batch boundaries
matter. There is no watermark: a row updates its key no matter how late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.calendar import utc_date
from shelfcast.functions.joins import union_all
from shelfcast.functions.numeric import latest_loaded_value, zero_if_null
from shelfcast.operators.baskets import PURCHASE_KEY, line_measures
from shelfcast.operators.daily_demand import dated_sales
from shelfcast.schemas import REVENUE_TOTAL, SERIES, SERIES_DAY, SERIES_WEEK

STORE_DAY = ["store_id", "arrival_date"]
STORE_WEEK = ["store_id", "wm_yr_wk"]
ON_TIME_DAYS = 1


def latest_daily_sales(daily_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the latest units sold, load time and total row count for each series and day.

    Rows are weighted by ``rows_seen``, so a previous result can be re-aggregated with new rows.
    ``passthrough_cols`` must be functionally dependent on the series and day.
    """
    # Spark sorts by the grouping keys, so a leading numeric hash avoids most string comparisons.
    keys = [xxhash64(*SERIES).alias("series_hash"), *SERIES_DAY, *passthrough_cols]
    latest_df = daily_df.groupBy(keys).agg(
        latest_loaded_value("units_sold").alias("units_sold"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("rows_seen").alias("rows_seen"),
    )
    return latest_df.drop("series_hash")


def store_arrivals(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute total, unknown-day and late row counts and max delay per store and UTC load date."""
    delay_days = datediff("arrival_date", "date")
    return (
        daily_df.join(calendar_df, "d", "left")
        .withColumn("arrival_date", utc_date(col("loaded_at")))
        .groupBy(STORE_DAY)
        .agg(
            count("*").alias("rows_received"),
            count_if(isnull("date")).alias("unknown_day_rows"),
            count_if(delay_days > ON_TIME_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def price_state(prices_df: DataFrame) -> DataFrame:
    """Return each series' price in its latest week and the min and max of all prices received."""
    latest = F.max(struct("wm_yr_wk", "loaded_at", "sell_price"))
    return prices_df.groupBy(SERIES).agg(
        latest["wm_yr_wk"].alias("latest_week"),
        latest["sell_price"].alias("latest_price"),
        F.min("sell_price").alias("min_price"),
        F.max("sell_price").alias("max_price"),
        count("*").alias("rows_seen"),
    )


def priced_series_weeks(
    daily_df: DataFrame, calendar_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Return units sold and the latest price per series and week, regardless of arrival order.

    Both streams are unioned into one aggregate. A stream-stream join would keep every input row
    in state and could not retract rows emitted before a price correction.
    """
    sales_df = dated_sales(daily_df, calendar_df).select(*SERIES_WEEK, "units_sold")
    return (
        union_all([sales_df, prices_df.select(*SERIES_WEEK, "loaded_at", "sell_price")])
        .groupBy(SERIES_WEEK)
        .agg(
            F.sum("units_sold").alias("units_sold"),
            latest_loaded_value("sell_price").alias("sell_price"),
        )
    )


def store_revenue(series_weeks_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``priced_series_weeks`` by store and week."""
    units = col("units_sold")
    price = col("sell_price")
    return (
        series_weeks_df.filter(units.isNotNull())
        .groupBy(STORE_WEEK)
        .agg(
            F.sum(units).alias("total_units"),
            zero_if_null(F.sum(when(price.isNull(), units))).alias("unpriced_units"),
            zero_if_null(F.sum(units * price))
            .cast(REVENUE_TOTAL)
            .alias("total_revenue"),
        )
    )


def lines_with_running_counts(lines_df: DataFrame) -> DataFrame:
    """Union each batch's order lines with a running line count (``lines_so_far``) per purchase.

    The count uses map-side partial aggregation, so a purchase with many lines does not cause skew.
    """
    lines_df = lines_df.dropna(subset=PURCHASE_KEY)
    counts_df = lines_df.groupBy(PURCHASE_KEY).agg(count("*").alias("lines_so_far"))
    return union_all([lines_df.withColumns(line_measures()), counts_df])


def batch_purchases(batch_df: DataFrame) -> DataFrame:
    """Compute per-purchase increments from a batch of ``lines_with_running_counts``.

    Streaming does not support exact distinct counts, so a purchase counts as a new order only
    when all of its lines so far are in this batch.
    """
    sum_exprs = [F.sum(name).alias(name) for name in line_measures()]
    is_new_purchase = (F.sum("lines") == F.max("lines_so_far")).cast("int")
    return batch_df.groupBy(PURCHASE_KEY).agg(
        *sum_exprs, is_new_purchase.alias("orders")
    )
