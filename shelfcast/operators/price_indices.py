"""Matched-item price indices across stores and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expm1, isnull, lag, lead, log

from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.functions.numeric import zero_if_null, safe_divide
from shelfcast.operators.merges import current_values
from shelfcast.schemas import REVENUE_TOTAL, SERIES, SERIES_WEEK
from shelfcast.sources.scratch import materialize


def store_price_index(fact: DataFrame) -> DataFrame:
    """Compute the ratio of actual revenue to revenue at chain prices, per store and week.

    An item's chain price is its revenue divided by its units across all stores that week. Only
    rows with positive units and price are included.
    """
    join_keys = ["item_id", "wm_yr_wk"]
    priced_sales = fact.filter("units_sold > 0 AND sell_price > 0")
    sales = materialize(priced_sales.select(*SERIES_WEEK, "units_sold", "revenue"))
    chain_price = safe_divide(F.sum("revenue"), F.sum("units_sold")).alias(
        "chain_price"
    )
    return (
        sales.join(
            prepare_skew_join_lookup(sales.groupBy(join_keys).agg(chain_price)),
            join_keys,
        )
        .groupBy("store_id", "wm_yr_wk")
        .agg(
            F.sum("revenue").cast(REVENUE_TOTAL).alias("total_revenue"),
            F.sum(col("units_sold") * col("chain_price")).alias(
                "revenue_at_chain_prices"
            ),
        )
        .withColumn(
            "price_index", safe_divide("total_revenue", "revenue_at_chain_prices")
        )
    )


def shelf_price_inflation(prices: DataFrame) -> DataFrame:
    """Compute each store's chained Jevons price index, starting at 1 in its first week.

    An item is listed from its first positive price to its last, with gaps treated as
    forward-filled. Each weekly link is the geometric mean of the current-to-previous price ratios
    of items listed in both weeks. New and delisted items therefore never move the index, and gaps
    cause no chain drift.
    """
    series_window = Window.partitionBy(SERIES).orderBy("wm_yr_wk")
    store_window = Window.partitionBy("store_id").orderBy("wm_yr_wk")
    mean_log_change = zero_if_null(safe_divide("log_changes", "compared_items"))
    return (
        current_values(prices, SERIES_WEEK, "sell_price")
        .filter(col("sell_price") > 0)
        .withColumn(
            "log_change",
            log(safe_divide("sell_price", lag("sell_price").over(series_window))),
        )
        .withColumn("is_last", lead("sell_price").over(series_window).isNull())
        .groupBy("store_id", "wm_yr_wk")
        .agg(
            (count_if(isnull("log_change")) - count_if("is_last")).alias(
                "net_listings"
            ),
            count_if(col("log_change") > 0).alias("raised_items"),
            count_if(col("log_change") < 0).alias("cut_items"),
            F.sum("log_change").alias("log_changes"),
        )
        .withColumn(
            "compared_items",
            F.sum("net_listings").over(store_window) - col("net_listings"),
        )
        .select(
            "store_id",
            "wm_yr_wk",
            "compared_items",
            "raised_items",
            "cut_items",
            expm1(mean_log_change).alias("weekly_change"),
            exp(F.sum(mean_log_change).over(store_window)).alias("price_index"),
        )
    )
