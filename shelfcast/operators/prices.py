"""Price history and price elasticity of demand.

Windows run over one row per series and week, so partition size is bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    log,
    regr_sxx,
    regr_sxy,
    struct,
    when,
)

from shelfcast.functions.joins import union_all
from shelfcast.functions.numeric import safe_divide
from shelfcast.operators.merges import current_values
from shelfcast.schemas import REVENUE, SERIES, SERIES_WEEK
from shelfcast.sources.scratch import materialize


def price_spells(prices: DataFrame) -> DataFrame:
    """Return one row per series and constant-price period. Missing weeks don't end a period."""
    week_window = Window.partitionBy(SERIES).orderBy("wm_yr_wk")
    spell_window = Window.partitionBy(SERIES).orderBy("spell_no")
    price_changed = ~col("sell_price").eqNullSafe(lag("sell_price").over(week_window))
    return (
        current_values(prices, SERIES_WEEK, "sell_price")
        .filter(col("sell_price").isNotNull())
        .withColumn("changed", price_changed)
        .withColumn("spell_no", count_if("changed").over(week_window).cast("int"))
        .groupBy(*SERIES, "spell_no")
        .agg(
            F.min("wm_yr_wk").alias("first_week"),
            F.max("wm_yr_wk").alias("last_week"),
            count("*").alias("priced_weeks"),
            F.max("sell_price").alias("sell_price"),
        )
        .withColumns(
            {
                "previous_price": lag("sell_price").over(spell_window),
                "is_current": lead("spell_no").over(spell_window).isNull(),
            }
        )
    )


def last_known_prices(weeks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest positive price from an earlier week for each series and week in ``weeks``.

    This as-of join unions the lookup rows with the prices and forward-fills, so its cost is linear
    regardless of the last price's age. Lookup rows sort before the same week's price to exclude it.
    """
    valid_prices = current_values(
        prices.filter(col("sell_price") > 0), SERIES_WEEK, "sell_price"
    )
    price = struct(
        col("wm_yr_wk").alias("price_week"), col("sell_price").alias("last_price")
    )
    timeline = union_all(
        [
            weeks.select(SERIES_WEEK).distinct(),
            valid_prices.select(*SERIES_WEEK, price.alias("quote")),
        ]
    )
    fill_window = (
        Window.partitionBy(SERIES)
        .orderBy("wm_yr_wk", isnotnull("quote"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("latest", last("quote", ignorenulls=True).over(fill_window))
        .filter(isnull("quote"))
        .select(*SERIES_WEEK, "latest.*")
    )


def unpriced_sales(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate revenue for sales with a null price, using the series' last known price."""
    unpriced = fact.filter(isnull("sell_price") & (col("units_sold") > 0))
    sales = materialize(unpriced.select(*SERIES_WEEK, "units_sold"))
    return sales.join(last_known_prices(sales, prices), SERIES_WEEK).withColumn(
        "estimated_revenue", (col("units_sold") * col("last_price")).cast(REVENUE)
    )


def price_elasticity(fact: DataFrame) -> DataFrame:
    """Estimate item elasticity by regressing log units on log price with store fixed effects.

    Each series' centred sums come from one aggregation, so no window or self-join is needed.
    """
    log_price = log("sell_price")
    log_units = log("units_sold")
    price_varies = F.min("sell_price") < F.max("sell_price")
    return (
        fact.filter((col("units_sold") > 0) & (col("sell_price") > 0))
        .groupBy(SERIES)
        .agg(
            count("*").alias("rows"),
            when(price_varies, regr_sxy(log_units, log_price)).alias("covariation"),
            when(price_varies, regr_sxx(log_units, log_price)).alias("variation"),
        )
        .groupBy("item_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("store_count"),
            safe_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
