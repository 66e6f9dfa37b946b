"""Revenue rollups, rankings and decompositions over the weekly fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.functions.calendar import retail_year
from shelfcast.functions.numeric import zero_if_null, safe_divide
from shelfcast.operators.sequences import SlicedSequences, top_n_per_key
from shelfcast.schemas import REVENUE_TOTAL, SERIES

PLACE_LEVELS = {"state": "state_id", "store": "store_id"}
PRODUCT_LEVELS = {"category": "cat_id", "department": "dept_id"}
TOP_ITEMS = 10


def hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Roll up weekly units, revenue and distinct items to each location and product level.

    The fact table is shuffled once, by item and week. This co-locates an item's rows for a week in
    one task, which aggregates them and counts the item at every level. Only the totals are
    shuffled again.
    """
    level_cols = [*PLACE_LEVELS.values(), *PRODUCT_LEVELS.values()]
    sums = [F.sum(name).alias(name) for name in ["units_sold", "revenue"]]
    node_keys = ["wm_yr_wk", "place_level", "place", "product_level", "product_group"]
    return (
        fact.groupBy("item_id", "wm_yr_wk", *level_cols)
        .agg(*sums)
        .repartition("item_id", "wm_yr_wk")
        .select("*", _explode_levels(PLACE_LEVELS).alias("place_level", "place"))
        .select(
            "*", _explode_levels(PRODUCT_LEVELS).alias("product_level", "product_group")
        )
        .groupBy("item_id", *node_keys)
        .agg(*sums)
        .groupBy(node_keys)
        .agg(
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").cast(REVENUE_TOTAL).alias("total_revenue"),
            count("item_id").alias("unique_items"),
        )
    )


def top_items_per_store(fact: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return the top items by revenue for each store and week."""
    store_week = ["store_id", "wm_yr_wk"]
    totals = (
        fact.filter(col("revenue").isNotNull())
        .groupBy(*store_week, "item_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("units_sold").alias("total_units"),
        )
    )
    top_items = top_n_per_key(
        totals, store_week, [desc("total_revenue"), asc("item_id")], limit
    )
    return top_items.select(
        *store_week, "rank_no", "item_id", "total_revenue", "total_units"
    )


def item_pareto(fact: DataFrame) -> DataFrame:
    """Rank all items by revenue and compute their cumulative share of the total.

    The ranking is range-partitioned to avoid moving all items to a single partition.
    """
    revenue = col("total_revenue")
    items = fact.groupBy("item_id").agg(
        zero_if_null(F.sum("revenue")).alias("total_revenue")
    )
    ranked = (
        SlicedSequences.cut(items, [], [revenue.desc(), asc("item_id")])
        .running_sums({"rank_no": lit(1), "revenue_so_far": revenue})
        .overall({"all_revenue": (F.sum, "total_revenue")})
    )
    return ranked.to_frame().select(
        "item_id",
        revenue,
        "rank_no",
        safe_divide(revenue, "all_revenue").alias("revenue_share"),
        safe_divide("revenue_so_far", "all_revenue").alias("cumulative_share"),
    )


def price_volume_bridge(fact: DataFrame) -> DataFrame:
    """Split each store's year-over-year revenue change into volume, price and assortment effects.

    An item with positive units in both years has a volume effect, at the prior year's average
    price, and a price effect. For any other item, the entire change is an assortment effect.
    """
    yearly = (
        fact.filter(col("revenue").isNotNull())
        .groupBy(*SERIES, retail_year(col("wm_yr_wk")).alias("year"))
        .agg(F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue"))
    )

    def get_lagged_value(lag_years: int, name: str) -> Column:
        return F.max(when(col("age") == lag_years, col(name)))

    year_over_year = (
        yearly.withColumn("age", explode(lit([0, 1])))
        .groupBy(*SERIES, (col("year") + col("age")).alias("retail_year"))
        .agg(
            get_lagged_value(0, "units").alias("units"),
            get_lagged_value(0, "revenue").alias("revenue"),
            get_lagged_value(1, "units").alias("prior_units"),
            get_lagged_value(1, "revenue").alias("prior_revenue"),
        )
    )
    units = col("units")
    prior_units = col("prior_units")
    revenue = col("revenue")
    prior_revenue = col("prior_revenue")
    is_comparable = (units > 0) & (prior_units > 0)
    volume_effect = safe_divide((units - prior_units) * prior_revenue, prior_units)
    price_effect = safe_divide(
        revenue * prior_units - prior_revenue * units, prior_units
    )
    assortment_effect = when(is_comparable, 0).otherwise(
        zero_if_null(revenue) - zero_if_null(prior_revenue)
    )
    return (
        year_over_year.groupBy("store_id", "retail_year")
        .agg(
            F.sum(revenue).cast(REVENUE_TOTAL).alias("revenue"),
            F.sum(prior_revenue).cast(REVENUE_TOTAL).alias("prior_revenue"),
            zero_if_null(F.sum(when(is_comparable, volume_effect))).alias(
                "volume_effect"
            ),
            zero_if_null(F.sum(when(is_comparable, price_effect))).alias(
                "price_effect"
            ),
            F.sum(assortment_effect).cast(REVENUE_TOTAL).alias("assortment_effect"),
        )
        .dropna(subset=["revenue", "prior_revenue"])
    )


def _explode_levels(levels: dict[str, str]) -> Column:
    """Explode each row into one (level, group) row per hierarchy level, plus one for "all"."""
    groups = {
        "all": lit(None).cast("string"),
        **{k: col(name) for k, name in levels.items()},
    }
    nodes = [
        struct(lit(k).alias("level"), group.alias("group"))
        for k, group in groups.items()
    ]
    return inline(array(nodes))
