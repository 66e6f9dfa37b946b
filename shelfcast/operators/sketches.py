"""Approximate reports built on mergeable sketches, whose size is bounded for any row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast.operators.baskets import prior_orders
from shelfcast.operators.daily_demand import dated_sales

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.03% of all rows.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0045
MERGE_TASKS = 256
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def product_buyers(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per product, aisle and department, and overall.

    Order lines are aggregated once into per-product HLL sketches, which higher levels then merge.
    """
    levels = {
        "product": "product_id",
        "aisle": "aisle_id",
        "department": "department_id",
    }
    id_cols = list(levels.values())
    level = coalesce(
        *[when(grouping(column) == 0, name) for name, column in levels.items()],
        lit("all"),
    )
    return (
        lines.join(prior_orders(orders).filter(col("user_id").isNotNull()), "order_id")
        .groupBy("product_id")
        .agg(count("*").alias("lines"), _distinct_sketch(col("user_id")))
        .join(products, "product_id")
        .groupingSets([[], *[[name] for name in id_cols]], *id_cols)
        .agg(
            level.alias("group_level"),
            coalesce(*id_cols).alias("group_id"),
            F.sum("lines").alias("line_count"),
            _merged_estimate().alias("buyers"),
        )
        .drop(*id_cols)
    )


def selling_assortment(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct items sold per store and week. A null store or week marks a total row."""
    return (
        dated_sales(daily.filter(col("units_sold") > 0), calendar)
        .groupBy("store_id", "wm_yr_wk")
        .agg(F.sum("units_sold").alias("units"), _distinct_sketch(xxhash64("item_id")))
        .cube("store_id", "wm_yr_wk")
        .agg(
            F.sum("units").alias("total_units"),
            _merged_estimate().alias("selling_items"),
        )
    )


def best_sellers(lines: DataFrame) -> DataFrame:
    """Return every product on at least 0.5% of order lines, and none on less than 0.4%.

    A single pass builds a frequent-items sketch per task, avoiding a shuffle by product. Sketches
    are merged in two stages to keep the final task's input small on a large cluster.
    """
    top_k = int(1 / BEST_SELLER_SHARE) * 2
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})"
    return (
        lines.filter(col("product_id").isNotNull())
        .select("product_id", (spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .groupBy("merge_task")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
        .groupBy(lit("all"))
        .agg(F.sum("lines").alias("total_lines"), expr(merge_expr).alias("sketch"))
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_lines")
        .toDF("product_id", "estimated_lines", "total_lines")
        .filter(col("estimated_lines") >= col("total_lines") * BEST_SELLER_SHARE)
    )


def revenue_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of weekly revenue per store and department."""
    quantiles = percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fact.filter(col("revenue").isNotNull())
        .groupBy("store_id", "dept_id")
        .agg(
            count("*").alias("row_count"),
            F.min("revenue").alias("min_revenue"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("revenue").alias("max_revenue"),
        )
    )


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias("sketch")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
