"""Frequent itemset mining with parallel FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, lit, size, sort_array

from shelfcast.functions.numeric import safe_divide
from shelfcast.operators.affinity import basket_items
from shelfcast.sources.scratch import materialize

MIN_SUPPORT = Fraction(5, 1000)
MIN_ORDERS = 10


def find_frequent_itemsets(
    lines: DataFrame, min_support: Fraction = MIN_SUPPORT, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the itemsets of any size that meet both ``min_support`` and ``min_orders``.

    Infrequent products are filtered out before baskets are collected into arrays. At most
    (mean basket size / ``min_support``) products can be frequent, which bounds the array size.
    """
    items = materialize(basket_items(lines))
    num_baskets = items.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(min_support * num_baskets))
    frequent = materialize(
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        items.join(frequent, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
    )
    # FPGrowth uses ceil(minSupport * row count), so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(min_count, baskets.count()))
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        safe_divide("freq", lit(num_baskets)).alias("support"),
    )
