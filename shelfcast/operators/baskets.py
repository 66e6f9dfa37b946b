"""Grocery baskets: product demand, demand features and user purchase histories.

Orders have no dates, so ``week_id`` is a block of four consecutive orders by a user. Lines are
pre-aggregated into *purchases*, one row per order and product, before any join. Duplicate lines
then add no downstream cost, and exact distinct order counts reduce to sums.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_samp,
    when,
)

from shelfcast.functions.calendar import order_block
from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.functions.numeric import zero_if_null, safe_divide
from shelfcast.operators.features import ROLLING_ROWS, rolling_window, unit_lag_columns
from shelfcast.operators.sequences import Sequences, with_window_columns

PURCHASE_KEY = ["order_id", "product_id"]
PRODUCT_WEEK_KEY = ["week_id", "product_id"]
SHELF_KEY = ["department_id", "aisle_id"]


def prior_orders(orders: DataFrame) -> DataFrame:
    """Return the historical (``prior``) orders with ``week_id`` added."""
    prior = orders.filter(col("eval_set") == "prior")
    return prior.withColumn("week_id", order_block(col("order_number")))


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of prior orders, with each order's week and days since the previous order."""
    order_headers = prior_orders(orders).select(
        "order_id", "week_id", "days_since_prior_order"
    )
    return order_headers.join(lines, "order_id").select(
        *order_headers.columns, "product_id", "add_to_cart_order", "reordered"
    )


def line_measures() -> dict[str, Column]:
    """Return the additive per-line measures from which all basket metrics are derived."""
    return {
        "lines": lit(1),
        "reorders": col("reordered"),
        "lines_with_reorder": isnotnull("reordered").cast("int"),
        "cart_positions": col("add_to_cart_order"),
        "lines_with_position": isnotnull("add_to_cart_order").cast("int"),
    }


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Sum the line measures to one row per order and product, with ``orders`` set to 1."""
    sums = [F.sum(value).alias(name) for name, value in line_measures().items()]
    return (
        lines.dropna(subset=PURCHASE_KEY)
        .groupBy(PURCHASE_KEY)
        .agg(*sums, lit(1).alias("orders"))
    )


def aggregate_product_weeks(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum prior-order purchases by product and week. Totals are additive across disjoint batches."""
    days = col("days_since_prior_order")
    line_count = col("lines")
    interval_measures = {
        "days": days * line_count,
        "lines_with_days": when(days.isNotNull(), line_count),
    }
    joined = purchases.join(prior_orders(orders), "order_id").withColumns(
        interval_measures
    )
    return merge_product_week_sums(
        joined.select(*PRODUCT_WEEK_KEY, *line_measures(), "orders", *interval_measures)
    )


def merge_product_week_sums(sums: DataFrame) -> DataFrame:
    """Sum all non-key columns by product and week."""
    totals = [F.sum(name).alias(name) for name in sums.drop(*PRODUCT_WEEK_KEY).columns]
    return sums.groupBy(PRODUCT_WEEK_KEY).agg(*totals)


def build_product_week_metrics(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Compute weekly metrics for known products, joining after aggregation to keep the join small."""
    return sums.join(products, "product_id").select(
        *PRODUCT_WEEK_KEY,
        *SHELF_KEY,
        col("lines").alias("units_sold"),
        col("reorders").alias("reorder_units"),
        col("orders").alias("order_count"),
        safe_divide("cart_positions", "lines_with_position").alias(
            "avg_add_to_cart_order"
        ),
        safe_divide("days", "lines_with_days").alias("avg_days_since_prior_order"),
    )


def product_week_base(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute demand, reorder and cart metrics per product and week. Means are over order lines."""
    return build_product_week_metrics(
        aggregate_product_weeks(aggregate_purchases(lines), orders), products
    )


def build_product_features(
    base: DataFrame, skewed_keys: DataFrame | None = None
) -> DataFrame:
    """Add lags and rolling statistics to product weeks, dropping each product's first row.

    Uses the sample standard deviation, or 0 for a single value. Null weeks sort last.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_frame = rolling_window(window)
        return {
            **{
                name: lag.cast("double")
                for name, lag in unit_lag_columns(window).items()
            },
            "rolling_4w_mean": avg("units_sold").over(rolling_frame),
            "rolling_4w_std": zero_if_null(
                stddev_samp("units_sold").over(rolling_frame)
            ),
        }

    def add_window_columns(products: Sequences) -> Sequences:
        return products.look_back(build_history_columns, ROLLING_ROWS)

    features = with_window_columns(
        base,
        ["product_id"],
        [asc_nulls_last("week_id")],
        add_window_columns,
        skewed_keys,
    )
    feature_cols = [name for name in features.columns if name not in base.columns]
    return features.filter(col("lag_1_units").isNotNull()).select(
        *base.columns, *feature_cols
    )


def aisle_reorder_rates(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Return units, orders, buyers and reorder rate per department and aisle, with their names.

    Aggregating by order and then by user yields both distinct counts without expanding the rows.
    """
    measures = {
        name: line_measures()[name]
        for name in ["lines", "reorders", "lines_with_reorder"]
    }
    return (
        lines.join(products, "product_id")
        .groupBy(*SHELF_KEY, "order_id")
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .join(prior_orders(orders), "order_id")
        .groupBy(*SHELF_KEY, "user_id")
        .agg(
            *[F.sum(name).alias(name) for name in measures], count("*").alias("orders")
        )
        .groupBy(SHELF_KEY)
        .agg(
            F.sum("lines").alias("units_sold"),
            F.sum("orders").alias("order_count"),
            count("user_id").alias("user_count"),
            safe_divide(F.sum("reorders"), F.sum("lines_with_reorder")).alias(
                "reorder_rate"
            ),
        )
        .join(departments, "department_id", "left")
        .join(aisles, "aisle_id", "left")
        .select(
            *SHELF_KEY,
            "department",
            "aisle",
            "units_sold",
            "order_count",
            "user_count",
            "reorder_rate",
        )
    )


def user_product_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute purchase frequency and recency per user and product."""
    order_history = prior_orders(orders).filter(col("user_id").isNotNull())
    user_stats = order_history.groupBy("user_id").agg(
        count("*").alias("user_orders"),
        F.max("order_number").alias("latest_order_number"),
    )
    return (
        aggregate_purchases(lines)
        .join(order_history, "order_id")
        .groupBy("user_id", "product_id")
        .agg(
            count("*").alias("product_orders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
            _mean_cart_position().alias("avg_add_to_cart_order"),
        )
        .join(prepare_skew_join_lookup(user_stats), "user_id")
        .select(
            "user_id",
            "product_id",
            "product_orders",
            "user_orders",
            safe_divide("product_orders", "user_orders").alias("order_share"),
            "first_order_number",
            "last_order_number",
            (col("latest_order_number") - col("last_order_number")).alias(
                "orders_since"
            ),
            "avg_add_to_cart_order",
        )
    )


def _mean_cart_position() -> Column:
    return safe_divide(F.sum("cart_positions"), F.sum("lines_with_position"))
