"""Jobs for the basket feature store and market basket analysis of products and users."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import basket_models, itemsets
from shelfcast.operators import affinity, baskets, sketches
from shelfcast.operators.sequences import crowded_keys
from shelfcast.plans.workspace import Workspace
from shelfcast.sources.inputs import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)

__all__ = [
    "order_lines_stage",
    "product_week_base",
    "product_features_build",
    "product_demand_model",
    "aisle_reorder_rates",
    "user_product_history",
    "reorder_model",
    "product_pair_affinity",
    "frequent_product_sets",
    "copurchase_groups",
    "approx_product_buyers",
    "approx_best_sellers",
]

PRODUCT_FEATURES = "product_features"

log = logging.getLogger(__name__)


def order_lines_stage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write prior order lines to a staging table, each tagged with its four-order bucket."""
    workspace = Workspace(spark, data_dir, warehouse)
    lines = baskets.order_lines(workspace.read(ORDERS), workspace.read(PRIOR_LINES))
    return workspace.store("order_lines", lines)


def product_week_base(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write demand, reorder and cart position metrics per product and four-order bucket."""
    return _store_product_weeks(Workspace(spark, data_dir, warehouse))


def product_features_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the basket feature store: product-week metrics with lags and rolling statistics."""
    return _store_product_features(Workspace(spark, data_dir, warehouse))


def product_demand_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict product demand in later weeks from basket features, alongside a naive baseline."""
    workspace = Workspace(spark, data_dir, warehouse)
    if not workspace.has_table(PRODUCT_FEATURES):
        _store_product_features(workspace)
    return basket_models.forecast_product_demand(
        workspace.table(PRODUCT_FEATURES).read()
    )


def aisle_reorder_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute demand, buyer count and reorder rate per aisle, including dimension names."""
    workspace = Workspace(spark, data_dir, warehouse)
    tables = map(workspace.read, [ORDERS, PRIOR_LINES, PRODUCTS, AISLES, DEPARTMENTS])
    return baskets.aisle_reorder_rates(*tables)


def user_product_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize purchase history per user and purchased product."""
    workspace = Workspace(spark, data_dir, warehouse)
    return baskets.user_product_history(
        workspace.read(ORDERS), workspace.read(PRIOR_LINES)
    )


def reorder_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict the probability that a previously purchased product is in the user's next order."""
    workspace = Workspace(spark, data_dir, warehouse)
    orders = workspace.read(ORDERS)
    history = baskets.user_product_history(orders, workspace.read(PRIOR_LINES))
    candidates = basket_models.build_reorder_candidates(
        orders, history, workspace.read(TRAIN_LINES)
    )
    return basket_models.predict_reorder_probabilities(candidates)


def product_pair_affinity(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    min_orders: int = affinity.MIN_PAIR_ORDERS,
) -> DataFrame:
    """Compute confidence and lift for co-purchased product pairs."""
    lines = Workspace(spark, data_dir, warehouse).read(PRIOR_LINES)
    return affinity.pair_affinity(lines, min_orders)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find frequent itemsets of any size in prior orders."""
    return itemsets.find_frequent_itemsets(
        Workspace(spark, data_dir, warehouse).read(PRIOR_LINES)
    )


def copurchase_groups(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Group products into connected components of the graph of strong co-purchase links."""
    return affinity.copurchase_groups(
        Workspace(spark, data_dir, warehouse).read(PRIOR_LINES)
    )


def approx_product_buyers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the distinct buyer count per product, aisle and department."""
    workspace = Workspace(spark, data_dir, warehouse)
    return sketches.product_buyers(
        *map(workspace.read, [ORDERS, PRIOR_LINES, PRODUCTS])
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find heavy-hitter products across all order lines, with approximate counts."""
    workspace = Workspace(spark, data_dir, warehouse)
    return sketches.best_sellers(
        workspace.read(PRIOR_LINES).unionByName(workspace.read(TRAIN_LINES))
    )


def _store_product_weeks(workspace: Workspace) -> DataFrame:
    product_weeks = baskets.product_week_base(
        *map(workspace.read, [ORDERS, PRIOR_LINES, PRODUCTS])
    )
    return workspace.store("product_weeks", product_weeks)


def _store_product_features(workspace: Workspace) -> DataFrame:
    product_weeks = _store_product_weeks(workspace)
    features = workspace.store(
        PRODUCT_FEATURES,
        baskets.build_product_features(
            product_weeks, crowded_keys(product_weeks, ["product_id"])
        ),
    )
    log.info(
        "%d product weeks, %d after dropping first rows",
        product_weeks.count(),
        features.count(),
    )
    return features
