"""Price histories, price checks and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import scenarios
from shelfcast.operators import guardrails, price_indices, prices
from shelfcast.operators.guardrails import MAX_PRICE_CHANGE_PERCENT
from shelfcast.plans.workspace import ModelWorkspace, Workspace
from shelfcast.schemas import PRICE_BOUNDS
from shelfcast.sources import inputs

__all__ = [
    "price_spells",
    "unpriced_sales_estimate",
    "price_elasticity",
    "price_guardrails",
    "repriced_features",
    "price_scenarios",
    "best_price_search",
    "store_price_index",
    "shelf_price_inflation",
]


def price_spells(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Collapse each series' price history into constant-price periods."""
    return prices.price_spells(
        Workspace(spark, data_dir, warehouse).read(inputs.PRICES_FEED)
    )


def unpriced_sales_estimate(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate unreported revenue from unpriced sales using the last known price."""
    workspace = Workspace(spark, data_dir, warehouse)
    return prices.unpriced_sales(workspace.fact(), workspace.read(inputs.PRICES_FEED))


def price_elasticity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate each item's elasticity: the percentage change in demand per 1% price change."""
    return prices.price_elasticity(Workspace(spark, data_dir, warehouse).fact())


def price_guardrails(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    max_move: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Accept or reject each proposed price, warning if outside the series' historical range."""
    workspace = Workspace(spark, data_dir, warehouse)
    requests = workspace.requests("scenario")
    return guardrails.price_guardrails(
        requests, workspace.latest_state(requests), max_move
    )


def repriced_features(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    max_move: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Build the demand model's input features for each accepted price proposal."""
    workspace = Workspace(spark, data_dir, warehouse)
    requests = workspace.requests("scenario")
    return guardrails.repriced_features(
        requests, workspace.latest_state(requests), max_move
    )


def price_scenarios(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    max_move: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Validate each price proposal and predict its impact on units and revenue."""
    workspace = ModelWorkspace(
        spark, data_dir, warehouse, ["week_start_date", *PRICE_BOUNDS]
    )
    model = workspace.model()
    requests = workspace.requests("scenario")
    return scenarios.price_scenarios(
        model, workspace.latest_state(requests), requests, max_move
    )


def best_price_search(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Score the allowed price changes per series and flag the one maximizing predicted revenue."""
    workspace = Workspace(spark, data_dir, warehouse)
    return scenarios.optimize_prices(workspace.model(), workspace.latest_state())


def store_price_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each store's weekly price index relative to chain-wide prices for the same items."""
    return price_indices.store_price_index(Workspace(spark, data_dir, warehouse).fact())


def shelf_price_inflation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each store's like-for-like shelf price inflation since its first week."""
    workspace = Workspace(spark, data_dir, warehouse)
    return price_indices.shelf_price_inflation(workspace.read(inputs.PRICES_FEED))
