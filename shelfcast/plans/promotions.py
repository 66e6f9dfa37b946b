"""Promotion reports built on the weekly feature table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.prices import DEEP_DISCOUNT_THRESHOLD
from shelfcast.operators import promotions
from shelfcast.operators.promotions import REPORT_ROWS
from shelfcast.plans.workspace import Workspace

__all__ = [
    "top_promo_series",
    "top_promo_pressure",
    "promo_stats",
    "promo_pressure",
    "signed_discounts",
    "promo_lift",
    "promo_episodes",
    "promo_payback",
    "promo_cannibalization",
]


def top_promo_series(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the series most often priced below their recent base price."""
    return promotions.top_promo_series(
        Workspace(spark, data_dir, warehouse).features(), limit
    )


def top_promo_pressure(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    limit: int = REPORT_ROWS
) -> DataFrame:
    """Return the series most often discounted by 5% or more."""
    return promotions.top_promo_pressure(
        Workspace(spark, data_dir, warehouse).features(), limit
    )


def promo_stats(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute promotion frequency, discount depth and average sales per series."""
    return promotions.promo_stats(Workspace(spark, data_dir, warehouse).features())


def promo_pressure(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    threshold: float = DEEP_DISCOUNT_THRESHOLD
) -> DataFrame:
    """Summarize deep discounts and average price relative to base price for each series."""
    return promotions.promo_pressure(
        Workspace(spark, data_dir, warehouse).features(), threshold
    )


def signed_discounts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each weekly price's change relative to the base price. Discounts are negative."""
    return promotions.signed_discounts(Workspace(spark, data_dir, warehouse).features())


def promo_lift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute sales lift over baseline for shallow and deep discounts, per department."""
    return promotions.promo_lift(Workspace(spark, data_dir, warehouse).features())


def promo_episodes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Group consecutive promotion weeks into episodes with duration, discount depth and sales."""
    workspace = Workspace(spark, data_dir, warehouse)
    return promotions.promo_episodes(workspace.features(), workspace.crowded_series())


def promo_payback(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare revenue from incremental units with discount cost, by discount depth."""
    return promotions.promo_payback(Workspace(spark, data_dir, warehouse).features())


def promo_cannibalization(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Measure how deep discounts cannibalize unpromoted items in the same department and store."""
    return promotions.promo_cannibalization(
        Workspace(spark, data_dir, warehouse).features()
    )
