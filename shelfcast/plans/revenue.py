"""Revenue and sales reports built on the weekly fact table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import kpis, revenue, sketches
from shelfcast.plans.workspace import Workspace
from shelfcast.session import use_small_tasks
from shelfcast.sources import inputs
from shelfcast.sources.scratch import materialize

__all__ = [
    "kpi_summary",
    "kpi_summary_weekly",
    "weekly_totals",
    "revenue_hierarchy_rollup",
    "price_volume_bridge",
    "item_revenue_pareto",
    "top_items_per_store",
    "approx_revenue_quantiles",
    "approx_selling_assortment",
]


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute total revenue and units, their averages per fact row, and item and store counts."""
    return kpis.kpi_summary(Workspace(spark, data_dir, warehouse).fact())


def kpi_summary_weekly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the same KPIs as ``kpi_summary``, but with chain-wide weekly averages."""
    return kpis.kpi_summary_weekly(Workspace(spark, data_dir, warehouse).fact())


def weekly_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate chain-wide revenue and units by retail week."""
    return kpis.weekly_totals(Workspace(spark, data_dir, warehouse).fact())


def revenue_hierarchy_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up weekly totals by chain/state/store, crossed with all products/category/department."""
    workspace = Workspace(spark, data_dir, warehouse)
    with use_small_tasks(spark, workspace.fact_input_rows()):
        return materialize(revenue.hierarchy_rollup(workspace.fact()))


def price_volume_bridge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Decompose each store's year-over-year revenue change into volume, price and assortment."""
    return revenue.price_volume_bridge(Workspace(spark, data_dir, warehouse).fact())


def item_revenue_pareto(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank items by revenue and compute their cumulative share to show revenue concentration."""
    return revenue.item_pareto(Workspace(spark, data_dir, warehouse).fact())


def top_items_per_store(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    limit: int = revenue.TOP_ITEMS,
) -> DataFrame:
    """Return the top items by revenue for each store and week."""
    return revenue.top_items_per_store(
        Workspace(spark, data_dir, warehouse).fact(), limit
    )


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate weekly item revenue quantiles per store and department using sketches."""
    return sketches.revenue_quantiles(Workspace(spark, data_dir, warehouse).fact())


def approx_selling_assortment(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the number of distinct items sold per store and week, with totals over both."""
    workspace = Workspace(spark, data_dir, warehouse)
    return sketches.selling_assortment(
        workspace.read(inputs.DAILY_SALES), workspace.read(inputs.CALENDAR)
    )
