"""Daily demand analysis and per-series forecasts that do not require a trained model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.models import clusters, listings
from shelfcast.operators import daily_demand, facts, reconciliation, smoothing
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES
from shelfcast.session import use_small_tasks
from shelfcast.sources import inputs
from shelfcast.sources.scratch import materialize

__all__ = [
    "event_lift",
    "snap_lift",
    "zero_sales_runs",
    "smoothed_demand_forecast",
    "intermittent_demand_forecast",
    "series_clusters",
    "stockout_lost_sales",
    "demand_classes",
    "forecast_reconciliation",
    "new_listing_forecast",
]


def event_lift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute sales lift per calendar event and store, relative to the previous week."""
    return daily_demand.event_lift(
        *_read_sales_and_calendar(spark, data_dir, warehouse)
    )


def snap_lift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute sales lift on SNAP (food benefit) days by state and category."""
    return daily_demand.snap_lift(*_read_sales_and_calendar(spark, data_dir, warehouse))


def zero_sales_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    min_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Detect likely stockouts: long runs of zero sales in previously active series."""
    find_runs = partial(daily_demand.zero_sales_runs, min_days=min_days)
    return _run_daily_report(find_runs, spark, data_dir, warehouse)


def smoothed_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Forecast next week's demand with exponential smoothing, tuning alpha per series."""
    return smoothing.smoothed_forecast(
        *_read_sales_and_calendar(spark, data_dir, warehouse)
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Forecast daily demand with Croston's method, which suits slow-moving items."""
    return _run_daily_report(
        smoothing.intermittent_forecast, spark, data_dir, warehouse
    )


def series_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    kinds: int = clusters.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster series by day-of-week sales profile, such as weekend or midweek peaks."""
    profiles = clusters.weekday_profiles(
        *_read_sales_and_calendar(spark, data_dir, warehouse)
    )
    return clusters.cluster_profiles(profiles, kinds)


def stockout_lost_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate units lost to stockouts, evaluating each gap against the series' past sales rate."""
    return _run_daily_report(
        daily_demand.estimate_stockout_losses, spark, data_dir, warehouse
    )


def demand_classes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy to help pick a forecast method."""
    return daily_demand.demand_classes(
        *_read_sales_and_calendar(spark, data_dir, warehouse)
    )


def forecast_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile next week's forecasts across the series, item, store and chain levels."""
    return reconciliation.reconciled_forecast(
        *_read_sales_and_calendar(spark, data_dir, warehouse)
    )


def new_listing_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    sales_files: str | None = None,
) -> DataFrame:
    """Forecast weekly demand for cold-start listings, which have prices but no sales history.

    If a sales matrix is available, ``actual_units`` holds their subsequently observed demand.
    """
    workspace = Workspace(spark, data_dir, warehouse, sales_files)
    prices = workspace.read(inputs.PRICES)
    calendar = workspace.read(inputs.CALENDAR)
    new_listings = listings.find_new_listings(
        prices, workspace.read(inputs.DAILY_SALES)
    )
    history = workspace.derive_fact()
    observed_fact = history.limit(0)
    if workspace.data.count(workspace.sales_files):
        matrix = workspace.sales_matrix()
        observed_fact = facts.weekly_fact_from_wide(
            matrix, calendar, prices, workspace.hot_prices
        )
    actuals = listings.mean_demand_while_priced(observed_fact).withColumnRenamed(
        "units", "actual_units"
    )
    return listings.predict_listings(
        new_listings.join(actuals, SERIES, "left"), history
    )


def _run_daily_report(
    report: Callable[[DataFrame, DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
) -> DataFrame:
    """Materialize a report that expands and sorts each series' days, with bounded task sizes."""
    daily, calendar = _read_sales_and_calendar(spark, data_dir, warehouse)
    with use_small_tasks(spark, daily.count()):
        return materialize(report(daily, calendar))


def _read_sales_and_calendar(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir, warehouse)
    return workspace.read(inputs.DAILY_SALES), workspace.read(inputs.CALENDAR)
