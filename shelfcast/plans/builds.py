"""Weekly fact and feature table builds. A failed build leaves the previous version readable."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import facts, promotions
from shelfcast.operators.reshape import unpivot_daily_sales
from shelfcast.plans.workspace import WEEKLY_FACT, WEEKLY_FEATURES, Workspace
from shelfcast.schemas import DAILY_SALES, FEATURE_COLUMNS
from shelfcast.sources import inputs

__all__ = [
    "daily_calendar_enrich",
    "weekly_fact_build",
    "weekly_fact_from_wide",
    "weekly_features_build",
    "store_sales_end_to_end",
]

log = logging.getLogger(__name__)


def daily_calendar_enrich(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Enrich daily sales with date, week, events and SNAP flag, keeping unmatched days."""
    workspace = Workspace(spark, data_dir, warehouse)
    return facts.enrich_daily_sales(
        workspace.read(inputs.DAILY_SALES), workspace.read(inputs.CALENDAR)
    )


def weekly_fact_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the weekly fact table (units, price, revenue, events per series) from daily sales."""
    return Workspace(spark, data_dir, warehouse).rebuild_fact()


def weekly_fact_from_wide(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    sales_files: str | None = None,
) -> DataFrame:
    """Rebuild the weekly fact table from the wide sales matrix, using each week's first event."""
    workspace = Workspace(spark, data_dir, warehouse, sales_files)
    calendar = workspace.read(inputs.CALENDAR)
    prices = workspace.read(inputs.PRICES)
    fact = facts.weekly_fact_from_wide(
        workspace.sales_matrix(), calendar, prices, workspace.hot_prices
    )
    return workspace.store_fact(fact)


def weekly_features_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the feature table from the weekly fact table, which is built first if missing."""
    workspace = Workspace(spark, data_dir, warehouse)
    workspace.stored_fact()
    workspace.rebuild_features()
    return workspace.features().select(FEATURE_COLUMNS)


def store_sales_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    run_id: str = "default",
    only_stage: str | None = None,
    sales_files: str | None = None,
) -> DataFrame:
    """Run the pipeline from the wide matrix to the promotion report, writing each stage's table.

    A restart skips completed stages unless their input files have changed or ``run_id`` is new.
    ``only_stage`` reruns a single stage from its upstream table and returns that stage's output.
    """
    workspace = Workspace(spark, data_dir, warehouse, sales_files)
    if only_stage not in (None, *STAGES):
        raise ValueError(f"Unknown stage '{only_stage}'; the stages are {list(STAGES)}")
    upstream_version = "start"
    for name, (build, sources) in STAGES.items():
        table = workspace.table(name)
        built_from = ", ".join(
            [run_id, upstream_version, *map(workspace.stamp, sources)]
        )
        if name == only_stage or (
            not only_stage and table.notes.get("built_from") != built_from
        ):
            build(workspace, built_from)
            log.info("Stage %s wrote %d rows", name, table.read().count())
        if name == only_stage:
            return table.read()
        upstream_version = f"{name} version {table.version}"
    return promotions.promo_stats(workspace.features())


def _build_daily_sales(space: Workspace, built_from: str) -> None:
    table = space.table(inputs.DAILY_SALES.loaded)
    table.create_if_missing(DAILY_SALES)
    table.reload(unpivot_daily_sales(space.sales_matrix()), built_from=built_from)


def _build_fact(space: Workspace, built_from: str) -> None:
    daily = space.table(inputs.DAILY_SALES.loaded).read()
    space.store_fact(space.derive_fact(daily), built_from=built_from)


def _build_features(space: Workspace, built_from: str) -> None:
    space.rebuild_features(built_from=built_from)


# Maps each stage's output table to its build function and its inputs besides the upstream table.
STAGES = {
    inputs.DAILY_SALES.loaded: (_build_daily_sales, [inputs.SALES_MATRIX]),
    WEEKLY_FACT: (_build_fact, [inputs.CALENDAR, inputs.PRICES]),
    WEEKLY_FEATURES: (_build_features, []),
}
