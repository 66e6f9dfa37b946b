"""Data quality checks to run on the raw tables before relying on a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.concurrency import side_by_side
from shelfcast.functions.joins import union_all
from shelfcast.operators import audits, facts
from shelfcast.operators.baskets import PURCHASE_KEY
from shelfcast.operators.reshape import day_columns, unpivot_daily_sales
from shelfcast.plans.loads import judge_reload
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES, SERIES_DAY, SERIES_WEEK
from shelfcast.session import use_small_tasks
from shelfcast.sources import inputs
from shelfcast.sources.deliveries import outcome_counts, reject_bad_cells
from shelfcast.sources.feeds import SALES, Feed
from shelfcast.sources.scratch import materialize

__all__ = [
    "key_violations",
    "store_feed_audit",
    "basket_integrity_audit",
    "fact_builder_differences",
    "delivery_audit",
]


def key_violations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    sales_files: str | None = None,
) -> DataFrame:
    """Report null and duplicate natural keys in the raw tables, which risk downstream fan-out."""
    workspace = Workspace(spark, data_dir, warehouse, sales_files)
    natural_keys = [
        (inputs.DAILY_SALES, SERIES_DAY),
        (inputs.PRICES, SERIES_WEEK),
        (inputs.ORDERS, ["user_id", "order_number"]),
        (inputs.PRIOR_LINES, PURCHASE_KEY),
        (inputs.TRAIN_LINES, PURCHASE_KEY),
    ]
    tables = {
        source.name: (workspace.read(source), key) for source, key in natural_keys
    }
    tables[inputs.SALES_MATRIX.name] = (workspace.sales_matrix(), SERIES)
    return audits.key_violation_report(tables)


def store_feed_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the sales feed issues that distort the weekly fact table, per store."""
    workspace = Workspace(spark, data_dir, warehouse)
    return audits.store_feed_audit(
        workspace.read(inputs.DAILY_SALES), workspace.read(inputs.CALENDAR)
    )


def basket_integrity_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Check order lines for missing order and product references, to show what builds drop."""
    workspace = Workspace(spark, data_dir, warehouse)
    line_sets = {
        "prior": workspace.read(inputs.PRIOR_LINES),
        "train": workspace.read(inputs.TRAIN_LINES),
    }
    reference_tables = map(
        workspace.read,
        [inputs.ORDERS, inputs.PRODUCTS, inputs.AISLES, inputs.DEPARTMENTS],
    )
    with use_small_tasks(spark, sum(lines.count() for lines in line_sets.values())):
        return materialize(audits.check_basket_integrity(line_sets, *reference_tables))


def fact_builder_differences(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    sales_files: str | None = None,
) -> DataFrame:
    """Run both weekly rollups on the wide sales matrix and count mismatches per store."""
    workspace = Workspace(spark, data_dir, warehouse, sales_files)
    matrix = workspace.sales_matrix()
    calendar = workspace.read(inputs.CALENDAR)
    daily = unpivot_daily_sales(matrix)
    rollups = facts.weekly_rollup(daily, calendar), facts.weekly_rollup_first_event(
        daily, calendar
    )
    with use_small_tasks(spark, matrix.count() * len(day_columns(matrix))):
        return materialize(audits.rollup_differences(*rollups))


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    sales_files: str | None = None,
) -> DataFrame:
    """Dry-run the CSV loads and count each input file's lines by validation outcome.

    Accepted lines are those a full load would write. An invalid sales line would fail the load.
    """
    workspace = Workspace(spark, data_dir, warehouse, sales_files)

    def audit_feed(feed: Feed) -> DataFrame:
        validated = judge_reload(workspace, feed)
        if feed.name == SALES.name:
            validated = reject_bad_cells(validated, workspace.delivered_lines(feed))
        return outcome_counts(validated).select(lit(feed.name).alias("feed"), "*")

    return union_all(side_by_side(spark, audit_feed, workspace.delivered_feeds()))
