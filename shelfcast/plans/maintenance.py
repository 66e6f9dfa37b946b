"""Tools for querying and maintaining warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.workspace import Workspace

__all__ = ["read_table", "query", "compact_table"]


def read_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, table: str
) -> DataFrame:
    """Read the current version of a table, such as ``weekly_fact`` or ``orders_quarantine``."""
    return Workspace(spark, data_dir, warehouse).table(table).read()


def query(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, sql: str
) -> DataFrame:
    """Register each warehouse table as a temporary view of the same name and run Spark SQL."""
    workspace = Workspace(spark, data_dir, warehouse)
    for name in workspace.table_names():
        workspace.table(name).read().createOrReplaceTempView(name)
    return spark.sql(sql)


def compact_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, *, table: str
) -> DataFrame:
    """Compact a table in a single rewrite and list the directories it no longer references."""
    target_table = Workspace(spark, data_dir, warehouse).table(table)
    target_table.compact()
    return spark.createDataFrame(
        zip(target_table.unused_folders()), "unused_folder string"
    )
