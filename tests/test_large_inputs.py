"""Test that large tables are never broadcast and partition sizes stay bounded as inputs grow."""

import re

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrameWriter

from shelfcast import session
from shelfcast.functions.joins import MAX_BROADCAST_ROWS
from shelfcast.models import demand
from shelfcast.plans.catalog import JOBS, has_sql
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import MODEL_INPUTS, SERIES
from shelfcast.sources import shards
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import Table
from shelfcast.streaming import tables as live_tables
from tests.support import assert_same_rows, expected_rows, rows_per_task, collect_tuples
from tests.test_query_plans import explain_plan

SERIES_WEEK_JOIN_PATTERN = r"Join \[item_id#\d+, store_id#\d+, wm_yr_wk#"


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(self, *args, **options):
        plans.append(explain_plan(self._df))
        original_parquet(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("count", [3, MAX_BROADCAST_ROWS + 1])
def test_upsert_broadcasts_keys_only_within_row_limit(
    spark, tmp_path, written_plans, count
):
    def make_range_df(start, size, value):
        return spark.range(start, start + size).selectExpr("id", f"{value} AS value")

    table = Table(Folder(spark, tmp_path))
    table.replace(make_range_df(0, 4, 0))
    table.upsert(make_range_df(2, count, 1), ["id"])
    assert ("Broadcast" in written_plans[-1]) == (count == 3)
    assert collect_tuples(table.read().groupBy("value").count()) == [(0, 2), (1, count)]


def test_new_listings_broadcast_neither_weekly_sales_nor_prices(
    spark, odd_data, written_plans
):
    JOBS["new_listing_forecast"](spark, odd_data)
    assert set(
        re.findall(rf"(\w+){SERIES_WEEK_JOIN_PATTERN}", "".join(written_plans))
    ) == {"SortMerge"}


def test_gbt_trains_on_all_rows_with_expected_partition_count(spark, monkeypatch):
    columns = [*SERIES, "row_no", "units_sold", *MODEL_INPUTS]
    df = spark.range(1_200_000).selectExpr(
        "1 AS wm_yr_wk", *[f"id AS {c}" for c in columns]
    )
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda _, train_df: rows_per_task(train_df)
    )
    sizes = demand.fit_demand_model(df, 1, demand.TreeSettings()).regressor
    assert (len(sizes), sum(sizes)) == (24, 1_200_000)


@pytest.mark.parametrize(
    "name",
    [
        "basket_integrity_audit",
        "stockout_lost_sales",
        "zero_sales_runs",
        "revenue_hierarchy_rollup",
        "intermittent_demand_forecast",
        "fact_builder_differences",
    ],
)
def test_shuffle_partitions_scale_with_input(
    spark, odd_data, written_plans, monkeypatch, name
):
    expected = (
        expected_rows(odd_data, name) if has_sql(name) else JOBS[name](spark, odd_data)
    )
    monkeypatch.setattr(session, "INPUT_ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(session, "MAX_SHUFFLE_PARTITIONS", 11)
    original_conf = spark.conf.getAll
    assert_same_rows(JOBS[name](spark, odd_data), expected)
    assert re.search(r"Exchange hashpartitioning\(.*, 11\)", "".join(written_plans))
    assert spark.conf.getAll == original_conf


def test_shard_size_is_bounded_for_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 500)
    df = spark.range(20_000).selectExpr("id", "IF(id < 100, -1, 7) AS part")
    sizes = rows_per_task(shards.Shards("part", ["id"], {-1: 100, 7: 19_900}).deal(df))
    assert sum(sizes) == 20_000 and max(sizes) < 600


def test_latest_daily_sales_use_one_shuffle_per_batch_and_no_state_store(
    spark, odd_data, tmp_path, written_plans
):
    latest = JOBS["stream_daily_latest"](spark, odd_data, str(tmp_path))
    assert_same_rows(latest, expected_rows(odd_data, "stream_daily_latest"))
    assert not (tmp_path / "live_daily_sales/checkpoint/state").exists()
    assert [plan.count("Exchange") for plan in written_plans] == [1, 1, 1]


def test_skewed_series_is_partially_aggregated_before_shuffle(
    spark, odd_data, written_plans, monkeypatch
):
    monkeypatch.setattr(live_tables, "crowded_keys", lambda df, keys: df.select(keys))
    latest = JOBS["stream_daily_latest"](spark, odd_data)
    assert_same_rows(latest, expected_rows(odd_data, "stream_daily_latest"))
    assert all(
        "partial_max" in plan.rpartition("Exchange")[2] for plan in written_plans
    )


def test_streaming_fact_shuffles_weekly_sales_and_prices_once_per_batch(
    spark, odd_data, written_plans
):
    fact = JOBS["stream_weekly_fact"](spark, odd_data)
    assert_same_rows(fact, expected_rows(odd_data, "stream_weekly_fact"))
    assert [
        plan.count("Exchange") for plan in written_plans if "sell_price" in plan
    ] == [2, 2, 2]


def test_stored_features_reuse_scaled_partitioning_from_price_join(
    spark, odd_data, written_plans, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(session, "MAX_SHUFFLE_PARTITIONS", 11)
    workspace = Workspace(spark, odd_data)
    assert_same_rows(workspace.stored_features(), workspace.derive_features())
    window_plan, _, join_plan = written_plans[-1].partition("SortMergeJoin")
    assert "Exchange" not in window_plan
    assert len(re.findall(r"Exchange .*, 11\)", join_plan)) == 2


def ten_weeks_of_features(spark):
    columns = [*SERIES, "row_no", "units_sold", *MODEL_INPUTS]
    return spark.range(1000).selectExpr(
        "int(id % 10) AS wm_yr_wk", *[f"id {c}" for c in columns]
    )
