"""Test that query plans stay scalable: pruned scans, minimal shuffles and salted hot keys."""

import io
import re
import shutil
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from shelfcast.operators import baskets, facts, kpis, revenue
from shelfcast.operators.features import latest_state, weekly_features
from shelfcast.operators.sequences import HOT_KEY_ROWS
from shelfcast.plans.catalog import JOBS
from shelfcast.plans.workspace import Workspace
from shelfcast.sources import inputs
from shelfcast.sources.scratch import materialize
from shelfcast.streaming import aggregates
from tests.support import (
    assert_same_rows,
    expected_rows,
    rows_per_task,
    override_settings,
    write_input,
)

# Make Spark plan queries as if the sample tables were very large.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def space(spark, data):
    return Workspace(spark, data)


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def has_skew_join(df):
    df.toArrow()
    return "skew=true" in explain_plan(df)


def with_hot_key(df, num_copies=200_000):
    """Add skew by duplicating one row, spreading the copies across partitions to mimic a scan."""
    duplicates = df.limit(1).selectExpr(
        "*", f"explode(sequence(1, {num_copies})) AS copy"
    )
    return df.unionByName(duplicates.repartition(8, "copy").drop("copy"))


def test_weekly_rollup_uses_hash_aggregate_and_broadcasts_calendar(space):
    plan = explain_plan(
        facts.weekly_rollup(space.read(inputs.DAILY_SALES), space.read(inputs.CALENDAR))
    )
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(item_id") == 1


def test_weekly_totals_prune_unused_event_columns(space):
    assert "event_" not in explain_plan(kpis.weekly_totals(space.fact()), "formatted")


def test_all_feature_windows_share_one_shuffle_and_one_sort(space):
    plan = explain_plan(weekly_features(space.stored_fact()))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        2,
    )


def test_ranking_applies_window_group_limit_before_shuffle(space):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        explain_plan(revenue.top_items_per_store(space.fact())),
    )


@pytest.mark.parametrize(
    "name", ["series_history", "price_guardrails", "repriced_features"]
)
def test_series_filter_is_applied_before_rollup(spark, data, name):
    plan = explain_plan(JOBS[name](spark, data))
    below_rollup = plan[
        plan.index("partial_sum(units_sold") : plan.index("daily_units")
    ]
    assert re.search("BroadcastHashJoin.*LeftSemi", below_rollup)


def test_hierarchy_rollup_does_not_shuffle_exploded_item_rows(spark, odd_data):
    plan = explain_plan(
        revenue.hierarchy_rollup(Workspace(spark, odd_data).stored_fact())
    )
    above_explode = plan[: plan.index("Generate")]
    assert above_explode.count("Exchange") == 1
    assert "hashpartitioning(item_id" not in above_explode


@pytest.mark.parametrize("price", ["2.85", "id / 100"])
def test_salting_splits_hot_price_key_without_extra_shuffles(spark, space, price):
    weekly = space.stored_fact().drop("sell_price", "revenue")
    prices = space.read(inputs.PRICES)
    hot_keys = materialize(weekly.select("store_id", "item_id", "wm_yr_wk").limit(1))
    key = [lit(value) for value in hot_keys.first()]
    hot_rows = spark.range(prices.count() // 2).select(
        *key, expr(price).cast("decimal(12,2)")
    )
    prices = materialize(prices.union(hot_rows))
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, large_input_conf):
        unsalted = facts.join_prices(weekly, prices)
        salted = facts.join_prices(weekly, prices, hot_keys)
        assert (
            max(rows_per_task(salted))
            < unsalted.count() / 6
            < max(rows_per_task(unsalted)) / 2
        )
        assert (
            explain_plan(salted).count("Exchange hash")
            == explain_plan(unsalted).count("Exchange hash")
            == 2
        )
        assert_same_rows(salted, unsalted)


def test_skewed_streaming_order_is_partially_aggregated_before_each_shuffle(
    spark, space
):
    lines = with_hot_key(space.read(inputs.PRIOR_LINES))
    purchases = aggregates.batch_purchases(
        aggregates.lines_with_running_counts(materialize(lines))
    )
    shuffle_inputs = re.findall(r"Exchange.*\n(.*)", explain_plan(purchases))
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)
    assert_same_rows(purchases, baskets.aggregate_purchases(lines))


@pytest.fixture(scope="module")
def crowded_data(odd_data, tmp_path_factory):
    """Copy the edge-case tables and duplicate one price row until its series is a hot key."""
    folder = shutil.copytree(odd_data, tmp_path_factory.mktemp("crowded") / "data")
    price_row = ("S2", "A", 12350, Decimal("2.85"), datetime(2024, 2, 1, tzinfo=UTC))
    write_input(folder, inputs.PRICES_FEED, [price_row] * (2 * HOT_KEY_ROWS))
    return str(folder)


@pytest.mark.parametrize("name", ["signed_discounts", "stream_weekly_fact"])
def test_skewed_series_is_detected_and_no_rows_are_dropped(spark, crowded_data, name):
    assert Workspace(spark, crowded_data).hot_prices is not None
    assert_same_rows(JOBS[name](spark, crowded_data), expected_rows(crowded_data, name))
