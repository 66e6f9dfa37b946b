"""Tests that slicing a skewed key gives the same rows as a single window partition."""

import random

import pytest

from shelfcast.operators import promotions, revenue, sequences
from shelfcast.operators.baskets import build_product_features
from shelfcast.operators.features import latest_history, weekly_features
from shelfcast.operators.sequences import crowded_keys
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES
from tests.examples import FACT_SCHEMA, make_series_rows
from tests.support import (
    assert_same_rows,
    expected_rows,
    make_df,
    rows_per_task,
    override_settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def many_slices(spark, monkeypatch):
    """Force even small test sequences to be split into 16 slices."""
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 1)
    with override_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.mark.parametrize(
    "length", [9, 400], ids=["slices shorter than a frame", "long slices"]
)
def test_sliced_features_match_unsliced(spark, length):
    random_choice = random.Random(length).choice
    rows = []
    for item in ["hot", "also hot", "ordinary"]:
        units = [random_choice([None, 0, 3, 8]) for _ in range(length)]
        prices = [random_choice([None, "1.00", "2.00", "2.00"]) for _ in range(length)]
        rows += make_series_rows(item, "S", units, prices)
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        rows + make_series_rows("hot", "S", [5], ["0.50"], weeks=[length]) * length,
    )
    skewed_keys_df = fact_df.filter("item_id != 'ordinary'").select(SERIES).distinct()
    features_df = weekly_features(fact_df)
    assert_same_rows(weekly_features(fact_df, skewed_keys_df), features_df)
    assert collect_tuples(latest_history(fact_df, skewed_keys_df)) == collect_tuples(
        latest_history(fact_df)
    )
    episodes_df = promotions.promo_episodes(features_df)
    assert_same_rows(
        promotions.promo_episodes(features_df, skewed_keys_df), episodes_df
    )


def test_sliced_product_features_match_unsliced(spark):
    rows = [
        (week, product, (week or 0) % 7)
        for product in (1, 2)
        for week in [*range(60), None]
    ]
    weekly_sales_df = make_df(
        spark, "week_id int, product_id bigint, units_sold bigint", rows
    )
    skewed_keys_df = make_df(spark, "product_id bigint", [(1,)])
    assert_same_rows(
        build_product_features(weekly_sales_df, skewed_keys_df),
        build_product_features(weekly_sales_df),
    )


def test_sliced_ranking_matches_sql(spark, data):
    ranked_df = revenue.item_pareto(Workspace(spark, data).fact())
    assert_same_rows(ranked_df, expected_rows(data, "item_revenue_pareto"))


def test_window_over_identical_rows_is_distributed_across_tasks(spark):
    single_row_df = make_df(
        spark, FACT_SCHEMA, make_series_rows("hot", "S", [1], ["1.00"])
    )
    duplicates_df = single_row_df.selectExpr(
        "*", "explode(sequence(1, 32000)) AS copy"
    ).drop("copy")
    task_row_counts = rows_per_task(
        weekly_features(duplicates_df, crowded=single_row_df.select(SERIES))
    )
    assert sum(task_row_counts) == 31_999 and max(task_row_counts) < 4_000


def test_skew_detection_flags_only_the_hot_key(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key")
    assert collect_tuples(crowded_keys(skewed_df, ["key"])) == [(-1,)]
    assert crowded_keys(skewed_df.filter("key != -1"), ["key"]) is None
