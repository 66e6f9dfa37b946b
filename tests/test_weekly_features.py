"""Tests for weekly features and promotion reports on hand-calculated cases and boundary prices."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import isnull

from shelfcast.operators import promotions
from shelfcast.operators.features import latest_state, weekly_features
from shelfcast.schemas import DEMAND_HISTORY, PRICE_BOUNDS, PRICE_HISTORY, PRICE_SIGNALS
from tests.examples import FACT_SCHEMA, example_fact, make_series_rows
from tests.support import assert_same_rows, make_df, collect_rounded, collect_tuples


@pytest.fixture
def features(spark):
    return weekly_features(example_fact(spark))


def test_demand_history_uses_row_based_windows_and_skips_missing_weeks(features):
    assert collect_rounded(features, "item_id", "row_no", *DEMAND_HISTORY) == [
        ("A", 1, 10, None, None, 10, 0),
        ("A", 2, 12, 10, None, 11, 1),
        ("A", 3, 8, 12, None, 10, 1.632993),
        ("A", 4, 14, 8, 10, 11, 2.236068),
        ("A", 5, 20, 14, 12, 13.5, 4.330127),
        ("B", 1, 0, None, None, 0, 0),
        ("B", 2, 5, 0, None, 2.5, 2.5),
    ]


def test_price_signals_distinguish_missing_baseline_from_missing_price(features):
    assert collect_rounded(
        features, "item_id", "row_no", *PRICE_HISTORY, *PRICE_SIGNALS
    ) == [
        ("A", 1, 3, 3, 0, 0, 0, 0),
        ("A", 2, 3, 3, 0, 0, 0, 0),
        ("A", 3, 3, 3, 0, 0, 0, 0),
        ("A", 4, 3, 3, -0.05, -0.05, 1, 0.05),
        ("A", 5, 2.85, 2.9625, 0.035088, -0.004219, 1, 0.004219),
        ("B", 1, None, None, 0, 0, 0, 0),
        ("B", 2, 2, 2, None, None, 0, 0),
    ]


def test_future_week_affects_only_price_bounds_of_earlier_rows(spark):
    def build_earlier_features(last_units, last_price):
        rows = make_series_rows(
            "A", "S", [1, 2, 3, last_units], ["9.00", "2.00", "2.00", last_price]
        )
        return weekly_features(make_df(spark, FACT_SCHEMA, rows)).filter("row_no < 3")

    baseline_df = build_earlier_features(4, "2.00")
    modified_df = build_earlier_features(400, "1.00")
    assert_same_rows(baseline_df.drop(*PRICE_BOUNDS), modified_df.drop(*PRICE_BOUNDS))
    assert set(collect_rounded(modified_df, *PRICE_BOUNDS)) == {(1, 9)}


def test_constant_price_is_never_flagged_as_promotion(spark):
    prices = [str(Decimal(cents) / 100) for cents in [*range(1, 2001), 999_999_999_999]]
    rows = [
        row
        for price in prices
        for row in make_series_rows(price, "S", [1] * 5, [price] * 5)
    ]
    signals_df = (
        weekly_features(make_df(spark, FACT_SCHEMA, rows))
        .select(PRICE_SIGNALS)
        .distinct()
    )
    assert collect_tuples(signals_df) == [(0, 0, 0, 0)]


def test_promo_pressure_requires_discount_of_at_least_five_percent(spark):
    rows = []
    for cents in [*range(20, 10_000, 20), 999_999_999_980]:
        for store, extra_cents in [("exact", 0), ("short", 1)]:
            prices = [
                str(Decimal(c) / 100)
                for c in [cents] * 3 + [cents * 19 // 20 + extra_cents]
            ]
            rows += make_series_rows(str(cents), store, [1] * 4, prices)
    pressure_df = promotions.promo_pressure(
        weekly_features(make_df(spark, FACT_SCHEMA, rows))
    )
    assert set(collect_tuples(pressure_df, "store_id", "promo_weeks")) == {
        ("exact", 1),
        ("short", 0),
    }


def test_row_after_null_units_is_dropped_and_row_numbers_stay_consecutive(spark):
    rows = make_series_rows("A", "S", [1, None, 3, 4, None, 6], ["1.00"] * 6)
    features_df = weekly_features(make_df(spark, FACT_SCHEMA, rows))
    assert collect_tuples(features_df, "row_no", "units_sold") == [
        (1, None),
        (2, 4),
        (3, None),
    ]
    assert collect_tuples(latest_state(features_df), "lag_1_units") == [(4,)]


def test_top_promo_series_and_pressure_rankings(features):
    assert collect_rounded(promotions.top_promo_series(features)) == [
        (1, "A", "CA_1", 5, 2, 0.010844, 13, 38.29),
        (2, "B", "TX_1", 2, 0, 0, 6, 10),
    ]
    assert collect_rounded(promotions.top_promo_pressure(features)) == [
        (1, "A", "CA_1", 5, 1, -0.010844, 13, 38.29),
        (2, "B", "TX_1", 2, 0, 0, 6, 10),
    ]
    assert collect_tuples(
        promotions.top_promo_series(features, limit=1), "item_id"
    ) == [("A",)]


def test_series_with_null_prices_ranks_after_series_with_price_increase(spark):
    rows = [
        *make_series_rows("A", "S", [1, 1], [None, None]),
        *make_series_rows("B", "S", [1, 1], ["1.00", "2.00"]),
    ]
    features_df = weekly_features(make_df(spark, FACT_SCHEMA, rows))
    ranked_df = promotions.top_promo_pressure(features_df)
    assert collect_tuples(ranked_df, "rank_no", "item_id", "avg_discount_pct") == [
        (1, "B", 1),
        (2, "A", 0),
    ]
    assert (
        promotions.promo_pressure(features_df)
        .filter(isnull("avg_discount_pct"))
        .count()
        == 1
    )
