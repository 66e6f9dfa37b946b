"""Tests for the price, promotion and demand reports against hand-calculated results."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from shelfcast import schemas
from shelfcast.operators import (
    daily_demand,
    price_indices,
    prices,
    promotions,
    revenue,
    smoothing,
)
from shelfcast.operators.features import weekly_features
from tests.examples import FACT_SCHEMA, FIRST_DAY, FIRST_WEEK, make_series_rows
from tests.support import make_df, collect_rounded, collect_tuples


@pytest.fixture
def sales(spark):
    """Return a factory that builds sales and calendar DataFrames from each item's daily units."""

    def make_sales_inputs(**units_by_item):
        sales_rows = [
            {
                "item_id": item,
                "store_id": "S",
                "d": f"d_{day}",
                "units_sold": units_sold,
            }
            for item, daily_units in units_by_item.items()
            for day, units_sold in enumerate(daily_units)
        ]
        calendar_rows = [
            {
                "d": f"d_{day}",
                "date": FIRST_DAY + timedelta(day),
                "wm_yr_wk": FIRST_WEEK + day // 7,
            }
            for day in range(70)
        ]
        return make_df(spark, schemas.DAILY_SALES, sales_rows), make_df(
            spark, schemas.CALENDAR, calendar_rows
        )

    return make_sales_inputs


def test_promo_payback_is_incremental_revenue_minus_discount_cost(spark):
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        make_series_rows("A", "S", [10, 10, 16], ["2.00", "2.00", "1.50"]),
    )
    payback_df = promotions.promo_payback(weekly_features(fact_df))
    assert collect_rounded(payback_df) == [("dept", 25, 1, 6, 9, 5, 4)]


def test_cannibalization_exposure_is_limited_to_same_store_and_week(spark):
    rows = [
        *make_series_rows("cut", "S", [10, 30], ["2.00", "1.00"]),
        *make_series_rows("neighbour", "S", [10, 5], ["1.00", "1.00"]),
        *make_series_rows("neighbour", "elsewhere", [10, 20], ["1.00", "1.00"]),
    ]
    report_df = promotions.promo_cannibalization(
        weekly_features(make_df(spark, FACT_SCHEMA, rows))
    )
    assert collect_rounded(report_df) == [("dept", 2, 2, 0.25, 2, -3)]


def test_cannibalization_recovers_known_slope_when_every_store_has_promotions(spark):
    rows = []
    for store, promo_count in enumerate([20, 50, 100, 200]):
        rows += make_series_rows("free", f"S{store}", [1000, 9000], ["2.00", "0.00"])
        for item in range(500):
            units, price = (
                (2000, "1.50") if item < promo_count else (1000 - promo_count, "2.00")
            )
            rows += make_series_rows(
                f"I{item}", f"S{store}", [1000, units], ["2.00", price]
            )
    report_df = promotions.promo_cannibalization(
        weekly_features(make_df(spark, FACT_SCHEMA, rows))
    )
    assert collect_rounded(report_df, "quiet_index", "slope") == [(1, -0.5)]


def test_store_price_index_is_relative_to_chain_price_of_items_sold(spark):
    rows = [
        *make_series_rows("A", "cheap", [3], ["1.00"]),
        *make_series_rows("A", "dear", [1], ["5.00"]),
    ]
    index_df = price_indices.store_price_index(make_df(spark, FACT_SCHEMA, rows))
    assert collect_rounded(index_df, "store_id", "price_index") == [
        ("cheap", 0.5),
        ("dear", 2.5),
    ]


def test_new_item_does_not_change_shelf_price_index(spark):
    price_records = [
        ("A", 0, "1"),
        ("B", 0, "2"),
        ("A", 1, "4"),
        ("B", 1, "2"),
        ("new", 2, "99"),
    ]
    arrival_time = datetime(2011, 1, 1, tzinfo=UTC)
    rows = [
        ("S", item, FIRST_WEEK + week, Decimal(price), arrival_time)
        for item, week, price in price_records
    ]
    index_df = price_indices.shelf_price_inflation(
        make_df(spark, schemas.PRICES_FEED, rows)
    )
    assert collect_rounded(index_df, "wm_yr_wk", "price_index") == [
        (11101, 1),
        (11102, 2),
        (11103, 2),
    ]


def test_shelf_price_index_returns_to_one_when_prices_revert_after_gap(spark):
    price_records = [
        *(("A", week, price) for week, price in enumerate("4144")),
        ("B", 2, None),
    ]
    price_records += [("B", week, "2") for week in (0, 1, 3)]
    arrival_time = datetime(2011, 1, 1, tzinfo=UTC)
    rows = [
        ("S", item, week, price and Decimal(price), arrival_time)
        for item, week, price in price_records
    ]
    index_df = price_indices.shelf_price_inflation(
        make_df(spark, schemas.PRICES_FEED, rows)
    )
    assert collect_rounded(index_df, "wm_yr_wk", "price_index") == [
        (0, 1),
        (1, 0.5),
        (2, 1),
        (3, 1),
    ]


def test_elasticity_ignores_differences_between_stores(spark):
    rows = [
        *make_series_rows("A", "small", [16, 4, 1], ["1.00", "2.00", "4.00"]),
        *make_series_rows("A", "large and dear", [900, 100], ["3.00", "9.00"]),
        *make_series_rows("flat", "one", [5, 6], ["1.00", "1.00"]),
        *make_series_rows("flat", "other", [1], ["2.00"]),
    ]
    elasticity_df = prices.price_elasticity(make_df(spark, FACT_SCHEMA, rows))
    assert collect_rounded(elasticity_df) == [("A", 5, 2, -2), ("flat", 3, 2, None)]


def test_bridge_decomposes_revenue_change_into_volume_price_and_assortment(spark):
    next_year_offset = 100
    rows = [
        *make_series_rows(
            "kept", "S", [10, 12], ["2.00", "2.50"], weeks=[0, next_year_offset]
        ),
        *make_series_rows("delisted", "S", [3], ["1.00"]),
    ]
    bridge_df = revenue.price_volume_bridge(make_df(spark, FACT_SCHEMA, rows))
    assert collect_rounded(bridge_df) == [("S", 112, 30, 23, 4, 6, -3)]


def test_stockout_losses_include_short_fast_mover_gap_but_not_long_slow_mover_gap(
    sales,
):
    inputs = sales(
        fast=[5, 3, 0, 0, 4], slow=[0] * 20 + [1] + [0] * 8, gappy=[9, 0, None, 0] * 4
    )
    assert collect_tuples(
        daily_demand.zero_sales_runs(*inputs), "item_id", "run_days"
    ) == [("slow", 8)]
    losses_df = daily_demand.estimate_stockout_losses(*inputs).filter(
        "item_id != 'gappy'"
    )
    assert collect_rounded(losses_df, "item_id", "run_days", "lost_units") == [
        ("fast", 2, 8)
    ]


def test_each_series_is_classified_by_demand_pattern(sales):
    units_by_class = {
        "smooth": [3, 4, 3],
        "erratic": [1, 20, 1],
        "intermittent": [2, 0, 2],
    }
    units_by_class |= {
        "lumpy": [1, 0, 20],
        "single_sale": [5],
        "no_sales": [0, None, -1],
    }
    classes_df = daily_demand.demand_classes(*sales(**units_by_class))
    assert collect_tuples(classes_df, "item_id", "demand_class") == sorted(
        zip(units_by_class, units_by_class)
    )


def test_intermittent_forecast_divides_smoothed_size_by_smoothed_gap(sales):
    forecast_df = smoothing.intermittent_forecast(
        *sales(A=[10, 0, 20, -1, None, 0, 1], once=[0, 4])
    )
    columns = ["item_id", "smoothed_size", "smoothed_gap", "daily_forecast"]
    assert collect_rounded(forecast_df, *columns) == [
        ("A", 10, 2.2, 4.545455),
        ("once", 4, None, None),
    ]


def test_smoothing_tracks_step_change_and_breaks_ties_with_smallest_alpha(sales):
    forecast_df = smoothing.smoothed_forecast(
        *sales(flat=[1] * 21, step=[0] * 7 + [10] * 14, new=[3])
    )
    assert collect_rounded(
        forecast_df, "item_id", "alpha", "forecast_units", "rmse"
    ) == [
        ("flat", 0.1, 7, 0),
        ("new", 0.1, 3, None),
        ("step", 0.9, 69.3, 49.744346),
    ]
