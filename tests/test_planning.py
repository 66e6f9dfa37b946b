"""Test forecast reconciliation and new listing forecasts against reference calculations."""

import random
import shutil
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators import reconciliation
from shelfcast.plans import demand
from shelfcast.plans.catalog import equivalent_sql
from shelfcast.plans.workspace import Workspace
from shelfcast.sources import inputs
from tests.support import (
    assert_same_rows,
    expected_pandas_df,
    rank_correlation,
    run_sql,
    sample_data,
    to_pandas,
    write_input,
)


@pytest.fixture(params=["odd_data", "disorderly_data", None])
def small_data(request):
    return (
        request.getfixturevalue(request.param)
        if request.param
        else sample_data("sf0.001")
    )


@pytest.fixture
def disorderly_data(tmp_path):
    """Generate out-of-order synthetic data with multiple prices per week and many null units."""
    rng = random.Random(0)
    start = datetime(2024, 1, 6, tzinfo=UTC)
    days = [n for n in range(84) if n != 15]
    calendar = [
        {"d": f"d_{n}", "date": start + timedelta(n), "wm_yr_wk": n // 7} for n in days
    ]
    sales, prices = [], []
    for item in map(str, range(40)):
        for day in rng.sample(days, 25):
            arrival_time = start + timedelta(day + rng.choice([0, 1, 1, 9, 40]))
            dept = rng.choice("AAB")
            units = rng.choice([None, None, 1, 2, 30])
            sales.append(
                ("id", item, dept, "C", "S", "CA", f"d_{day}", units, arrival_time)
            )
        for week in range(12):
            for _ in range(rng.choice([0, 1, 1, 20])):
                arrival_time = start + timedelta(weeks=week + rng.choice([-1, -1, 2]))
                price = rng.choice([None, *map(Decimal, range(9))])
                prices.append(("S", item, week, price, arrival_time))
    tables = {
        inputs.CALENDAR: calendar,
        inputs.DAILY_SALES_FEED: sales,
        inputs.PRICES_FEED: prices,
    }
    for source, rows in tables.items():
        write_input(tmp_path, source, rows)
    return str(tmp_path)


def test_reconciled_forecast_matches_weighted_least_squares(spark, small_data):
    nodes = to_pandas(demand.forecast_reconciliation(spark, small_data))
    series = nodes[nodes.node_level == "series"]
    smoothed = series.merge(expected_pandas_df(small_data, "smoothed_demand_forecast"))
    assert list(smoothed.forecast_units) == pytest.approx(list(series.base_units))
    item_mask, store_mask = (
        nodes[[key]].isna().to_numpy()
        | (nodes[[key]].to_numpy() == series[key].to_numpy())
        for key in ["item_id", "store_id"]
    )
    summing_matrix = (item_mask & store_mask).astype(float)
    assert list(nodes.series_count) == list(summing_matrix.sum(axis=1))
    scale = nodes.series_count.to_numpy() ** -0.5
    solution, *_ = np.linalg.lstsq(
        summing_matrix * scale[:, None], nodes.base_units * scale
    )
    np.testing.assert_allclose(
        nodes.reconciled_units, summing_matrix @ solution, rtol=0, atol=1e-7
    )


def test_reconciled_forecast_is_empty_without_sales(spark, odd_data):
    workspace = Workspace(spark, odd_data)
    empty_df = workspace.read(inputs.DAILY_SALES).limit(0)
    assert reconciliation.reconciled_forecast(
        empty_df, workspace.read(inputs.CALENDAR)
    ).isEmpty()


def test_new_listing_forecast_beats_mean_baseline(spark, data):
    listings = to_pandas(demand.new_listing_forecast(spark, data))
    sql = f"""
        SELECT item_id, store_id,
            (SELECT count(DISTINCT store_id) FROM daily_units WHERE item_id = new.item_id)
                AS peer_stores,
            avg(units_sold) FILTER (sell_price > 0) AS actual_units
        FROM (SELECT item_id, store_id FROM shelf_prices WHERE sell_price > 0
              EXCEPT SELECT item_id, store_id FROM daily_units) AS new
        LEFT JOIN ({equivalent_sql("weekly_fact_from_wide")}) USING (item_id, store_id)
        GROUP BY item_id, store_id
    """
    assert_same_rows(
        pa.table(listings.drop(columns="predicted_units")), run_sql(data, sql)
    )
    assert listings.predicted_units.between(0, 1e6).all()
    eval_df = listings.dropna()
    mean = expected_pandas_df(data, "weekly_fact_build").units_sold.mean()
    assert rank_correlation(eval_df.predicted_units, eval_df.actual_units) >= 0.25
    error = eval_df.predicted_units - eval_df.actual_units
    baseline_error = mean - eval_df.actual_units
    assert (error**2).mean() < (baseline_error**2).mean()
