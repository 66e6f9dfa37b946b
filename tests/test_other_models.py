"""Test basket models and weekday clustering for held-out accuracy and on degenerate input."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfcast import schemas
from shelfcast.models import basket_models, clusters
from shelfcast.operators.baskets import build_product_features, user_product_history
from shelfcast.plans import baskets, demand
from shelfcast.schemas import SERIES
from tests.support import (
    assert_same_rows,
    expected_pandas_df,
    make_df,
    run_sql,
    to_pandas,
    collect_tuples,
)

EVAL_SETS = ["prior", "train"]
PROFILE_SCHEMA = "item_id string, store_id string, total_units bigint, " + ", ".join(
    f"{name} double" for name in clusters.SHARE_COLUMNS
)


def test_product_demand_beats_naive_baseline_on_held_out_weeks(spark, data):
    predicted = to_pandas(baskets.product_demand_model(spark, data))
    features = expected_pandas_df(data, "product_features_build").dropna(
        subset="week_id"
    )
    cum_counts = features.week_id.value_counts().sort_index().cumsum()
    held_out = features[
        features.week_id > cum_counts[cum_counts * 5 >= len(features) * 4].index[0]
    ]
    joined = predicted.merge(held_out, on=["week_id", "product_id"])
    assert len(joined) == len(predicted) == len(held_out)
    assert (joined.actual_units == joined.units_sold).all()
    assert (joined.naive_units == joined.lag_1_units).all()
    assert joined.predicted_units.corr(joined.actual_units) > 0
    mae = (
        joined[["predicted_units", "naive_units"]]
        .sub(joined.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_units < mae.naive_units


@pytest.mark.parametrize(("weeks", "held_out"), [(0, 0), (2, 0), (11, 2)])
def test_product_demand_handles_short_and_constant_histories(spark, weeks, held_out):
    rows = [(week, 7, 3) for week in range(weeks)]
    base = make_df(spark, "week_id int, product_id bigint, units_sold bigint", rows)
    predicted = basket_models.forecast_product_demand(
        build_product_features(base)
    ).collect()
    assert [row.predicted_units for row in predicted] == pytest.approx(
        [3] * held_out, abs=0.01
    )


def test_reorder_model_meets_auc_and_calibration_targets_on_held_out_users(spark, data):
    scored = to_pandas(baskets.reorder_model(spark, data))
    orders = run_sql(
        data, "SELECT order_id, user_id FROM basket_orders WHERE eval_set = 'train'"
    )
    candidates = orders.to_pandas().merge(
        expected_pandas_df(data, "user_product_history")
    )
    lines = run_sql(
        data, "SELECT order_id, product_id FROM basket_lines_train"
    ).to_pydict()
    purchased_keys = set(zip(*lines.values()))
    keys = list(zip(scored.order_id, scored.product_id))
    assert sorted(keys) == sorted(zip(candidates.order_id, candidates.product_id))
    assert list(scored.bought) == [int(key in purchased_keys) for key in keys]
    assert (scored.held_out == (scored.user_id % 5 == 0)).all()
    assert scored.probability.between(0, 1).all()
    held_out = scored[scored.held_out]
    n_pos = held_out.bought.sum()
    n_neg = (1 - held_out.bought).sum()
    auc = (
        held_out.probability.rank()[held_out.bought == 1].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.72
    assert held_out.probability.mean() == pytest.approx(
        held_out.bought.mean(), abs=0.03
    )


def small_candidates(spark, users, buys):
    """Build reorder candidates where each user orders products 1 and 2, then those in ``buys``."""
    orders = [
        (10 * user + n, user, split, n)
        for user in users
        for n, split in enumerate(EVAL_SETS, 1)
    ]
    prior_rows = [
        (10 * user + 1, product, product) for user in users for product in (1, 2)
    ]
    next_rows = [(10 * user + 2, product) for user in users for product in buys]
    orders = make_df(spark, schemas.ORDERS, orders)
    history = user_product_history(
        orders, make_df(spark, schemas.ORDER_LINES, prior_rows)
    )
    next_lines = make_df(spark, schemas.ORDER_LINES, next_rows)
    return basket_models.build_reorder_candidates(orders, history, next_lines)


def test_held_out_labels_do_not_leak_into_reorder_model(spark):
    candidates = small_candidates(spark, range(-5, 11), buys=[1, 1])
    flipped_label = when(col("held_out"), 1 - col("bought")).otherwise(col("bought"))
    assert_same_rows(
        *[
            basket_models.predict_reorder_probabilities(df).drop("bought")
            for df in (candidates, candidates.withColumn("bought", flipped_label))
        ]
    )


@pytest.mark.parametrize(
    ("users", "buys"), [([], []), ([5], [1]), ([1, 2], []), ([1], [1, 2])]
)
def test_reorder_model_handles_empty_or_single_class_training_data(spark, users, buys):
    scored = basket_models.predict_reorder_probabilities(
        small_candidates(spark, users, buys)
    ).collect()
    assert len(scored) == 2 * len(users)
    assert all(0 <= row.probability <= 1 for row in scored)


def test_clusters_explain_most_weekday_profile_variance(spark, data):
    assigned = (
        to_pandas(demand.series_clusters(spark, data)).set_index(SERIES).sort_index()
    )
    sql = """SELECT item_id, store_id, dayofweek(date) AS day, units_sold
             FROM daily_units JOIN retail_calendar USING (d) WHERE units_sold > 0"""
    units = (
        run_sql(data, sql)
        .to_pandas()
        .pivot_table("units_sold", SERIES, "day", "sum", 0)
    )
    units = units[units.sum(axis=1) >= 100]
    assert assigned.total_units.to_dict() == units.sum(axis=1).to_dict()
    profiles = units.div(units.sum(axis=1), axis=0)
    centroids = profiles.groupby(assigned.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assigned_distances = distances[np.arange(len(assigned)), assigned.cluster_no]
    np.testing.assert_allclose(assigned.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == assigned.cluster_no).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("series", [0, 1, 3])
def test_identical_profiles_form_one_cluster(spark, series):
    rows = [(f"item {n}", "store", 100, 1.0, *[0.0] * 6) for n in range(series)]
    assigned = clusters.cluster_profiles(make_df(spark, PROFILE_SCHEMA, rows))
    assert collect_tuples(assigned, "cluster_no", "distance") == [(0, 0.0)] * series
