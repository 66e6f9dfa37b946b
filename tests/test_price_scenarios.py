"""Test price scenarios and forecasts with a linear model, so results can be verified by hand."""

from decimal import Decimal
from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import col

from shelfcast.models import forecasts, scenarios
from shelfcast.operators.features import latest_state, latest_history, weekly_features
from shelfcast.schemas import MODEL_INPUTS, REQUESTS
from tests.examples import FACT_SCHEMA, example_fact, linear_model, make_series_rows
from tests.support import make_df, collect_rounded, collect_tuples

REQUEST_SCHEMA = (
    "request_id bigint, item_id string, store_id string, new_price decimal(14,4)"
)


def make_requests(spark, *proposals):
    rows = [
        (n, item, store, p and Decimal(p))
        for n, (item, store, p) in enumerate(proposals)
    ]
    return make_df(spark, REQUEST_SCHEMA, rows)


@pytest.fixture
def state(spark):
    return latest_state(weekly_features(example_fact(spark)))


def test_returns_status_for_all_requests_and_deltas_for_valid_requests(spark, state):
    requests = make_requests(
        spark,
        *[
            ("A", "CA_1", price)
            for price in ["2.95", "2.90", "3.3925", "3.3926", "2.5074", None]
        ],
        ("B", "TX_1", "2.00"),
        ("C", "CA_1", "1.50"),
        (None, None, "1.50"),
    )
    model = linear_model(30, sell_price=-5, promo_flag=4)
    results = scenarios.price_scenarios(model, state, requests)
    columns = [
        "status",
        "allowed_min_price",
        "outside_history",
        "delta_units",
        "delta_revenue",
    ]
    assert collect_rounded(results, "request_id", *columns) == [
        (0, "ok", 2.5075, False, 0, 0),
        (1, "ok", 2.5075, False, 0.25, -0.2375),
        (2, "ok", 2.5075, True, -6.2125, -12.557781),
        (3, "out_of_range", 2.5075, None, None, None),
        (4, "out_of_range", 2.5075, None, None, None),
        (5, "out_of_range", 2.5075, None, None, None),
        (6, "invalid_price", None, None, None, None),
        (7, "unknown_series", None, None, None, None),
        (8, "unknown_series", None, None, None, None),
    ]


def test_max_price_change_is_configurable(spark, state):
    request = make_requests(spark, ("A", "CA_1", "3.54"))
    results = scenarios.price_scenarios(linear_model(), state, request, max_move=20)
    assert collect_rounded(results, "status", "allowed_max_price") == [("ok", 3.54)]


def test_null_lag_price_is_imputed_for_scenario_but_not_baseline(spark):
    fact = make_df(
        spark, FACT_SCHEMA, make_series_rows("B", "S", [0, 5], [None, "2.00"])
    )
    state = latest_state(weekly_features(fact))
    request = make_requests(spark, ("B", "S", "2.00"))
    results = scenarios.price_scenarios(linear_model(lag_1_price=1), state, request)
    assert collect_tuples(
        results, "baseline_predicted_units", "scenario_predicted_units"
    ) == [(0, 2)]


@pytest.mark.parametrize(
    ("intercept", "slope", "best"), [(0, 0, 0), (10, 0, 15), (28, -5, -5)]
)
def test_optimizer_maximizes_revenue_and_keeps_current_price_on_tie(
    state, intercept, slope, best
):
    candidates = scenarios.optimize_prices(
        linear_model(intercept, sell_price=slope), state
    )
    assert collect_tuples(candidates.filter("is_best"), "item_id", "move_pct") == [
        ("A", best)
    ]
    assert collect_tuples(candidates.filter("NOT outside_history"), "move_pct") == [
        (0,)
    ]


def test_payload_nulls_and_nans_count_as_zero_and_predictions_are_not_clipped(spark):
    payloads = [None, {}, {"lag_1_units": float("nan")}, {"lag_1_units": 9.0}]
    rows = [{"request_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    requests = make_df(spark, REQUESTS, rows)
    assert collect_tuples(
        forecasts.score_payloads(linear_model(1, lag_1_units=-1), requests)
    ) == [
        (0, "no_payload", None),
        (1, "ok", 1),
        (2, "ok", 1),
        (3, "ok", -8),
    ]
    incomplete = requests.withColumn("payload", col("payload").dropFields("snap_flag"))
    with pytest.raises(ValueError, match="snap_flag"):
        forecasts.score_payloads(linear_model(), incomplete)


def reference_forecast(units, prices, weights):
    """Compute a four-week recursive forecast in pure Python, holding the last price constant."""
    units, prices = list(units), [price and float(price) for price in prices]
    price = prices[-1]
    for _ in range(4):
        recent_units = [value for value in units[-4:] if value is not None]
        base_price = mean([value for value in prices[-4:] if value is not None] or [0])
        change = (
            (price - base_price) / base_price if base_price and price is not None else 0
        )
        lags = [units[-lag] if lag <= len(units) else None for lag in (1, 2, 4)]
        features = [
            *lags,
            mean(recent_units),
            pstdev(recent_units),
            price,
            price,
            base_price,
            0,
            change,
        ]
        features += [change < 0, max(-change, 0), 0]
        units.append(
            sum(weight * (value or 0) for weight, value in zip(weights, features))
        )
        prices.append(price)
    return units[-4:]


def test_recursive_forecast_from_latest_state_matches_reference(spark):
    histories = {
        "cut": ([10, 12, 8, 14, 20], ["3.00", "3.10", "3.00", "2.85", "2.50"]),
        "short": ([3, None], ["1.00", None]),
        "gaps": ([5, None, 7, 2], [None, "4.00", None, "5.00"]),
    }
    rows = [
        row
        for item, history in histories.items()
        for row in make_series_rows(item, "S", *history)
    ]
    post_state_rows = make_series_rows("short", "S", [999], ["9.99"], weeks=[5])
    weights = [(i + 1) / 20 for i in range(len(MODEL_INPUTS))]
    model = linear_model(**dict(zip(MODEL_INPUTS, weights)))
    history_df = latest_history(make_df(spark, FACT_SCHEMA, rows + post_state_rows))
    forecast_rows = (
        forecasts.recursive_forecast(model, history_df).orderBy("horizon").collect()
    )
    for item, history in histories.items():
        predicted = [
            row.predicted_units for row in forecast_rows if row.item_id == item
        ]
        assert predicted == pytest.approx(reference_forecast(*history, weights))
    assert forecasts.recursive_forecast(
        model, history_df, horizon=13
    ).count() == 13 * len(histories)
