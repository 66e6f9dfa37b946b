"""Validate proposed prices and recompute a series' model inputs for them.

The demand model was trained only on small price changes, so proposals must stay near the current
price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.functions.numeric import to_feature_value
from shelfcast.functions.prices import adjust_price, price_change_features
from shelfcast.schemas import MODEL_INPUTS, PRICE_BOUNDS, PRICE_HISTORY, SERIES

MAX_PRICE_CHANGE_PERCENT = 15

OK = "ok"
UNKNOWN_SERIES = "unknown_series"
INVALID_PRICE = "invalid_price"
OUT_OF_RANGE = "out_of_range"

VERDICT_COLUMNS = [
    "request_id",
    *SERIES,
    "new_price",
    "status",
    "current_price",
    "allowed_min_price",
    "allowed_max_price",
    *PRICE_BOUNDS,
    "outside_history",
]


def outside_history(price: Column) -> Column:
    """Flag a price outside the series' historical range. This is a warning, not a rejection."""
    return ~price.between(*map(col, PRICE_BOUNDS))


def repriced_inputs(new_price: Column) -> dict[str, Column]:
    """Return the model inputs that change when a state row is repriced to ``new_price``.

    A null or non-positive previous price or base price falls back to the current price.
    """
    price_history = {
        name: when(col(name) > 0, col(name)).otherwise(col("sell_price"))
        for name in PRICE_HISTORY
    }
    return {
        "sell_price": new_price,
        **price_history,
        **price_change_features(new_price, *price_history.values()),
    }


def validate_price_requests(
    requests: DataFrame,
    state: DataFrame,
    max_change_percent: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Return each request with its ``status``, allowed price range and latest series state.

    Every request produces exactly one row. ``requests`` may be a streaming DataFrame.
    """
    new_price = col("new_price")
    current_price = when(col("sell_price") > 0, col("sell_price"))
    min_price = adjust_price(current_price, -max_change_percent)
    max_price = adjust_price(current_price, max_change_percent)
    status = (
        when(isnull("week_start_date"), UNKNOWN_SERIES)
        .when(current_price.isNull(), INVALID_PRICE)
        .when(new_price.between(min_price, max_price), OK)
        .otherwise(OUT_OF_RANGE)
    )
    validation_cols = {
        "status": status,
        "current_price": current_price,
        "allowed_min_price": min_price,
        "allowed_max_price": max_price,
        **{
            name: when(current_price.isNotNull(), coalesce(name, current_price))
            for name in PRICE_BOUNDS
        },
    }
    return (
        requests.select("request_id", *SERIES, "new_price")
        .join(prepare_skew_join_lookup(state), SERIES, "left")
        .withColumns(validation_cols)
        .withColumn(
            "outside_history", when(col("status") == OK, outside_history(new_price))
        )
    )


def price_guardrails(
    requests: DataFrame,
    state: DataFrame,
    max_change_percent: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Return the validation result for each proposed price."""
    return validate_price_requests(requests, state, max_change_percent).select(
        VERDICT_COLUMNS
    )


def repriced_features(
    requests: DataFrame,
    state: DataFrame,
    max_change_percent: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Return the model inputs for each accepted request at its proposed price."""
    overrides = repriced_inputs(col("new_price"))
    inputs = [
        to_feature_value(overrides.get(name, name)).alias(name) for name in MODEL_INPUTS
    ]
    validated = validate_price_requests(requests, state, max_change_percent)
    return validated.filter(col("status") == OK).select("request_id", *inputs)
