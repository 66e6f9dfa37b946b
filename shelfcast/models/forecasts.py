"""Batch scoring of series and requests with the demand model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.functions.calendar import DAYS_PER_WEEK, is_event_week
from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.functions.numeric import zero_if_null
from shelfcast.models.demand import DemandModel
from shelfcast.operators.features import advance_history, with_next_week_inputs
from shelfcast.operators.guardrails import OK, UNKNOWN_SERIES
from shelfcast.schemas import SERIES

FORECAST_COLUMN = "predicted_units_next_week_like_state"
HORIZON_WEEKS = 4


def forecast_latest(model: DemandModel, state: DataFrame) -> DataFrame:
    """Score each series' latest state as is, without advancing the week or the lag features."""
    return model.predict(state, FORECAST_COLUMN).select(
        *SERIES,
        "week_start_date",
        col("sell_price").alias("current_price"),
        FORECAST_COLUMN,
    )


def score_forecast_requests(
    model: DemandModel, state: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one result per request, scoring each series only once."""
    status = when(isnull(FORECAST_COLUMN), UNKNOWN_SERIES).otherwise(OK).alias("status")
    return (
        requests.select("request_id", *SERIES)
        .join(prepare_skew_join_lookup(forecast_latest(model, state)), SERIES, "left")
        .select(
            "request_id",
            *SERIES,
            status,
            "week_start_date",
            "current_price",
            FORECAST_COLUMN,
        )
    )


def backcast(model: DemandModel, features: DataFrame, *extra_cols: str) -> DataFrame:
    """Return actual and predicted units for every feature row, passing through ``extra_cols``."""
    return model.predict(features, "predicted_units").select(
        *SERIES,
        "row_no",
        "week_start_date",
        "wm_yr_wk",
        col("units_sold").alias("actual_units"),
        "predicted_units",
        "sell_price",
        "revenue",
        is_event_week().alias("is_event_week"),
        zero_if_null("snap_flag").alias("snap_flag"),
        *extra_cols,
    )


def score_payloads(model: DemandModel, requests: DataFrame) -> DataFrame:
    """Score each request using the features in its ``payload`` struct, matched by name."""
    payload = col("payload")
    overrides = {
        name: payload[name] for name in requests.schema["payload"].dataType.names
    }
    scored = model.predict(
        requests.select("request_id", payload), "predicted_units", overrides
    )
    return scored.select(
        "request_id",
        when(payload.isNull(), "no_payload").otherwise(OK).alias("status"),
        when(payload.isNotNull(), col("predicted_units")).alias("predicted_units"),
    )


def recursive_forecast(
    model: DemandModel, history: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast several weeks from ``features.latest_history``, feeding predictions into the lags.

    The last price and SNAP flag are carried forward. Every step is a projection over one row per
    series, so a longer horizon adds no shuffle.
    """
    df = history
    for step in range(1, horizon + 1):
        df = model.predict(with_next_week_inputs(df), "predicted_units")
        forecast = struct(
            lit(step).alias("horizon"),
            date_add("week_start_date", DAYS_PER_WEEK * step).alias("forecast_date"),
            "sell_price",
            zero_if_null("lag_1_units").alias("lag_1_units"),
            "predicted_units",
        )
        df = advance_history(
            df.withColumn(f"week_{step}", forecast), col("predicted_units")
        )
    forecasts = array(*[f"week_{step}" for step in range(1, horizon + 1)])
    return df.select(*SERIES, inline(forecasts))
