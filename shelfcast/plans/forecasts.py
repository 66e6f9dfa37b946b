"""Jobs that read series history and generate forecasts from the saved demand model."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import forecasts
from shelfcast.models.forecasts import HORIZON_WEEKS
from shelfcast.models.intervals import (
    COVERAGE,
    error_quantiles,
    with_prediction_interval,
)
from shelfcast.operators.features import latest_history
from shelfcast.operators.splits import time_split
from shelfcast.plans.workspace import ModelWorkspace, Workspace

__all__ = [
    "latest_series_state",
    "series_history",
    "forecast_requests",
    "forecast_all_series",
    "recursive_forecast",
    "backcast_requests",
    "backcast_all_series",
    "payload_scoring",
    "forecast_intervals",
]


def latest_series_state(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest feature row per series, used as input to forecasts and price checks."""
    return Workspace(spark, data_dir, warehouse).latest_state()


def series_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the numbered feature rows for each series with a history request."""
    workspace = Workspace(spark, data_dir, warehouse)
    return workspace.features(workspace.requests("history")).drop("is_latest")


def forecast_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Score each forecast request, flagging requests for unknown series."""
    workspace = Workspace(spark, data_dir, warehouse)
    model = workspace.model()
    requests = workspace.requests("forecast")
    return forecasts.score_forecast_requests(
        model, workspace.latest_state(requests), requests
    )


def forecast_all_series(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict weekly units for each series from its latest feature row."""
    workspace = ModelWorkspace(spark, data_dir, warehouse, ["week_start_date"])
    return forecasts.forecast_latest(workspace.model(), workspace.latest_state())


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast each series ``weeks`` weeks ahead, feeding each prediction into the next step."""
    workspace = ModelWorkspace(spark, data_dir, warehouse)
    history = latest_history(workspace.stored_fact(), workspace.crowded_series())
    return forecasts.recursive_forecast(workspace.model(), history, weeks)


def backcast_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return actual and predicted units for every week of the requested series, for charting."""
    workspace = Workspace(spark, data_dir, warehouse)
    model = workspace.model()
    requests = workspace.requests("history")
    return forecasts.backcast(model, workspace.features(requests))


def backcast_all_series(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write actual and predicted units for all series and weeks, with train/test split labels."""
    report_columns = ["week_start_date", "revenue", "event_name_1", "event_name_2"]
    workspace = ModelWorkspace(spark, data_dir, warehouse, report_columns)
    split_df = time_split(workspace.stored_features())
    return workspace.store(
        "weekly_predictions", forecasts.backcast(workspace.model(), split_df, "split")
    )


def payload_scoring(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict units from the feature values supplied in request payloads."""
    workspace = Workspace(spark, data_dir, warehouse)
    return forecasts.score_payloads(workspace.model(), workspace.requests("score"))


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    coverage: float = COVERAGE
) -> DataFrame:
    """Forecast next week's units per series with prediction intervals, for sizing safety stock."""
    workspace = ModelWorkspace(spark, data_dir, warehouse)
    history = latest_history(workspace.stored_fact(), workspace.crowded_series())
    model = workspace.model()
    quantiles = error_quantiles(
        model, model.unseen_rows(workspace.features()), coverage
    )
    predictions = forecasts.recursive_forecast(model, history, 1).drop(
        "horizon", "lag_1_units"
    )
    return with_prediction_interval(predictions, "predicted_units", quantiles)
