"""Point lookups for a single series.

Item and store IDs are only used as filter literals, which Spark pushes down to the Parquet scan.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.models import forecasts, scenarios
from shelfcast.operators.features import latest_state
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import PROPOSED_PRICE

__all__ = ["forecast", "backcast", "scenario"]


def forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    item_id: str,
    store_id: str,
) -> DataFrame:
    """Predict weekly units for one series from its latest feature row."""
    workspace = Workspace(spark, data_dir, warehouse)
    model = workspace.model()
    state = latest_state(_read_series_features(workspace, item_id, store_id))
    return forecasts.score_forecast_requests(
        model, state, _build_request(spark, item_id, store_id)
    ).drop("request_id")


def backcast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    item_id: str,
    store_id: str,
) -> DataFrame:
    """Return actual and predicted units for one series in date order."""
    workspace = Workspace(spark, data_dir, warehouse)
    model = workspace.model()
    features = _read_series_features(workspace, item_id, store_id)
    return forecasts.backcast(model, features).orderBy("row_no")


def scenario(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    item_id: str,
    store_id: str,
    new_price: Decimal,
) -> DataFrame:
    """Validate a proposed price for one series and predict its impact."""
    workspace = Workspace(spark, data_dir, warehouse)
    model = workspace.model()
    state = latest_state(_read_series_features(workspace, item_id, store_id))
    price = lit(str(new_price)).try_cast(PROPOSED_PRICE)
    request = _build_request(spark, item_id, store_id).withColumn("new_price", price)
    return scenarios.price_scenarios(model, state, request).drop("request_id")


def _read_series_features(
    workspace: Workspace, item_id: str, store_id: str
) -> DataFrame:
    return workspace.features().filter(
        (col("item_id") == item_id) & (col("store_id") == store_id)
    )


def _build_request(spark: SparkSession, item_id: str, store_id: str) -> DataFrame:
    series_key = {"item_id": lit(item_id), "store_id": lit(store_id)}
    return spark.range(1).toDF("request_id").withColumns(series_key)
