"""A small weekly fact table and a stub model whose results can be verified by hand."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.models.demand import DemandModel
from shelfcast.schemas import MODEL_INPUTS
from tests.support import make_df

FIRST_WEEK = 11101
FIRST_DAY = date(2011, 1, 29)
FACT_SCHEMA = (
    "item_id string, dept_id string, cat_id string, store_id string, state_id string, "
    "wm_yr_wk int, week_start_date date, units_sold bigint, sell_price decimal(12,2), "
    "revenue decimal(24,2), event_name_1 string, event_type_1 string, event_name_2 string, "
    "event_type_2 string, snap_flag int"
)


def make_series_rows(
    item_id: str, store_id: str, units: list, prices: list, weeks: list | None = None
) -> list:
    """Build fact rows for a series. ``weeks`` holds zero-based offsets, consecutive by default."""
    rows = []
    for week, units_sold, price_str in zip(weeks or range(len(units)), units, prices):
        price = None if price_str is None else Decimal(price_str)
        revenue = None if None in (units_sold, price) else units_sold * price
        week_id = FIRST_WEEK + week
        week_start = FIRST_DAY + timedelta(weeks=week)
        rows.append(
            (
                item_id,
                "dept",
                "cat",
                store_id,
                "CA",
                week_id,
                week_start,
                units_sold,
                price,
                revenue,
            )
        )
    return rows


def example_fact(spark: SparkSession) -> DataFrame:
    """Build three series: A has one exact 5% price cut, B a gap and null prices, C one week."""
    rows = [
        *make_series_rows(
            "A", "CA_1", [10, 12, 8, 14, 20, 11], ["3.00"] * 4 + ["2.85", "2.95"]
        ),
        *make_series_rows(
            "B", "TX_1", [0, 5, 7], [None, "2.00", None], weeks=[0, 1, 3]
        ),
        *make_series_rows("C", "CA_1", [4], ["1.50"]),
    ]
    return make_df(spark, FACT_SCHEMA, rows)


class _LinearTransformer(Transformer):
    def __init__(self, intercept: float, weights: dict[str, float]) -> None:
        super().__init__()
        self.intercept, self.weights = intercept, weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array("features")
        terms = [
            features[MODEL_INPUTS.index(name)] * w for name, w in self.weights.items()
        ]
        return dataset.withColumn("prediction", sum(terms, lit(float(self.intercept))))


def linear_model(intercept: float = 0, **weights: float) -> DemandModel:
    """Build a linear demand model with fixed coefficients."""
    return DemandModel(_LinearTransformer(intercept, weights))
