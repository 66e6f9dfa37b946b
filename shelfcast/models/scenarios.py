"""What-if price analysis: predict the effect of a price change on units and revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, when

from shelfcast.functions.prices import adjust_price
from shelfcast.models.demand import DemandModel
from shelfcast.operators.guardrails import (
    MAX_PRICE_CHANGE_PERCENT,
    OK,
    VERDICT_COLUMNS,
    validate_price_requests,
    outside_history,
    repriced_inputs,
)
from shelfcast.schemas import SERIES

PRICE_CHANGE_GRID = tuple(
    range(-MAX_PRICE_CHANGE_PERCENT, MAX_PRICE_CHANGE_PERCENT + 1, 5)
)


def price_scenarios(
    model: DemandModel,
    state: DataFrame,
    requests: DataFrame,
    max_move: int = MAX_PRICE_CHANGE_PERCENT,
) -> DataFrame:
    """Validate each request and, if accepted, predict its effect relative to the current price.

    The baseline scores the state as is, while the scenario imputes a missing previous or base
    price. Only then can an unchanged price give a nonzero delta. ``requests`` may be a stream.
    """
    scored = model.predict(
        validate_price_requests(requests, state, max_move), "baseline"
    )
    scored = model.predict(scored, "scenario", repriced_inputs(col("new_price")))
    baseline = col("baseline")
    scenario = col("scenario")
    baseline_revenue = baseline * col("current_price")
    scenario_revenue = scenario * col("new_price")
    metrics = {
        "baseline_predicted_units": baseline,
        "scenario_predicted_units": scenario,
        "delta_units": scenario - baseline,
        "baseline_predicted_revenue": baseline_revenue,
        "scenario_predicted_revenue": scenario_revenue,
        "delta_revenue": scenario_revenue - baseline_revenue,
    }
    is_valid = col("status") == OK
    return scored.select(
        *VERDICT_COLUMNS,
        *[when(is_valid, value).alias(name) for name, value in metrics.items()],
    )


def optimize_prices(
    model: DemandModel, state: DataFrame, pct_changes: Sequence[int] = PRICE_CHANGE_GRID
) -> DataFrame:
    """Score each priced series at every price change and flag the highest predicted revenue.

    Ties are broken by the smallest absolute change, then the lower price.
    """
    new_price = col("new_price")
    candidates = (
        state.filter(col("sell_price") > 0)
        .withColumn("move_pct", explode(lit(list(pct_changes))))
        .withColumn("new_price", adjust_price(col("sell_price"), col("move_pct")))
    )
    rank_window = Window.partitionBy(SERIES).orderBy(
        desc("predicted_revenue"), F.abs("move_pct"), "new_price"
    )
    return (
        model.predict(candidates, "predicted_units", repriced_inputs(new_price))
        .select(
            *SERIES,
            "move_pct",
            col("sell_price").alias("current_price"),
            new_price,
            outside_history(new_price).alias("outside_history"),
            "predicted_units",
            (col("predicted_units") * new_price).alias("predicted_revenue"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
