"""Exponential smoothing forecasts, fitted to every series in parallel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    datediff,
    desc,
    isnull,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from shelfcast.functions.numeric import safe_divide
from shelfcast.operators.daily_demand import dated_sales, positive_daily_totals
from shelfcast.schemas import SERIES, SERIES_WEEK

ALPHAS = [tenths / 10 for tenths in range(1, 10)]
TIE_TOLERANCE = 1e-9
INTERMITTENT_ALPHA = 0.1


def weekly_units(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate daily sales to ``units`` per series and week, omitting weeks with only nulls."""
    return (
        dated_sales(daily, calendar)
        .groupBy(SERIES_WEEK)
        .agg(F.sum("units_sold").alias("units"))
    )


def smoothed_forecast(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forecast next week's units for each series using ``smooth``."""
    return smooth(weekly_units(daily, calendar), SERIES)


def smooth(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast next week's units with simple exponential smoothing, tuning alpha per key.

    Selects the alpha that minimizes the sum of squared one-step errors, breaking ties by smallest
    alpha. Each key has one ``units`` row per week, so the calendar bounds the collected array size.
    """
    history = col("history")
    week_count = col("week_count")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, units: Column) -> Column:
            error = units - state["level"]
            return _smoothing_state(
                alpha, state["level"] + alpha * error, state["loss"] + error * error
            )

        initial_state = _smoothing_state(alpha, history[0], lit(0.0))
        return aggregate(
            F.slice(history, 2, size(history)), initial_state, update_state
        )

    ordered_units = sort_array(collect_list(struct("wm_yr_wk", "units")))["units"]
    loss_threshold = array_min("fits.loss") * (1 + TIE_TOLERANCE)
    return (
        weekly.groupBy(keys)
        .agg(
            count("*").alias("week_count"),
            ordered_units.cast("array<double>").alias("history"),
        )
        .withColumn("fits", transform(lit(ALPHAS), fit))
        .withColumn(
            "best", F.filter("fits", lambda state: state["loss"] <= loss_threshold)[0]
        )
        .select(
            *keys,
            week_count,
            "best.alpha",
            col("best.level").alias("forecast_units"),
            sqrt(safe_divide("best.loss", week_count - 1)).alias("rmse"),
        )
    )


def intermittent_forecast(
    daily: DataFrame, calendar: DataFrame, alpha: float = INTERMITTENT_ALPHA
) -> DataFrame:
    """Forecast daily demand with Croston's method: smoothed demand size / smoothed interval.

    The recursion is unrolled into a weighted sum. An observation followed by ``k`` others has
    weight ``alpha * (1 - alpha) ** k``, except the initial one, which has ``(1 - alpha) ** k``.
    """
    date_desc_window = Window.partitionBy(SERIES).orderBy(desc("date"))

    def compute_ewma(value: Column, prev_date_col: str) -> Column:
        weight = when(isnull(prev_date_col), 1.0).otherwise(alpha)
        return F.sum(value * weight * col("decay"))

    return (
        positive_daily_totals(daily, calendar)
        .withColumns(
            {
                "decay": F.pow(1 - alpha, row_number().over(date_desc_window) - 1),
                "sale_before": lead("date").over(date_desc_window),
                "sale_before_that": lead("date", 2).over(date_desc_window),
            }
        )
        .groupBy(SERIES)
        .agg(
            count("*").alias("sale_days"),
            F.max("date").alias("last_sale_date"),
            compute_ewma(col("units"), "sale_before").alias("smoothed_size"),
            compute_ewma(datediff("date", "sale_before"), "sale_before_that").alias(
                "smoothed_gap"
            ),
        )
        .withColumn("daily_forecast", safe_divide("smoothed_size", "smoothed_gap"))
    )


def _smoothing_state(alpha: Column, level: Column, loss: Column) -> Column:
    return struct(alpha.alias("alpha"), level.alias("level"), loss.alias("loss"))
