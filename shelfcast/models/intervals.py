"""Prediction intervals from the demand model's residuals on holdout weeks.

Uses split conformal prediction per *band*, a bucket of predictions between consecutive powers of
two, so low- and high-volume series are calibrated separately. Residuals are scaled by the square
root of the prediction so that each band's quantiles can be shrunk towards the pooled quantiles.
The more rows a band has, the less shrinkage is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    sqrt,
    when,
)

from shelfcast.models.demand import DemandModel
from shelfcast.operators.sketches import QUANTILE_ACCURACY

COVERAGE = 0.8
# Weight of the pooled quantiles in each band, as an equivalent number of rows.
POOL_WEIGHT = 50

# Lower and upper scaled residual quantiles by band. The None key holds the pooled quantiles.
BandQuantiles = dict[int | None, list[float]]


def error_quantiles(
    model: DemandModel, holdout_df: DataFrame, coverage: float = COVERAGE
) -> BandQuantiles:
    """Compute per-band quantiles bounding the central ``coverage`` of scaled holdout residuals."""
    if not 0 < coverage < 1:
        raise ValueError("The coverage must lie between 0 and 1")
    predicted = col("predicted_units")
    tail_prob = (1 - coverage) / 2
    scaled_residual = (col("units_sold") - predicted) / sqrt(_error_scale(predicted))
    bounds = percentile_approx(
        scaled_residual, [tail_prob, 1 - tail_prob], QUANTILE_ACCURACY
    )
    band_stats = (
        model.predict(holdout_df, "predicted_units")
        .withColumn("band", _prediction_band(predicted))
        .rollup("band")
        .agg(bounds.alias("bounds"), count("*").alias("rows"))
        .collect()
    )
    if not band_stats:
        raise ValueError("Intervals need held-out rows with known units")
    (pooled,) = (row.bounds for row in band_stats if row.band is None)
    return {
        band: [
            (n * a + POOL_WEIGHT * b) / (n + POOL_WEIGHT)
            for a, b in zip(band_bounds, pooled)
        ]
        for band, band_bounds, n in band_stats
    }


def with_prediction_interval(
    df: DataFrame, prediction_col: str, quantiles: BandQuantiles
) -> DataFrame:
    """Add ``lower_units`` and ``upper_units`` around ``prediction_col``, both clipped at 0."""
    predicted = col(prediction_col)
    band_bounds = [
        when(_prediction_band(predicted) == band, lit(bounds))
        for band, bounds in quantiles.items()
        if band is not None
    ]
    errors = coalesce(*band_bounds, lit(quantiles[None]))
    return df.withColumns(
        {
            name: greatest(
                predicted + errors[i] * sqrt(_error_scale(predicted)), lit(0.0)
            )
            for i, name in enumerate(["lower_units", "upper_units"])
        }
    )


def _error_scale(predicted: Column) -> Column:
    return greatest(predicted, lit(1.0))


def _prediction_band(predicted: Column) -> Column:
    return floor(log2(_error_scale(predicted)))
