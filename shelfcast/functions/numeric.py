"""Null-aware arithmetic and common aggregates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    lit,
    nanvl,
    sqrt,
    struct,
    try_divide,
)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def row_mean(values: list[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    return safe_divide(
        sum(map(zero_if_null, values)),
        sum(value.isNotNull().cast("int") for value in values),
    )


def any_null(columns: list[str]) -> Column:
    """Return true for rows where any of the given columns is null."""
    return reduce(or_, map(isnull, columns))


def to_feature_value(value: Column | str) -> Column:
    """Cast a model feature to double, replacing null and NaN with 0."""
    return nanvl(coalesce(_to_double(value), lit(0.0)), lit(0.0))


def mean_absolute_error(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return avg(F.abs(_to_double(error)))


def root_mean_squared_error(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(_to_double(error) * _to_double(error)))


def latest_loaded_value(value: str) -> Column:
    """Return an aggregate expression for the value with the latest ``loaded_at``.

    Ties resolve to the largest value, with null ordered lowest.
    """
    return F.max(struct("loaded_at", value))[value]


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
