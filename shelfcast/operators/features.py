"""Weekly demand and price features derived from each series' recent history.

Lags and rolling frames count rows, not calendar weeks, so missing weeks are skipped. Feature rows
include ``row_no``, their position in the series, because a week with duplicate price records has
several rows that cannot be ordered by date alone. They also include ``is_latest``, so forecast
origin rows can be selected without sorting the table again.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    asc_nulls_last,
    avg,
    col,
    isnotnull,
    lag,
    sqrt,
    stddev_pop,
)

from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.functions.numeric import row_mean
from shelfcast.functions.prices import TICKS_PER_UNIT, price_change_features, to_ticks
from shelfcast.operators.sequences import Sequences, WindowColumns, with_window_columns
from shelfcast.schemas import FEATURE_COLUMNS, PRICE_HISTORY, SERIES, SERIES_HASH

UNIT_LAGS = (1, 2, 4)
ROLLING_ROWS = 4
SERIES_ORDER = ["week_start_date", "sell_price", "dept_id", "cat_id", "state_id"]


def unit_lag_columns(ordered: WindowSpec) -> dict[str, Column]:
    """Return ``units_sold`` lagged by one, two and four rows."""
    return {
        f"lag_{offset}_units": lag("units_sold", offset).over(ordered)
        for offset in UNIT_LAGS
    }


def rolling_window(ordered: WindowSpec) -> WindowSpec:
    """Return the rolling window frame, which excludes the current row to prevent target leakage."""
    return ordered.rowsBetween(-ROLLING_ROWS, -1)


def weekly_features(fact: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Add demand lags, rolling statistics, price signals and price bounds to the fact table.

    Rows with a null ``lag_1_units`` are dropped last, so they still contribute to the windows.
    ``crowded`` lists skewed series too large for one task; see ``sequences.crowded_keys``. Input
    already partitioned by ``facts.partition_by_series`` is not shuffled again.
    """
    keys = (
        [SERIES_HASH, *SERIES]
        if SERIES_HASH in fact.columns and crowded is None
        else SERIES
    )
    return with_features(fact, keys, crowded).select(
        *FEATURE_COLUMNS, "row_no", "is_latest"
    )


def with_features(
    fact: DataFrame, keys: list[str], crowded: DataFrame | None = None
) -> DataFrame:
    """Add the ``weekly_features`` columns using custom partition keys, e.g. series and version."""
    return _with_price_signals(_with_history(fact, _history_columns, crowded, keys))


def latest_state(features: DataFrame) -> DataFrame:
    """Return the latest feature row for each series."""
    return features.filter("is_latest").drop("row_no", "is_latest")


def latest_history(fact: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Return each series' latest state with arrays of its recent units and prices, newest first."""

    def build_history_columns(ordered: WindowSpec) -> dict[str, Column]:
        def get_recent_values(name: str) -> Column:
            lags = [
                lag(name, offset).over(ordered) for offset in range(1, ROLLING_ROWS)
            ]
            return array(col(name), *lags).cast("array<double>")

        return {
            "lag_1_units": lag("units_sold").over(ordered),
            "recent_units": get_recent_values("units_sold"),
            "recent_prices": get_recent_values("sell_price"),
        }

    output_cols = [
        "week_start_date",
        "sell_price",
        "snap_flag",
        "recent_units",
        "recent_prices",
    ]
    return latest_state(_with_history(fact, build_history_columns, crowded)).select(
        *SERIES, *output_cols
    )


def with_next_week_inputs(history: DataFrame) -> DataFrame:
    """Add next week's features from the recent history, using ``sell_price`` as that week's price."""
    units = [col("recent_units")[i] for i in range(ROLLING_ROWS)]
    prices = [col("recent_prices")[i] for i in range(ROLLING_ROWS)]
    history_cols = {
        **{f"lag_{offset}_units": units[offset - 1] for offset in UNIT_LAGS},
        "rolling_4w_units_mean": row_mean(units),
        "lag_1_price": prices[0],
        "rolling_4w_price_mean": row_mean([to_ticks(price) for price in prices])
        / TICKS_PER_UNIT,
    }
    variance = row_mean(
        [F.pow(value - col("rolling_4w_units_mean"), 2) for value in units]
    )
    features = history.withColumns(history_cols).withColumn(
        "rolling_4w_units_std", sqrt(variance)
    )
    return _with_price_signals(features)


def advance_history(history: DataFrame, units: Column) -> DataFrame:
    """Shift the history arrays forward one week, prepending ``units`` and ``sell_price``."""
    latest_values = {"recent_units": units, "recent_prices": col("sell_price")}
    return history.withColumns(
        {
            name: array_prepend(
                F.slice(name, 1, ROLLING_ROWS - 1), value.cast("double")
            )
            for name, value in latest_values.items()
        }
    )


def filter_series(df: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Filter ``df`` to the series in ``requested_series``, which may contain duplicates."""
    series_keys = prepare_skew_join_lookup(requested_series.select(SERIES).distinct())
    return df.join(series_keys, SERIES, "left_semi").select(df.columns)


def _history_columns(ordered: WindowSpec) -> dict[str, Column]:
    rolling_frame = rolling_window(ordered)
    return {
        **unit_lag_columns(ordered),
        "rolling_4w_units_mean": avg("units_sold").over(rolling_frame),
        "rolling_4w_units_std": stddev_pop("units_sold").over(rolling_frame),
        "lag_1_price": lag("sell_price").over(ordered),
        "rolling_4w_price_mean": avg(to_ticks(col("sell_price"))).over(rolling_frame)
        / TICKS_PER_UNIT,
    }


def _with_price_signals(df: DataFrame) -> DataFrame:
    return df.withColumns(
        price_change_features(col("sell_price"), *map(col, PRICE_HISTORY))
    )


def _with_history(
    fact: DataFrame,
    build_columns: WindowColumns,
    crowded: DataFrame | None,
    keys: list[str] = SERIES,
) -> DataFrame:
    """Add window columns and price bounds, drop the warm-up rows and number the rest.

    A row is kept if and only if the previous row has non-null units. Its row number is therefore
    the count of earlier rows with non-null units, which can be computed in the same pass.
    """
    series_aggs = {
        "historical_min_price": (F.min, "sell_price"),
        "historical_max_price": (F.max, "sell_price"),
        "last_row_no": (F.max, "row_no"),
    }

    def add_window_columns(series: Sequences) -> Sequences:
        return (
            series.look_back(build_columns, max(*UNIT_LAGS, ROLLING_ROWS))
            .running_sums({"rows_with_units": col("has_units")})
            .with_column(
                "row_no", (col("rows_with_units") - col("has_units")).cast("int")
            )
            .overall(series_aggs)
        )

    flagged = fact.withColumn("has_units", isnotnull("units_sold").cast("int"))
    sort_order = [asc_nulls_last(name) for name in SERIES_ORDER]
    return (
        with_window_columns(flagged, keys, sort_order, add_window_columns, crowded)
        .filter(col("lag_1_units").isNotNull())
        .withColumn("is_latest", col("row_no") == col("last_row_no"))
    )
