"""Promotion diagnostics over the weekly features.

Promotions are defined in two ways. The feature table flags any price below the recent base price,
with a positive discount. *Pressure* counts only discounts of at least 5%, and uses the signed
price change.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    floor,
    isnotnull,
    lag,
    rint,
    when,
)

from shelfcast.functions.numeric import zero_if_null, safe_divide
from shelfcast.functions.prices import (
    DEEP_DISCOUNT_THRESHOLD,
    TICKS_PER_UNIT,
    relative_change,
    to_ticks,
)
from shelfcast.operators.sequences import Sequences, with_window_columns, top_n_per_key
from shelfcast.schemas import SERIES

REPORT_ROWS = 25


def signed_discounts(features: DataFrame) -> DataFrame:
    """Return the relative change from base price: negative for a discount, null without a base."""
    passthrough = [
        "week_start_date",
        "sell_price",
        "units_sold",
        "revenue",
        "rolling_4w_price_mean",
    ]
    discount = _signed_discount().alias("discount_pct_to_recent_base")
    return features.select(*SERIES, "row_no", *passthrough, discount)


def promo_stats(features: DataFrame) -> DataFrame:
    """Return promo week count, mean discount (including zeros) and average sales per series."""
    return _series_promo_stats(features, col("promo_flag") == 1, col("discount_pct"))


def promo_pressure(
    features: DataFrame, threshold: float = DEEP_DISCOUNT_THRESHOLD
) -> DataFrame:
    """Return promo week count, mean signed discount and average sales per series.

    A week counts as promoted if it is discounted by at least ``threshold``.
    """
    return _series_promo_stats(
        features, _signed_discount() <= -threshold, _signed_discount()
    )


def top_promo_series(features: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the most frequently promoted series, breaking ties by deepest mean discount."""
    return _top_series(
        promo_stats(features), desc_nulls_first("avg_discount_pct"), limit
    )


def top_promo_pressure(features: DataFrame, limit: int = REPORT_ROWS) -> DataFrame:
    """Return the series with the most deep discounts. Null averages sort last, then become 0."""
    return _top_series(
        promo_pressure(features), asc_nulls_last("avg_discount_pct"), limit
    ).fillna(0)


def promo_lift(features: DataFrame) -> DataFrame:
    """Compute unit lift over the rolling mean, by department and discount depth."""
    depth = (
        when(_signed_discount() <= -DEEP_DISCOUNT_THRESHOLD, "deep")
        .when(_signed_discount() < 0, "shallow")
        .otherwise("none")
    )
    return (
        features.filter(
            "units_sold IS NOT NULL AND sell_price > 0 AND rolling_4w_price_mean > 0"
        )
        .groupBy("dept_id", depth.alias("depth"))
        .agg(
            count("*").alias("row_count"),
            F.sum("units_sold").alias("actual_units"),
            _summed_baseline().alias("baseline_units"),
            avg("discount_pct").alias("avg_discount_pct"),
        )
        .withColumn("lift", safe_divide("actual_units", "baseline_units"))
    )


def promo_episodes(features: DataFrame, hot_keys: DataFrame | None = None) -> DataFrame:
    """Aggregate discount depth and sales for each run of consecutive promoted rows in a series.

    Only promoted rows are sorted: a gap in ``row_no`` marks the start of an episode.
    """

    def flag_starts(window: WindowSpec) -> dict[str, Column]:
        return {"starts": ~lag("row_no").over(window).eqNullSafe(col("row_no") - 1)}

    def number_episodes(series: Sequences) -> Sequences:
        return series.look_back(flag_starts, 1).running_sums(
            {"episode": col("starts").cast("int")}
        )

    promoted = features.filter(col("promo_flag") == 1)
    return (
        with_window_columns(
            promoted, SERIES, [col("row_no")], number_episodes, hot_keys
        )
        .groupBy(*SERIES, col("episode").cast("int").alias("episode_no"))
        .agg(
            F.min("week_start_date").alias("first_date"),
            F.max("week_start_date").alias("last_date"),
            count("*").alias("promo_weeks"),
            F.max("discount_pct").alias("max_discount_pct"),
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            F.max(when(col("starts"), col("rolling_4w_units_mean"))).alias(
                "units_before"
            ),
        )
    )


def promo_payback(features: DataFrame) -> DataFrame:
    """Compute net incremental promo revenue per department and whole percent of discount.

    The baseline for a promoted row is its rolling mean units at its base price. The discount is a
    cost on the baseline units, and incremental units earn the promoted price.
    """
    price = col("sell_price")
    baseline_units = col("rolling_4w_units_mean")
    base_ticks = to_ticks(col("rolling_4w_price_mean"))
    promo_ticks = to_ticks(price)
    return (
        features.filter("promo_flag = 1 AND sell_price > 0 AND units_sold IS NOT NULL")
        .groupBy(
            "dept_id",
            floor(100 * (base_ticks - promo_ticks) / base_ticks)
            .cast("int")
            .alias("cut_percent"),
        )
        .agg(
            count("*").alias("row_count"),
            (F.sum("units_sold") - _summed_baseline()).alias("extra_units"),
            F.sum((col("units_sold") - baseline_units) * price).alias("extra_revenue"),
            F.sum(baseline_units * (base_ticks - promo_ticks) / TICKS_PER_UNIT).alias(
                "revenue_given_away"
            ),
        )
        .withColumn("net_revenue", col("extra_revenue") - col("revenue_given_away"))
    )


def promo_cannibalization(features: DataFrame) -> DataFrame:
    """Estimate how deep discounts cannibalize sales of unpromoted items, per department.

    A *shelf* is a department in one store and week, limited to items with a positive price and
    positive baseline (rolling mean) units. Its *exposure* is the share of baseline units discounted
    by 5% or more, which is comparable across shelf sizes. Its *index* is the ratio of actual to
    baseline units for unpromoted items. Index is regressed on exposure, weighted by those items'
    baseline units: ``quiet_index`` is the intercept, and a ``slope`` of -0.5 means that 10%
    exposure reduces unpromoted sales by 5% of baseline. Both are null if exposure is constant.
    """
    baseline = _baseline_twelfths()
    is_unpromoted = (col("promo_flag") == 0) & isnotnull("units_sold")
    discounted_baseline = zero_if_null(
        F.sum(when(_signed_discount() <= -DEEP_DISCOUNT_THRESHOLD, baseline))
    )
    shelf_weeks = (
        features.filter((col("sell_price") > 0) & (baseline > 0))
        .groupBy("dept_id", "store_id", "wm_yr_wk")
        .agg(
            safe_divide(discounted_baseline, F.sum(baseline)).alias("exposure"),
            count_if(is_unpromoted).alias("rows"),
            F.sum(when(is_unpromoted, baseline)).alias("weight"),
            F.sum(when(is_unpromoted, col("units_sold"))).alias("units"),
        )
        .filter(col("rows") > 0)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("weight") * value) / F.sum("weight")

    exposure = col("exposure")
    index = 12 * safe_divide("units", "weight")
    covariance = weighted_mean(exposure * index) - weighted_mean(
        exposure
    ) * weighted_mean(index)
    variance = weighted_mean(exposure * exposure) - weighted_mean(
        exposure
    ) * weighted_mean(exposure)
    slope = when(F.min(exposure) < F.max(exposure), safe_divide(covariance, variance))
    return shelf_weeks.groupBy("dept_id").agg(
        count("*").alias("shelf_weeks"),
        F.sum("rows").alias("bystander_rows"),
        weighted_mean(exposure).alias("mean_exposure"),
        (weighted_mean(index) - slope * weighted_mean(exposure)).alias("quiet_index"),
        slope.alias("slope"),
    )


def _baseline_twelfths() -> Column:
    """Scale the rolling mean units by 12, so any mean of up to four counts is a whole number.

    Sums are then exact, so offsetting sales and returns total 0 with no floating-point error.
    """
    return rint(col("rolling_4w_units_mean") * 12)


def _summed_baseline() -> Column:
    return F.sum(_baseline_twelfths()) / 12


def _signed_discount() -> Column:
    return relative_change(col("sell_price"), col("rolling_4w_price_mean"))


def _series_promo_stats(
    features: DataFrame, is_promoted: Column, discount: Column
) -> DataFrame:
    return features.groupBy(SERIES).agg(
        count("*").alias("total_weeks"),
        count_if(is_promoted).alias("promo_weeks"),
        avg(discount).alias("avg_discount_pct"),
        avg("units_sold").alias("avg_units"),
        safe_divide(F.sum("revenue"), count("revenue")).alias("avg_revenue"),
    )


def _top_series(stats: DataFrame, discount_order: Column, limit: int) -> DataFrame:
    order = [desc("promo_weeks"), discount_order, *map(asc, SERIES)]
    return top_n_per_key(stats, [], order, limit).select("rank_no", *stats.columns)
