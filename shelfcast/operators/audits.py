"""Data quality reports on raw records that would distort or be dropped from downstream tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from shelfcast.functions.joins import (
    broadcast_or_merge,
    force_sort_merge_join,
    union_all,
)
from shelfcast.functions.numeric import any_null, zero_if_null
from shelfcast.schemas import EVENTS, FACT_GROUP, HIERARCHY, SERIES, SERIES_DAY


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row counts."""
    reason = when(any_null(keys), "null_key").when(count("*") > 1, "repeated")
    return (
        df.groupBy(keys)
        .agg(reason.alias("reason"), count("*").alias("row_count"))
        .filter(col("reason").isNotNull())
    )


def key_violation_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Union the key violations of several named tables, with key values cast to strings."""
    max_key_count = max(len(keys) for _, keys in tables.values())

    def build_table_report(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        padded_keys = [*map(col, keys), *[lit(None)] * (max_key_count - len(keys))]
        key_strings = [
            key.cast("string").alias(f"key_{n}") for n, key in enumerate(padded_keys, 1)
        ]
        return key_violations(df, keys).select(
            lit(name).alias("table_name"), *key_strings, "reason", "row_count"
        )

    return union_all(
        [build_table_report(name, *table) for name, table in tables.items()]
    )


def rollup_differences(base: DataFrame, other: DataFrame) -> DataFrame:
    """Count, per store, the weekly roll-up groups of ``base`` missing or different in ``other``."""

    def pack_values(rollup: DataFrame, name: str) -> DataFrame:
        values = struct("units_sold", struct(*EVENTS).alias("events"))
        return rollup.select(*FACT_GROUP, values.alias(name))

    is_dropped = isnull("other")

    def count_mismatches(field: str) -> Column:
        return count_if(
            ~is_dropped & ~col("base")[field].eqNullSafe(col("other")[field])
        )

    return (
        pack_values(base, "base")
        .join(force_sort_merge_join(pack_values(other, "other")), FACT_GROUP, "left")
        .groupBy("store_id")
        .agg(
            count("*").alias("group_count"),
            count_if(is_dropped).alias("dropped_groups"),
            zero_if_null(F.sum(when(is_dropped, col("base.units_sold")))).alias(
                "dropped_units"
            ),
            count_mismatches("units_sold").alias("units_differ"),
            count_mismatches("events").alias("events_differ"),
        )
    )


def store_feed_audit(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the data quality issues in each store's daily feed.

    Covers unknown days, null and negative units, duplicates, gaps and inconsistent hierarchies.
    Missing days are computed as the span of a series' calendar positions minus the days present,
    which avoids generating the missing rows.
    """
    day_positions = (
        calendar.select(
            "d", row_number().over(Window.orderBy("date")).alias("position")
        )
        .groupBy("d")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            count("*").alias("dates"),
        )
    )
    series_counts = (
        daily.groupBy(SERIES_DAY)
        .agg(
            count("*").alias("rows"),
            count_if(isnull("units_sold")).alias("nulls"),
            count_if(col("units_sold") < 0).alias("negatives"),
        )
        .join(day_positions, "d", "left")
        .groupBy(SERIES)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(isnull("dates"), col("rows"))).alias("unknown_day_rows"),
            F.sum("nulls").alias("null_unit_rows"),
            F.sum("negatives").alias("negative_unit_rows"),
            F.sum(col("rows") - 1).alias("surplus_rows"),
            (F.max("last") - F.min("first") + 1 - F.sum("dates")).alias("missing_days"),
        )
    )
    hierarchy_flags = (
        daily.select(HIERARCHY)
        .distinct()
        .groupBy(SERIES)
        .agg((count("*") > 1).cast("int").alias("unstable_series"))
    )
    issues = union_all([series_counts, hierarchy_flags])
    count_cols = [name for name in issues.columns if name not in SERIES]
    return issues.groupBy("store_id").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in count_cols]
    )


def check_basket_integrity(
    line_sets: dict[str, DataFrame],
    orders: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Count order lines by the referential integrity status of their order and product.

    ``line_sets`` maps each ``eval_set`` to the lines that should belong to its orders.
    """
    hierarchy_status = (
        when(isnull("has_aisle"), "no_aisle")
        .when(isnull("has_department"), "no_department")
        .otherwise("ok")
    )
    catalogue = (
        products.join(
            _select_with_marker(aisles, "aisle_id", "has_aisle"), "aisle_id", "left"
        )
        .join(
            _select_with_marker(departments, "department_id", "has_department"),
            "department_id",
            "left",
        )
        .select("product_id", hierarchy_status.alias("shelving"))
    )
    product_status = when(isnull("product_id"), "no_id").otherwise(
        coalesce("shelving", lit("unknown"))
    )
    order_status = (
        when(isnull("order_id"), "no_id")
        .when(isnull("has_order"), "unknown")
        .when(col("eval_set") == col("line_set"), "ok")
        .otherwise("other_set")
    )
    known_orders = _select_with_marker(orders, "order_id", "has_order", "eval_set")
    return (
        union_all(
            [
                lines.withColumn("line_set", lit(name))
                for name, lines in line_sets.items()
            ]
        )
        .join(broadcast_or_merge(catalogue), "product_id", "left")
        .groupBy("line_set", "order_id", product_status.alias("product_status"))
        .count()
        .join(force_sort_merge_join(known_orders), "order_id", "left")
        .groupBy("line_set", order_status.alias("order_status"), "product_status")
        .agg(F.sum("count").alias("line_count"), count("order_id").alias("order_count"))
    )


def _select_with_marker(
    df: DataFrame, key: str, marker_col: str, *extra_cols: str
) -> DataFrame:
    return df.select(key, lit(True).alias(marker_col), *extra_cols)
