"""Streaming table updates that need a batch step, usually after a running aggregate.

The aggregate's changes are materialized first. The batch step then reads only the affected weeks
and runs as a regular query, so adaptive query execution can handle skewed keys.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from shelfcast.functions.joins import null_safe_join_condition, union_all
from shelfcast.operators import baskets
from shelfcast.operators.baskets import PRODUCT_WEEK_KEY
from shelfcast.operators.facts import join_prices, weekly_rollup
from shelfcast.operators.sequences import crowded_keys
from shelfcast.operators.weeks import distinct_weeks, filter_weeks, partition_by_week
from shelfcast.schemas import FACT_GROUP, SERIES, SERIES_DAY, SERIES_WEEK
from shelfcast.sources.scratch import Scratch
from shelfcast.sources.shards import SHARD, Shards
from shelfcast.sources.tables import Table
from shelfcast.streaming import aggregates
from shelfcast.streaming.aggregates import (
    STORE_WEEK,
    priced_series_weeks,
    store_revenue,
)
from shelfcast.streaming.sinks import StreamRun


def maintain_latest_daily_sales(
    run: StreamRun, daily_df: DataFrame, latest_table: Table
) -> None:
    """Update ``latest_table`` from a daily sales stream whose ``period`` is derived from the day.

    Nearly every row has a new key, so the table doubles as the state store: each batch is merged
    with the affected periods. Counting is not idempotent, so each write records its batch ID.
    """
    daily_df = daily_df.withColumn("rows_seen", lit(1).cast("long"))
    latest_table.create_if_missing(daily_df.schema, "period")
    if "loaded_at" not in latest_table.schema.names:
        raise ValueError(
            f"{latest_table.folder.path} lacks arrival times and must be built afresh"
        )

    def merge(
        existing_df: DataFrame, updates_df: DataFrame, shards: Shards
    ) -> DataFrame:
        combined_df = union_all([existing_df, updates_df])
        if crowded_keys(combined_df, SERIES) is not None:
            combined_df = aggregates.latest_daily_sales(combined_df, "period")
            shards = replace(shards, keys=SERIES_DAY)
        return aggregates.latest_daily_sales(shards.deal(combined_df), "period", SHARD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > latest_table.notes.get("batch", -1):
            latest_table.upsert_with(batch_df, SERIES, merge, batch=batch_id)

    run.for_each_batch(daily_df, "append", process_batch)


def maintain_weekly_fact(
    run: StreamRun,
    daily_df: DataFrame,
    calendar_df: DataFrame,
    prices_df: DataFrame,
    fact_table: Table,
) -> None:
    """Update ``fact_table`` from a daily sales stream.

    Whole weeks may be added to the calendar between runs, but a week with sales must not change.
    The affected weeks are upserted, joined to prices and written using the same partitioning.
    """
    weekly_df = weekly_rollup(daily_df, calendar_df)
    fact_table.create_if_missing(join_prices(weekly_df, prices_df).schema, "wm_yr_wk")
    skewed_keys = crowded_keys(prices_df, SERIES_WEEK)

    def merge(
        existing_df: DataFrame, updates_df: DataFrame, shards: Shards
    ) -> DataFrame:
        existing_df = existing_df.select(updates_df.columns)
        batch_prices_df = filter_weeks(prices_df, list(shards.sizes))
        if skewed_keys is not None:
            totals_df = _upsert_totals(existing_df.distinct(), updates_df, shards)
            return partition_by_week(
                join_prices(totals_df, batch_prices_df, skewed_keys)
            )
        totals_df = _upsert_totals(existing_df, updates_df, shards)
        return join_prices(totals_df, shards.deal(batch_prices_df), layout=[SHARD])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(daily_df.sparkSession) as scratch:
            fact_table.upsert_with(scratch.keep(batch_df), SERIES, merge)

    run.for_each_batch(weekly_df, "update", process_batch)


def maintain_store_revenue(
    run: StreamRun,
    daily_df: DataFrame,
    calendar_df: DataFrame,
    prices_df: DataFrame,
    series_weeks_table: Table,
    store_weeks_table: Table,
) -> None:
    """Update ``store_weeks_table`` from the sales and price streams via ``series_weeks_table``."""
    weekly_df = priced_series_weeks(daily_df, calendar_df, prices_df)
    series_weeks_table.create_if_missing(weekly_df.schema, "wm_yr_wk")
    store_weeks_table.create_if_missing(store_revenue(weekly_df).schema, "wm_yr_wk")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(daily_df.sparkSession) as scratch:
            updates_df = scratch.keep(batch_df)
            series_weeks_table.upsert(updates_df, SERIES_WEEK)
            affected_df = filter_weeks(
                series_weeks_table.read(), distinct_weeks(updates_df)
            )
            store_weeks_table.upsert(store_revenue(affected_df), STORE_WEEK)

    run.for_each_batch(weekly_df, "update", process_batch)


def maintain_product_weeks(
    run: StreamRun,
    lines: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    sums: Table,
    product_weeks_table: Table,
) -> None:
    """Update ``product_weeks_table`` from an order line stream via the running totals in ``sums``.

    Each batch is aggregated to purchases, then joined to the orders within its order ID range.
    Incrementing totals is not idempotent, so ``sums`` is written last and records the batch ID.
    """
    template_df = baskets.aggregate_product_weeks(
        baskets.aggregate_purchases(lines), orders_df
    )
    sums.create_if_missing(template_df.schema)
    product_weeks_table.create_if_missing(
        baskets.build_product_week_metrics(template_df, products_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lines.sparkSession) as scratch:
            purchases_df = scratch.keep(aggregates.batch_purchases(batch_df))
            min_order_id, max_order_id = purchases_df.agg(
                F.min("order_id"), F.max("order_id")
            ).first()
            batch_orders_df = orders_df.filter(
                col("order_id").between(min_order_id, max_order_id)
            )
            increments_df = scratch.keep(
                baskets.aggregate_product_weeks(purchases_df, batch_orders_df)
            )
            if batch_id > sums.notes.get("batch", -1):
                join_condition = null_safe_join_condition(
                    "old", "new", PRODUCT_WEEK_KEY
                )
                existing_df = (
                    sums.read()
                    .alias("old")
                    .join(increments_df.alias("new"), join_condition, "left_semi")
                )
                totals_df = scratch.keep(
                    baskets.merge_product_week_sums(
                        existing_df.unionByName(increments_df)
                    )
                )
                product_weeks_table.upsert(
                    baskets.build_product_week_metrics(totals_df, products_df),
                    PRODUCT_WEEK_KEY,
                )
                sums.upsert(totals_df, PRODUCT_WEEK_KEY, batch=batch_id)

    run.for_each_batch(
        aggregates.lines_with_running_counts(lines), "update", process_batch
    )


def _upsert_totals(
    existing_df: DataFrame, updates_df: DataFrame, shards: Shards
) -> DataFrame:
    """Deduplicate by fact group, preferring updated rows. Output is sorted for the price join."""
    combined_df = shards.deal(
        union_all([existing_df, updates_df.withColumn("changed", lit(True))])
    )
    other_group_cols = [name for name in FACT_GROUP if name not in SERIES_WEEK]
    window = Window.partitionBy(SHARD, *SERIES_WEEK, *other_group_cols).orderBy(
        desc_nulls_last("changed")
    )
    latest_df = combined_df.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    return latest_df.drop("changed", "place")
