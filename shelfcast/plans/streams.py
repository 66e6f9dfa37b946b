"""Streaming jobs that incrementally update a table and return it.

By default, a job processes the available files and returns. Rerunning it on the same warehouse
resumes from its checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep
it running. ``files_per_batch`` limits the size of each micro-batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, regexp_substr, unix_date

from shelfcast.functions.numeric import zero_if_null
from shelfcast.models import scenarios
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES, SERIES_DAY
from shelfcast.sources import inputs
from shelfcast.sources.inputs import Input
from shelfcast.sources.scratch import materialize
from shelfcast.streaming import aggregates, tables
from shelfcast.streaming.sinks import StreamRun
from shelfcast.streaming.sources import parquet_stream

__all__ = [
    "stream_weekly_fact",
    "stream_store_revenue",
    "stream_daily_latest",
    "stream_store_arrivals",
    "stream_price_state",
    "stream_product_week_base",
    "stream_price_scenarios",
]

PERIOD_DAYS = 28


def _period(day: Column) -> Column:
    return floor(zero_if_null(day) / PERIOD_DAYS)


class _StreamingTable:
    """A streaming job's target table, checkpoint and input streams."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        every: str | None,
        files_per_batch: int | None,
    ) -> None:
        self.table = workspace.table(name)
        self.run = StreamRun(self.table.folder / "checkpoint", every)
        self._space = workspace
        self._files_per_batch = files_per_batch

    def stream(self, source: Input) -> DataFrame:
        location = self._space.location(source)
        spool = self.table.folder / f"spool/{source.name}"
        return parquet_stream(location, source.schema, spool, self._files_per_batch)

    def upsert(self, agg_df: DataFrame, keys: list[str]) -> DataFrame:
        self.table.create_if_missing(agg_df.schema)
        self.run.upsert(agg_df, self.table, keys)
        return self.table.read()

    def upsert_by_period(
        self, agg_df: DataFrame, keys: list[str], day: Column
    ) -> DataFrame:
        """Upsert into four-week partitions, so a micro-batch does not rewrite unaffected ones."""
        agg_df = agg_df.withColumn("period", _period(day))
        self.table.create_if_missing(agg_df.schema, "period")
        return self.upsert(agg_df, [*keys, "period"]).drop("period")

    def append(self, rows: DataFrame) -> DataFrame:
        self.table.create_if_missing(rows.schema)
        self.run.append(rows, self.table)
        return self.table.read()


def stream_weekly_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a weekly fact table from streaming daily sales, including arbitrarily late data."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_weekly_fact", every, files_per_batch)
    calendar = workspace.read(inputs.CALENDAR)
    prices = workspace.read(inputs.PRICES)
    tables.maintain_weekly_fact(
        sink.run, sink.stream(inputs.DAILY_SALES), calendar, prices, sink.table
    )
    return sink.table.read()


def stream_store_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly revenue per store from sales and prices that may arrive in any order."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_store_revenue", every, files_per_batch)
    sales = sink.stream(inputs.DAILY_SALES.only(*SERIES_DAY, "units_sold"))
    prices = sink.stream(inputs.PRICES_FEED)
    calendar = workspace.read(inputs.CALENDAR)
    series_weeks = workspace.table("live_series_weeks")
    tables.maintain_store_revenue(
        sink.run, sales, calendar, prices, series_weeks, sink.table
    )
    return sink.table.read()


def stream_daily_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest record per series and day as duplicates and corrections arrive."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_daily_sales", every, files_per_batch)
    sales = sink.stream(
        inputs.DAILY_SALES_FEED.only(*SERIES_DAY, "units_sold", "loaded_at")
    )
    day_number = regexp_substr("d", lit("[0-9]{1,5}")).cast("int")
    sales = sales.withColumn("period", _period(day_number))
    tables.maintain_latest_daily_sales(sink.run, sales, sink.table)
    return sink.table.read().drop("loaded_at", "period")


def stream_store_arrivals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each store's daily uploads for volume, lateness and unknown days."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_store_arrivals", every, files_per_batch)
    sales = sink.stream(inputs.DAILY_SALES_FEED.only("store_id", "d", "loaded_at"))
    arrivals = aggregates.store_arrivals(sales, workspace.read(inputs.CALENDAR))
    return sink.upsert_by_period(
        arrivals, aggregates.STORE_DAY, unix_date("arrival_date")
    )


def stream_price_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the latest price and price range of each series from streaming prices."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_price_state", every, files_per_batch)
    return sink.upsert(aggregates.price_state(sink.stream(inputs.PRICES_FEED)), SERIES)


def stream_product_week_base(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly product demand from streaming order lines, with exact order counts."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_product_weeks", every, files_per_batch)
    orders = workspace.read(inputs.ORDERS)
    products = workspace.read(inputs.PRODUCTS)
    lines = sink.stream(inputs.PRIOR_LINES)
    sums_table = workspace.table("live_product_week_sums")
    tables.maintain_product_weeks(
        sink.run, lines, orders, products, sums_table, sink.table
    )
    return sink.table.read()


def stream_price_scenarios(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score streaming price scenarios using the model and series state loaded at startup."""
    workspace = Workspace(spark, data_dir, warehouse)
    sink = _StreamingTable(workspace, "live_price_scenarios", every, files_per_batch)
    model = workspace.model()
    state = materialize(workspace.latest_state())
    requests = sink.stream(inputs.REQUESTS).filter("route = 'scenario'")
    return sink.append(scenarios.price_scenarios(model, state, requests))
