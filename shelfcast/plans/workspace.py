"""Access to the tables and demand model shared across jobs."""

import logging
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfcast.functions.calendar import DAYS_PER_WEEK
from shelfcast.functions.joins import is_broadcastable
from shelfcast.models.demand import (
    QUICK_NUM_TREES,
    DemandModel,
    ModelStore,
    TreeSettings,
    fit_demand_model,
    last_training_week,
)
from shelfcast.operators.facts import partition_by_series, weekly_fact
from shelfcast.operators.features import latest_state, filter_series, weekly_features
from shelfcast.operators.sequences import crowded_keys
from shelfcast.operators.weeks import partition_by_week
from shelfcast.schemas import MODEL_INPUTS, SERIES
from shelfcast.session import (
    SMALL_TASK_SETTINGS,
    temporary_defaults,
    task_count_for_rows,
)
from shelfcast.sources import inputs
from shelfcast.sources.arrivals import Snapshot
from shelfcast.sources.scratch import materialize
from shelfcast.sources.storage import Storage

WEEKLY_FACT = "weekly_fact"
WEEKLY_FEATURES = "weekly_features"
DEMAND_MODEL = "models/demand"

# Columns required to train and evaluate the demand model and to select the latest rows.
MODEL_COLUMNS = [
    *SERIES,
    "row_no",
    "is_latest",
    "wm_yr_wk",
    "units_sold",
    *MODEL_INPUTS,
]

FEATURE_BUILD_SETTINGS = {
    # Concurrent writers for the two output partitions avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The aggregation has millions of groups, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

log = logging.getLogger(__name__)


class Workspace(Storage):
    """Storage that also provides the weekly fact table, its features and the demand model.

    Jobs that share a warehouse reuse each other's output: for example, a report reads the fact
    table written by a build job. Tables missing from the warehouse are derived from the inputs.
    """

    @cached_property
    def hot_prices(self) -> DataFrame | None:
        """The series with enough price rows to skew a join, or None if there are none."""
        return crowded_keys(self.read(inputs.PRICES), SERIES)

    def derive_fact(
        self,
        sales: DataFrame | None = None,
        prices: DataFrame | None = None,
        series_tasks: int | None = None,
    ) -> DataFrame:
        """Build the weekly fact table from daily sales and prices, which default to the inputs."""
        sales = self.read(inputs.DAILY_SALES) if sales is None else sales
        prices = self.read(inputs.PRICES) if prices is None else prices
        return weekly_fact(
            sales, self.read(inputs.CALENDAR), prices, self.hot_prices, series_tasks
        )

    def fact(self) -> DataFrame:
        """Read the weekly fact table, or derive it if it has not been stored."""
        return (
            self.table(WEEKLY_FACT).read()
            if self.has_table(WEEKLY_FACT)
            else self.derive_fact()
        )

    def fact_input_rows(self) -> int:
        """Count the rows that ``fact()`` reads, using Parquet footer metadata."""
        df = (
            self.fact()
            if self.has_table(WEEKLY_FACT)
            else self.read(inputs.DAILY_SALES)
        )
        return df.count()

    def store_fact(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the fact table, partitioned by week, and read it back."""
        self.table(WEEKLY_FACT).replace(partition_by_week(rows), "wm_yr_wk", **notes)
        return self.fact()

    def rebuild_fact(self) -> DataFrame:
        """Rebuild the fact table, recording a ledger of input files if merges can follow."""
        sources = [inputs.DAILY_SALES, inputs.PRICES]
        if self.stands_alone or not all(
            self.location(source).exists() for source in sources
        ):
            return self.store_fact(self.derive_fact())
        snapshot = Snapshot(self, sources)
        ledger_metadata = snapshot.record(self.table(WEEKLY_FACT))
        return self.store_fact(
            self.derive_fact(*snapshot.rows.values()), **ledger_metadata
        )

    def stored_fact(self) -> DataFrame:
        """Return the fact table for repeated reads, materializing it first if needed.

        A standalone job's copy is never a merge target, so it is not repartitioned by week.
        """
        if self.has_table(WEEKLY_FACT):
            return self.fact()
        if self.stands_alone:
            return self.store(WEEKLY_FACT, self.derive_fact())
        return self.rebuild_fact()

    def crowded_series(self) -> DataFrame | None:
        """Return the skewed series in ``fact()``, which have too many rows for one task.

        Daily rows are aggregated by week, so only duplicate price rows can skew a derived table.
        """
        return (
            crowded_keys(self.fact(), SERIES)
            if self.has_table(WEEKLY_FACT)
            else self.hot_prices
        )

    def derive_features(
        self, series: DataFrame | None = None, input_rows: int | None = None
    ) -> DataFrame:
        """Compute weekly features from ``fact()``, which is read twice if any series is skewed.

        Pass ``fact_input_rows()`` as ``input_rows`` to shuffle all series only once, into
        partitions of bounded size.
        """
        skewed_series = self.crowded_series()
        if series is not None:
            fact = self._fact_of(series)
        elif input_rows is not None and skewed_series is None:
            fact = self._fact_by_series(input_rows)
        else:
            fact = self.fact()
        if skewed_series is not None and not self.has_table(WEEKLY_FACT):
            fact = materialize(fact)
        return weekly_features(fact, skewed_series)

    def features(self, series: DataFrame | None = None) -> DataFrame:
        """Read the features, or derive them if not stored, optionally filtered to ``series``."""
        if not self.has_table(WEEKLY_FEATURES):
            return self.derive_features(series)
        table = self.table(WEEKLY_FEATURES)
        fact_version = self.table(WEEKLY_FACT).version
        if table.notes.get("fact_version", 0) != fact_version:
            log.warning(
                "The stored features are older than the fact; run weekly_features_build"
            )
        return table.read() if series is None else filter_series(table.read(), series)

    def rebuild_features(self, **notes: str) -> None:
        """Overwrite the feature table, with latest and historical rows in separate partitions."""
        fact_version = self.table(WEEKLY_FACT).version
        input_rows = self.fact_input_rows()
        with temporary_defaults(
            self.spark, SMALL_TASK_SETTINGS | FEATURE_BUILD_SETTINGS
        ):
            features = self._worth_storing(self.derive_features(input_rows=input_rows))
            self.table(WEEKLY_FEATURES).replace(
                features, "is_latest", fact_version=fact_version, **notes
            )

    def stored_features(self) -> DataFrame:
        """Return the features for repeated reads, materializing them first if needed."""
        if not self.has_table(WEEKLY_FEATURES):
            self.rebuild_features()
        return self.features()

    def latest_state(self, series: DataFrame | None = None) -> DataFrame:
        """Return the latest feature row per series, optionally filtered to ``series``."""
        return latest_state(self.features(series))

    @cached_property
    def models(self) -> ModelStore:
        """The store of saved demand models."""
        return ModelStore(self.warehouse / DEMAND_MODEL)

    @property
    def usual_trees(self) -> int:
        """The default number of trees in the demand model, reduced for standalone jobs."""
        return QUICK_NUM_TREES if self.stands_alone else TreeSettings.trees

    def model(self) -> DemandModel:
        """Load the saved demand model.

        An explicit warehouse must already contain one. A standalone job trains and saves a model
        with fewer trees.
        """
        if self.stands_alone and not self.models.exists():
            log.info(
                "No warehouse given: fitting a demand model of %d trees",
                QUICK_NUM_TREES,
            )
            features = self.stored_features()
            cutoff = last_training_week(features)
            settings = TreeSettings(trees=QUICK_NUM_TREES)
            self.models.save(fit_demand_model(features, cutoff, settings))
        return self.models.load()

    def _worth_storing(self, features: DataFrame) -> DataFrame:
        return features

    def _fact_by_series(self, rows: int) -> DataFrame:
        if self.has_table(WEEKLY_FACT):
            return partition_by_series(
                self.fact(), task_count_for_rows(self.spark, rows)
            )
        return self.derive_fact(
            series_tasks=task_count_for_rows(self.spark, rows // DAYS_PER_WEEK)
        )

    def _fact_of(self, series: DataFrame) -> DataFrame:
        """Filter to ``series`` before aggregating, unless that would shuffle the daily rows."""
        series_keys = series.select(SERIES).distinct()
        if self.has_table(WEEKLY_FACT) or not is_broadcastable(series_keys):
            return filter_series(self.fact(), series)
        source_dfs = map(self.read, [inputs.DAILY_SALES, inputs.PRICES])
        return self.derive_fact(
            *[df.join(broadcast(series_keys), SERIES, "left_semi") for df in source_dfs]
        )


class ModelWorkspace(Workspace):
    """A workspace for jobs that read only the ``MODEL_COLUMNS`` and ``extras`` feature columns.

    A standalone job's features are not shared, so only those columns are stored and Spark prunes
    the rest. With an explicit warehouse, the full table is always written.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str | None,
        extras: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, data_dir, warehouse)
        self._others = extras

    def _worth_storing(self, features: DataFrame) -> DataFrame:
        return (
            features.select(*MODEL_COLUMNS, *self._others)
            if self.stands_alone
            else features
        )
