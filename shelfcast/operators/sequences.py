"""Window calculations that stay parallel under key skew.

A *sequence* is the ordered rows of one key. Spark processes each window partition in one task,
which suits the usual few hundred rows. The sequence of a hot (``crowded``) key is instead
range-partitioned into slices. Each slice is its own window partition and receives only the boundary
rows or partial aggregates it needs from other slices. Both paths return the same rows. Keys must
not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.functions.joins import get_shuffle_partitions
from shelfcast.functions.numeric import zero_if_null
from shelfcast.sources.scratch import materialize

HOT_KEY_ROWS = 20_000
MIN_SLICE_ROWS = 5_000
_PROBE_HITS = 40
_SLICE = "_slice"
_TIEBREAKER = "_tie"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]
Reductions = Mapping[str, tuple[Callable[[str], Column], str]]


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key, with one window partition per key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]

    def look_back(self, columns: WindowColumns, max_lag: int) -> "Sequences":
        """Add window columns that depend on at most ``max_lag`` preceding rows."""
        return replace(self, rows=self.rows.withColumns(columns(self._ordered())))

    def running_sums(self, values: Mapping[str, Column]) -> "Sequences":
        """Add cumulative sums up to and including the current row. Values must not be null."""
        window = self._ordered().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(value).over(window) for name, value in values.items()}
        return replace(self, rows=self.rows.withColumns(sums))

    def overall(self, reductions: Reductions) -> "Sequences":
        """Add the ``min``, ``max`` or ``sum`` of columns over the whole sequence."""
        window = self._partition()
        totals = {
            name: agg(column).over(window) for name, (agg, column) in reductions.items()
        }
        return replace(self, rows=self.rows.withColumns(totals))

    def with_column(self, name: str, value: Column) -> "Sequences":
        """Add a column that depends only on the current row."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def to_frame(self) -> DataFrame:
        """Return the resulting DataFrame without the internal helper columns."""
        return self.rows.drop(_SLICE, _TIEBREAKER)

    def _partition(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _ordered(self) -> WindowSpec:
        return self._partition().orderBy(*self.order)


@dataclass(frozen=True)
class SlicedSequences(Sequences):
    """Range-partitioned sequences, with one window partition per key and slice.

    Every shuffle sets an explicit partition count. A hot key's rows compress so well that Spark
    would otherwise coalesce the slices back into one partition.
    """

    slices: int

    @classmethod
    def cut(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> Sequences:
        """Range-partition rows into even slices. Without keys, the whole table is one sequence.

        A tie-breaker lets duplicate rows span slices. The tie-breaker and slice IDs are
        materialized before use, because a retried task could assign them differently.
        """
        tagged = materialize(
            rows.withColumn(_TIEBREAKER, monotonically_increasing_id())
        )
        num_slices = min(
            get_shuffle_partitions(rows), 1 + tagged.count() // MIN_SLICE_ROWS
        )
        order = [*order, col(_TIEBREAKER)]
        partitioned = tagged.repartitionByRange(num_slices, *keys, *order)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(sliced.repartitionById(num_slices, _SLICE), keys, order, num_slices)

    def look_back(self, columns: WindowColumns, max_lag: int) -> Sequences:
        """Copy each slice's last rows to the next slices, add the columns, then drop the copies."""
        next_slices = collect_list(_SLICE).over(
            self._across_slices().rowsBetween(1, max_lag)
        )
        target_slices = self._per_slice().select(
            *self.keys, _SLICE, next_slices.alias("_borrowers")
        )
        overlap_rows = (
            self.rows.join(broadcast(target_slices), [*self.keys, _SLICE])
            .withColumn(
                "_lent", lead(_TIEBREAKER, max_lag).over(self._ordered()).isNull()
            )
            .filter("_lent")
            .withColumn(_SLICE, explode("_borrowers"))
            .drop("_borrowers")
        )
        rows = (
            self.rows.unionByName(overlap_rows, allowMissingColumns=True)
            .repartitionById(self.slices, _SLICE)
            .withColumns(columns(self._ordered()))
            .filter(col("_lent").isNull())
        )
        return replace(self, rows=rows.drop("_lent"))

    def running_sums(self, values: Mapping[str, Column]) -> Sequences:
        """Compute cumulative sums within each slice, then add the totals of preceding slices."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        partials = self._per_slice(
            *[F.sum(value).alias(name) for name, value in values.items()]
        )
        offsets = {
            name: zero_if_null(F.sum(name).over(preceding_slices)) for name in values
        }
        return self._carry(super().running_sums(values), partials, offsets, add)

    def overall(self, reductions: Reductions) -> Sequences:
        """Aggregate each slice, then merge the partial aggregates."""
        window = Window.partitionBy(*self.keys)
        partials = self._per_slice(
            *[agg(column).alias(name) for name, (agg, column) in reductions.items()]
        )
        totals = {name: agg(name).over(window) for name, (agg, _) in reductions.items()}
        return self._carry(
            super().overall(reductions), partials, totals, lambda _, total: total
        )

    def _partition(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate by key and slice, keeping only keys that span multiple slices.

        Only a range partition's first and last key can cross its boundaries, so there are at most
        two rows per partition for any input. That makes the result safe to broadcast.
        """
        return (
            self.rows.groupBy(*self.keys, _SLICE)
            .agg(F.count("*").alias("_rows"), *aggregates)
            .withColumn("_slices", F.count("*").over(Window.partitionBy(*self.keys)))
            .filter(col("_slices") > 1)
        )

    def _carry(
        self,
        within_slices: Sequences,
        partials: DataFrame,
        cross_slice_cols: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Combine columns computed within each slice with the cross-slice aggregates."""
        values = struct(
            *[value.alias(name) for name, value in cross_slice_cols.items()]
        )
        cross_slice = partials.select(*self.keys, _SLICE, values.alias("_others"))
        rows = within_slices.rows.join(
            broadcast(cross_slice), [*self.keys, _SLICE], "left"
        )
        is_single_slice = col("_others").isNull()
        combined = {
            name: when(is_single_slice, col(name)).otherwise(
                combine(col(name), col("_others")[name])
            )
            for name in cross_slice_cols
        }
        return replace(self, rows=rows.withColumns(combined).drop("_others"))


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], limit: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the hot keys, those with roughly ``limit`` rows or more, or None if there are none.

    Counts are estimated from a small sample. They only select the execution strategy for a key,
    so sampling error never affects the results.
    """
    fraction = min(1.0, _PROBE_HITS / limit)
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = counts.filter(col("count") >= fraction * limit).select(*keys)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def with_window_columns(
    rows: DataFrame,
    keys: list[str],
    order: Sequence[Column],
    transform: Callable[[Sequences], Sequences],
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to every sequence, slicing the hot keys listed in ``crowded``."""
    if crowded is None:
        return transform(Sequences(rows, keys, order)).to_frame()
    unsliced = Sequences(rows.join(crowded, keys, "left_anti"), keys, order)
    sliced = SlicedSequences.cut(rows.join(crowded, keys, "left_semi"), keys, order)
    return transform(unsliced).to_frame().unionByName(transform(sliced).to_frame())


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, or overall without keys, ranked in ``rank_no``.

    Each task keeps only its local top rows before the shuffle, so hot keys do not cause skew.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(count)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= count)
