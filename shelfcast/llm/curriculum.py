"""Curriculum sampling with source weights that vary over training.

A source's schedule defines its weight at evenly spaced points from the start of training to the
end, with linear interpolation between them. Its integral is the source's cumulative demand. Each
source's documents are shuffled and concatenated, and a document is scheduled when cumulative demand
reaches its midpoint. Sorting by that time yields a stream that tracks the schedules throughout.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    ceil,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.joins import null_safe_join_condition
from shelfcast.llm.documents import deduplicate_by_id
from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class Curriculum:
    """A planned data mixture and its training order.

    ``targets`` has one row per ``source`` with its ``source_size``, mean ``weight`` and ``target``.
    ``stream`` has one row per document sample: ``doc_id, source, size, epoch``, the schedule
    ``progress`` from 0 to 1, and the ``position``, which is the total size of all preceding rows.
    """

    targets: DataFrame
    stream: DataFrame

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, once per sample, range-sorted into training order."""
        doc_structs = docs.select("doc_id", struct("*").alias("row"))
        positioned = doc_structs.join(
            self.stream.select("doc_id", "position"), "doc_id"
        )
        return positioned.orderBy("position").select("row.*")


def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Sample and order documents, given their ``doc_id, source, size`` and per-source schedules.

    ``schedules`` has a ``source`` and its ``weights``, an array with one value per schedule point.
    ``budget`` defaults to the total size and is allocated in proportion to demand. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed among the others.
    Documents are never split, so each source ends within half a document of its target.

    Ids are deduplicated with ``deduplicate_by_id``. A null source is treated as its own source.
    Documents without a positive size and sources without a schedule are skipped. Null, NaN and
    negative weights are treated as 0. If a source has multiple schedules, the maximum is used.
    Ties are broken by the smaller id, and the result is deterministic.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    sizes = deduplicate_by_id(sizes.select("doc_id", "source", size))
    with Scratch(sizes.sparkSession) as scratch:
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.keep(
            join_on_source(source_sizes, _integrate_schedules(schedules)).fillna(
                {"weight": 0.0}
            )
        )
        targets = materialize(_allocate_token_budget(sources, budget, max_epochs))
        samples = _sample_epochs(
            sizes.filter("size > 0"), targets.filter("target > 0"), seed, scratch
        )
        sort_keys = ["progress", "doc_id", "epoch"]
        stream = materialize(
            with_exclusive_cumsum(samples, "position", col("size"), sort_keys, scratch)
        )
    return Curriculum(
        targets.select("source", "source_size", "weight", "target"), stream
    )


def build_ramp_schedules(weights: DataFrame) -> DataFrame:
    """Build linear schedules that start as uniform as possible and average to each ``weight``."""
    mean_weight, min_weight = weights.agg(avg("weight"), F.min("weight")).first()
    # Limit the ramp so that the lowest-weighted source does not end with a negative weight.
    ramp_factor = (
        min(1.0, min_weight / (mean_weight - min_weight))
        if mean_weight != min_weight
        else 0.0
    )
    weight = col("weight")
    delta = ramp_factor * (lit(mean_weight).cast("double") - weight)
    return weights.select(
        "source", array(weight + delta, weight - delta).alias("weights")
    )


def join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join a table with one row per source, using null-safe equality on ``source``."""
    join_condition = null_safe_join_condition("row", "per_source", ["source"])
    joined = df.alias("row").join(sources.alias("per_source"), join_condition, "left")
    return joined.select("row.*", *sources.drop("source").columns)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute the cumulative demand at each schedule point (``areas``) and the mean ``weight``."""
    cleaned = F.max(col("weights").cast("array<double>"))
    cleaned = transform(
        cleaned, lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0))
    )
    cleaned = when(F.size(cleaned) == 1, concat(cleaned, cleaned)).otherwise(cleaned)
    weights = col("weights")
    n_steps = F.size("weights") - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        return array_append(
            areas, areas[step] + (weights[step] + weights[step + 1]) / 2
        )

    return (
        schedules.filter("size(weights) > 0")
        .groupBy("source")
        .agg(cleaned.alias("weights"))
        .withColumn(
            "areas",
            aggregate(sequence(lit(0), n_steps - 1), lit([0.0]), accumulate_area),
        )
        .withColumn("weight", col("areas")[n_steps] / n_steps)
    )


def _allocate_token_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per weight until uncapped sources fill the budget."""
    weight = col("weight")
    capacity = (col("source_size") * max_epochs).cast("double")
    if budget is None:
        budget = sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        sum_exprs = F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        capped_tokens, uncapped_weight = sources.agg(
            *map(zeroifnull, sum_exprs)
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def _sample_epochs(
    sizes: DataFrame, targets: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Sample documents from each source until its target is met, reshuffling every epoch."""
    epochs = ceil(col("target") / col("source_size")).cast("int").alias("epochs")
    candidates = join_on_source(sizes, targets.select("source", epochs))
    candidates = candidates.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    sort_keys = ["epoch", xxhash64("doc_id", "epoch", lit(seed)), "doc_id"]
    with_offsets = with_exclusive_cumsum(
        candidates, "before", col("size"), sort_keys, scratch, ["source"]
    )
    target_fraction = (col("before") + col("size") / 2) / col("target")
    sampled = join_on_source(with_offsets, targets).filter(target_fraction < 1)
    sampled = sampled.withColumn("due", target_fraction * element_at("areas", -1))
    return scratch.keep(
        sampled.select(
            *sizes.columns, "epoch", _invert_cumulative_demand().alias("progress")
        )
    )


def _invert_cumulative_demand() -> Column:
    """Return the training progress at which a source's cumulative demand reaches ``due``.

    The weight is linear within a step, so cumulative demand is quadratic. This form of the
    quadratic formula remains valid when the slope is zero.
    """
    weights = col("weights")
    areas = col("areas")
    target_area = col("due")
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    start_weight = weights[step]
    slope = weights[step + 1] - weights[step]
    remaining_area = target_area - areas[step]
    weight_at_target = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (step + 2 * remaining_area / (start_weight + weight_at_target)) / (
        F.size(weights) - 1
    )
