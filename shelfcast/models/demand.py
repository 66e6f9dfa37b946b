"""Global demand model: a single gradient-boosted tree regressor for all series."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from shelfcast.models.layout import build_feature_vector, repartition_for_training
from shelfcast.operators.splits import SEED, TRAIN_SHARE, cutoff_week
from shelfcast.operators.weeks import distinct_weeks
from shelfcast.schemas import MODEL_INPUTS, SERIES
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import enable_checkpoints
from shelfcast.sources.versions import Versions


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. MLlib has no max-leaves setting; depth 5 allows up to 32 leaves."""

    trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    input_fraction: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = SEED


# MLlib gives the first tree full weight, so a few trees already come close to the full model.
QUICK_NUM_TREES = 12

# Each level of each tree runs a job with an all-to-all shuffle of histograms.
# With hundreds of small tasks, that shuffle costs more than reading the rows.
BOOSTING_TASKS = 24
# Checkpoints write every row's error, so take them only often enough to limit lineage depth.
TREES_PER_CHECKPOINT = 25


@dataclass(frozen=True)
class DemandModel:
    """A fitted regressor with its ordered feature names and model card (training metadata).

    The regressor can be any transformer that adds ``prediction`` from a ``features`` vector.
    """

    regressor: Transformer
    inputs: Sequence[str] = tuple(MODEL_INPUTS)
    card: Mapping[str, Any] = field(default_factory=dict)

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        overrides: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the unclipped predicted units as ``output_col``.

        Features are looked up by name in ``overrides``, then in ``df``. Nulls are treated as 0.
        """
        overrides = overrides or {}
        missing = [
            name
            for name in self.inputs
            if name not in overrides and name not in df.columns
        ]
        if missing:
            raise ValueError(f"The rows lack the model inputs {missing}")
        vector = build_feature_vector(
            [overrides.get(name, name) for name in self.inputs]
        )
        scored = self.regressor.transform(df.select("*", vector))
        return scored.withColumn(output_col, col("prediction")).drop(
            "features", "prediction"
        )

    def unseen_rows(self, features: DataFrame) -> DataFrame:
        """Return all labelled rows after the training cutoff, including any added since."""
        return filter_labelled_rows(features, self.card["max_train_week"], None)


@dataclass(frozen=True)
class TrainingSet:
    """Labels and features of all labelled rows through ``last_week``, partitioned for training."""

    rows: DataFrame
    row_count: int
    last_week: int


def filter_labelled_rows(
    features: DataFrame, after_week: int | None, last_week: int | None
) -> DataFrame:
    """Return rows with non-null units in ``(after_week, last_week]``. None means unbounded."""
    df = features.filter(col("units_sold").isNotNull())
    if after_week is not None:
        df = df.filter(col("wm_yr_wk") > after_week)
    if last_week is not None:
        df = df.filter(col("wm_yr_wk") <= last_week)
    return df


def last_training_week(features: DataFrame) -> int:
    """Return the cutoff week for the train/test split."""
    cutoff = cutoff_week(distinct_weeks(features), TRAIN_SHARE)
    if cutoff is None:
        raise ValueError("Training needs features for at least two weeks")
    return cutoff


def fit_demand_model(
    features: DataFrame, last_week: int, settings: TreeSettings
) -> DemandModel:
    """Fit a distributed GBT model to ``units_sold`` through ``last_week``, using squared error."""
    with prepare_training_set(features, last_week) as training_set:
        return fit_trees(training_set, settings)


@contextmanager
def prepare_training_set(features: DataFrame, last_week: int) -> Iterator[TrainingSet]:
    """Repartition, sort and persist the training data for reuse within a ``with`` block.

    MLlib scans its input several times before building the first tree. The data is persisted to
    disk only, leaving executor memory for MLlib's own copy.
    """
    labelled_df = filter_labelled_rows(features, None, last_week)
    row_count = labelled_df.count()
    if row_count == 0:
        raise ValueError("The training weeks have no rows with known units")
    enable_checkpoints(labelled_df.sparkSession)
    partitioned_df = repartition_for_training(
        labelled_df, [*SERIES, "row_no"], row_count, BOOSTING_TASKS
    )
    train_df = partitioned_df.select("units_sold", *MODEL_INPUTS).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield TrainingSet(train_df, train_df.count(), last_week)
    finally:
        train_df.unpersist()


def fit_trees(training_set: TrainingSet, settings: TreeSettings) -> DemandModel:
    """Fit a model on the output of ``prepare_training_set``."""
    regressor = GBTRegressor(
        labelCol="units_sold",
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(float(settings.input_fraction)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed,
        checkpointInterval=TREES_PER_CHECKPOINT,
    )
    model = regressor.fit(
        training_set.rows.select("units_sold", build_feature_vector(MODEL_INPUTS))
    )
    card = {
        "settings": asdict(settings),
        "max_train_week": training_set.last_week,
        "train_rows": training_set.row_count,
    }
    return DemandModel(model, card=card)


def models_equal(left: DemandModel, right: DemandModel) -> bool:
    """Return whether two models have identical features, splits, leaves and tree weights."""
    signatures = [
        (
            tuple(model.inputs),
            model.regressor.toDebugString,
            model.regressor.treeWeights,
        )
        for model in (left, right)
    ]
    return signatures[0] == signatures[1]


def feature_importances(spark: SparkSession, model: DemandModel) -> DataFrame:
    """Return normalized gain-based feature importances, ranked in descending order."""
    importances = zip(
        model.inputs, model.regressor.featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [
        struct(lit(name), lit(importance), lit(rank))
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    return spark.tvf.inline(array(*rows)).toDF("feature", "importance", "rank_no")


class ModelStore:
    """Versioned storage for demand models. A failed save leaves the previous version in use."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._versions = Versions(folder)

    def exists(self) -> bool:
        """Return whether a model has been saved."""
        return self._versions.latest() > 0

    def save(self, model: DemandModel) -> None:
        """Publish the regressor, feature order and model card as a new version."""
        version = self._versions.latest() + 1
        name = self._versions.new_data_name()
        model.regressor.save(self._versions.data_path(name))
        manifest = {
            "trees": name,
            "inputs": list(model.inputs),
            "card": dict(model.card),
        }
        self._versions.publish(version, manifest)

    def load(self) -> DemandModel:
        """Load the latest model version."""
        if not self.exists():
            raise FileNotFoundError(
                f"No demand model is saved at {self.folder.path}; run demand_model_train first"
            )
        manifest = self._versions.read(self._versions.latest())
        regressor = GBTRegressionModel.load(self._versions.data_path(manifest["trees"]))
        return DemandModel(regressor, tuple(manifest["inputs"]), manifest["card"])
