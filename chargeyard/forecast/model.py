"""Gradient-boosted tree forecasting model and its versioned model store."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit

from chargeyard.forecast import PREDICTION
from chargeyard.forecast.dataset import IS_TEST, clean_features
from chargeyard.models import SLOT_KEY
from chargeyard.models.features import CATEGORICAL_FEATURES, FEATURES, TARGET
from chargeyard.sources.files import Journal, Location
from chargeyard.sources.scratch import checkpoint

FEATURE_VECTOR_COLUMN = "_features"

# Each level of each tree runs a Spark job, so use large tasks to limit scheduling overhead.
ROWS_PER_TASK = 50_000
# Spark caches a task's rows as one block, at about 200 bytes per row.
MOST_ROWS_PER_TASK = 1_000_000

_CATEGORY_INDEX_COLUMNS = {name: f"_{name}_code" for name in CATEGORICAL_FEATURES}
_METADATA_FIELDS = ("version", "features", "metrics", "interval")


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 64
    leaf_rows: int = 20
    # Stop at the first tree that reduces the holdout squared error by less than this fraction.
    # None trains all the trees.
    least_gain: float | None = 1e-4
    # Overrides least_gain: stop after this many trees without a lower holdout MAE, and keep the
    # best iteration.
    patience: int | None = None
    seed: int = 42


@dataclass(frozen=True)
class Forecaster:
    """A fitted pipeline and its metadata.

    If there was no training data, the pipeline is None and scoring returns no rows.
    """

    pipeline: PipelineModel | None = None
    features: Sequence[str] = FEATURES
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    # Offsets added to a prediction to get the lower and upper bounds of its 80% interval.
    interval: Sequence[float] = (0.0, 0.0)
    version: str = ""
    folder: str = ""

    @property
    def is_trained(self) -> bool:
        return self.pipeline is not None

    @property
    def trees(self) -> GBTRegressionModel:
        return self.pipeline.stages[-1]

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Clean the features and add the feature vector column."""
        return PipelineModel(self.pipeline.stages[:-1]).transform(clean_features(rows))

    def score(self, rows: DataFrame, name: str = PREDICTION) -> DataFrame:
        """Return the cleaned rows with the prediction in column ``name``."""
        if not self.is_trained:
            return (
                clean_features(rows).limit(0).withColumn(name, lit(None).cast("double"))
            )
        scored_df = self.trees.transform(self.vectorize(rows))
        return scored_df.select(*rows.columns, prediction_as(name))


def prediction_as(name: str) -> Column:
    """Alias the prediction column, replacing the ML attribute metadata that Spark attaches."""
    return col("_prediction").alias(
        name, metadata={"comment": "predicted utilization in %"}
    )


def _build_category_indexer(
    rows: DataFrame, name: str, max_categories: int
) -> StringIndexerModel:
    """Build an indexer for a feature's most frequent categories; the rest share one extra index.

    Each feature has its own indexer because PySpark pads label lists of unequal length with nulls.
    """
    top_categories = (
        rows.groupBy(name)
        .count()
        .dropna()
        .orderBy(desc("count"), name)
        .take(max_categories)
    )
    return StringIndexerModel.from_labels(
        sorted(value for value, _ in top_categories) or [""],
        inputCol=name,
        outputCol=_CATEGORY_INDEX_COLUMNS[name],
        handleInvalid="keep",
    )


def choose_training_task_count(rows: int, cores: int) -> int:
    """Choose a task count that runs in as few waves as memory allows.

    For each level of each tree, every task shuffles one histogram per node and reports to the
    driver. Histogram size is independent of row count, so more tasks than cores only add overhead.
    """
    waves = math.ceil(rows / (cores * MOST_ROWS_PER_TASK))
    return min(math.ceil(rows / ROWS_PER_TASK), waves * cores)


def fits_in_one_wave(rows: int, cores: int) -> bool:
    """Return whether this many training rows can be cached with one task per core."""
    return rows <= cores * MOST_ROWS_PER_TASK


def find_best_tree_count(errors: Sequence[float], patience: int) -> int:
    """Return the lowest-error tree count, stopping after ``patience`` trees without improvement."""
    best_index = 0
    for index, error in enumerate(errors):
        if index - best_index <= patience and error < errors[best_index]:
            best_index = index
    return best_index + 1


def _truncate_ensemble(
    spark: SparkSession, model: GBTRegressionModel, count: int
) -> GBTRegressionModel:
    """Keep the first ``count`` trees, using a public JVM constructor not exposed in PySpark."""
    java_model = model._java_obj
    java_class = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    truncated = java_class(
        model.uid, java_model.trees()[:count], java_model.treeWeights()[:count]
    )
    truncated.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(
        model.getPredictionCol()
    )
    return GBTRegressionModel._from_java(truncated)


def _fit_with_early_stopping(
    estimator: GBTRegressor,
    rows: DataFrame,
    boosting: BoostingParams,
    expected_trees: int,
) -> GBTRegressionModel:
    """Refit with more trees until early stopping triggers or the tree limit is reached.

    Spark supports neither patience nor warm starts, but with a fixed seed a longer fit begins with
    the same trees as a shorter one.
    """
    num_trees, best_count = 0, 1
    initial_trees = math.ceil(1.25 * expected_trees) + 2 * boosting.patience
    while num_trees < min(best_count + boosting.patience, boosting.trees):
        num_trees = min(
            2 * (best_count + boosting.patience) if num_trees else initial_trees,
            boosting.trees,
        )
        model = estimator.setMaxIter(num_trees).fit(rows.filter(~col(IS_TEST)))
        errors = model.evaluateEachIteration(rows.filter(IS_TEST), "absolute")
        best_count = find_best_tree_count(errors, boosting.patience)
    return _truncate_ensemble(rows.sparkSession, model, best_count)


def fit(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    boosting: BoostingParams = BoostingParams(),
    expected_trees: int = 1,
) -> Forecaster:
    """Fit a forecaster on the cleaned rows where ``is_test`` is false.

    Test rows are used only for early stopping; without any, all ``boosting.trees`` are trained. An
    accurate ``expected_trees`` avoids refits when ``patience`` is set, and never changes the model.
    """
    train_count, test_count = rows.agg(
        count_if(~col(IS_TEST)), count_if(IS_TEST)
    ).first()
    if not train_count:
        return Forecaster(features=features)
    train_df = rows.filter(~col(IS_TEST))
    indexers = [
        _build_category_indexer(train_df, name, boosting.bins - 1)
        for name in _CATEGORY_INDEX_COLUMNS
    ]
    assembler = VectorAssembler(
        inputCols=[_CATEGORY_INDEX_COLUMNS.get(name, name) for name in features],
        outputCol=FEATURE_VECTOR_COLUMN,
    )
    estimator = GBTRegressor(
        featuresCol=FEATURE_VECTOR_COLUMN,
        labelCol=TARGET,
        predictionCol="_prediction",
        lossType="squared",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(boosting.feature_share),
        maxBins=boosting.bins,
        minInstancesPerNode=boosting.leaf_rows,
        seed=boosting.seed,
    )
    num_tasks = choose_training_task_count(
        train_count, rows.sparkSession.sparkContext.defaultParallelism
    )
    # Subsampling depends on row order. Sort so the same rows and task count give the same model.
    sorted_df = rows.repartition(num_tasks, *SLOT_KEY).sortWithinPartitions(*SLOT_KEY)
    assembled_df = PipelineModel([*indexers, assembler]).transform(sorted_df)
    # Checkpoint because each fit scans its input several times before caching it.
    vectors = checkpoint(assembled_df.select(TARGET, IS_TEST, FEATURE_VECTOR_COLUMN))
    if test_count and boosting.patience:
        gbt_model = _fit_with_early_stopping(
            estimator, vectors, boosting, expected_trees
        )
    elif test_count and boosting.least_gain is not None:
        estimator.setParams(
            validationIndicatorCol=IS_TEST, validationTol=boosting.least_gain
        )
        gbt_model = estimator.fit(vectors)
    else:
        gbt_model = estimator.fit(vectors.filter(~col(IS_TEST)))
    return Forecaster(PipelineModel([*indexers, assembler, gbt_model]), features)


class ModelStore:
    """A directory of model versions. A version becomes current only after it is fully saved."""

    def __init__(self, folder: Location):
        self.folder = folder

    def save(self, model: Forecaster) -> Forecaster:
        """Save the model, including its feature order and category indexers, as a new version."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        saved = replace(model, version=version, folder=(self.folder / version).path)
        saved.pipeline.save(saved.folder)
        metadata = {name: getattr(saved, name) for name in _METADATA_FIELDS}
        self._journal().add(metadata | {"trees": saved.trees.getNumTrees})
        return saved

    def load(self) -> Forecaster:
        """Load the current version, or return an untrained model if none has been saved."""
        if not (entry := self._journal().latest):
            return Forecaster()
        metadata = {name: entry[name] for name in _METADATA_FIELDS}
        folder = (self.folder / metadata["version"]).path
        return Forecaster(PipelineModel.load(folder), folder=folder, **metadata)

    @property
    def has_model(self) -> bool:
        return bool(self._journal().latest)

    @property
    def expected_trees(self) -> int:
        """The current version's tree count, used as an estimate for the next version."""
        return self._journal().latest.get("trees", 1)

    def _journal(self) -> Journal:
        return Journal(self.folder / "_versions")
