"""Test that fitting and explaining a model avoid redundant computation at any input size."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import lit

from chargeyard.forecast import model, training
from chargeyard.forecast.dataset import IS_TEST
from chargeyard.sources.files import Location
from tests.support import assert_same_rows, make_feature_rows


@pytest.fixture
def fits(monkeypatch) -> list[dict[str, int]]:
    """Record the requested tree count and the input partition count of each fit."""
    fit_calls, original_fit = [], GBTRegressor.fit

    def fit_spy(estimator, df):
        fit_calls.append(
            {"trees": estimator.getMaxIter(), "tasks": df.rdd.getNumPartitions()}
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return fit_calls


def test_large_fit_uses_one_task_per_core(spark, fits, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(model, "ROWS_PER_TASK", 5)
    features_df = make_feature_rows(spark, 20 * cores).withColumn(IS_TEST, lit(False))
    model.fit(features_df, boosting=model.BoostingParams(trees=1, depth=1))
    assert fits == [{"trees": 1, "tasks": cores}]


def test_estimator_reads_materialized_feature_vectors(spark):
    features_df = make_feature_rows(spark, 100).withColumn(IS_TEST, lit(False))
    with mock.patch.object(
        GBTRegressor, "fit", autospec=True, side_effect=GBTRegressor.fit
    ) as fit_spy:
        model.fit(features_df, boosting=model.BoostingParams(trees=1, depth=1))
    _, train_df = fit_spy.call_args.args
    plan = (
        train_df.select(model.FEATURE_VECTOR_COLUMN)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "UDF" not in plan
    nominal_attrs = train_df.schema[model.FEATURE_VECTOR_COLUMN].metadata["ml_attr"][
        "attrs"
    ]["nominal"]
    assert [len(feature["vals"]) for feature in nominal_attrs] == [3, 5]


def test_training_tasks_stay_small_enough_to_cache():
    row_counts = (1, 120_000, 4_000_000, 9_000_000)
    assert [
        model.choose_training_task_count(num_rows, cores=4) for num_rows in row_counts
    ] == [1, 3, 4, 12]


def test_retraining_starts_from_previous_tree_count(spark, fits, tmp_path):
    features_df = make_feature_rows(spark, 500)
    store = model.ModelStore(Location(spark, tmp_path))
    early_stopping_params = model.BoostingParams(trees=8, depth=1, patience=1)
    first_model, _ = training.train_and_save(features_df, store, early_stopping_params)
    second_model, _ = training.train_and_save(features_df, store, early_stopping_params)
    assert [fit["trees"] for fit in fits] == [4, 8, 8]
    assert_same_rows(
        first_model.score(features_df), second_model.score(features_df), tolerance=0
    )
