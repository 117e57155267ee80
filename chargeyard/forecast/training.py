"""Model training, feature ablation and backtesting."""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, percentile_approx, to_date

from chargeyard.forecast import PREDICTION
from chargeyard.forecast.accuracy import (
    build_holdout_aggregates,
    compute_holdout_metrics,
)
from chargeyard.forecast.dataset import IS_TEST, get_labelled_rows, split_by_time
from chargeyard.forecast.model import (
    BoostingParams,
    Forecaster,
    ModelStore,
    fit,
    fits_in_one_wave,
)
from chargeyard.models import SLOT
from chargeyard.models.features import FEATURES, SPATIAL_FEATURES, TARGET
from chargeyard.plans.steps import run_each
from chargeyard.sources.literals import create_local_df

log = logging.getLogger(__name__)

BACKTEST_DAYS = 3

_BACKTEST_SCHEMA = """
    test_date date, train_rows bigint, test_rows bigint, mae double, rmse double,
    baseline_rmse double"""


def score_holdout(model: Forecaster, rows: DataFrame) -> DataFrame:
    """Score the test rows and append a placeholder for each training row so both can be counted."""
    scored_df = model.score(rows.filter(IS_TEST))
    if not model.is_trained:
        return scored_df
    return scored_df.unionByName(
        rows.filter(~col(IS_TEST)).select(IS_TEST), allowMissingColumns=True
    )


def train_and_save(
    dataset: DataFrame, store: ModelStore, boosting: BoostingParams = BoostingParams()
) -> tuple[Forecaster, DataFrame]:
    """Train on a time-based split of a stored feature table; return the model and the split rows.

    The model is saved with its holdout metrics. Its 80% prediction interval spans the 10th to the
    90th percentile of the holdout residuals.
    """
    rows = split_by_time(get_labelled_rows(dataset))
    model = fit(rows, FEATURES, boosting, store.expected_trees)
    if not model.is_trained:
        return model, rows
    residual_quantiles = percentile_approx(
        col(TARGET) - col(PREDICTION), [0.1, 0.9]
    ).alias("misses")
    metrics = (
        score_holdout(model, rows)
        .agg(*build_holdout_aggregates(), residual_quantiles)
        .first()
        .asDict()
    )
    lower, upper = metrics.pop("misses")
    model = store.save(
        replace(model, metrics=metrics, interval=(min(lower, 0.0), max(upper, 0.0)))
    )
    log.info(
        "saved model %s with %d trees: %s",
        model.version,
        model.trees.getNumTrees,
        metrics,
    )
    return model, rows


def _run_trials(
    rows: DataFrame, evaluate: Callable[[Any], DataFrame], trials: Collection
) -> DataFrame:
    """Run trials that each fit a model on ``rows`` and union their results.

    Small fits run concurrently. Large fits run sequentially: each caches its own copy of the data
    and scans it for every level of every tree, so running them together would spill to disk.
    """
    spark = rows.sparkSession
    if fits_in_one_wave(
        len(trials) * rows.count(), spark.sparkContext.defaultParallelism
    ):
        return reduce(DataFrame.union, run_each(spark, evaluate, trials))
    return reduce(DataFrame.union, map(evaluate, trials))


def run_spatial_ablation(
    dataset: DataFrame, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Compare holdout metrics with and without spatial features, on the same split and settings."""
    rows = split_by_time(get_labelled_rows(dataset))
    variants = {
        "all_features": FEATURES,
        "station_only": tuple(
            name for name in FEATURES if name not in SPATIAL_FEATURES
        ),
    }

    def evaluate(variant: str) -> DataFrame:
        scored_df = score_holdout(fit(rows, variants[variant], boosting), rows)
        feature_count = lit(len(variants[variant])).alias("feature_count")
        return compute_holdout_metrics(scored_df).select(
            lit(variant).alias("variant"), feature_count, "*"
        )

    metrics_df = _run_trials(rows, evaluate, variants).drop("mape_rows")
    results = metrics_df.collect()
    station_only_mape = next(
        (row.mape_pct for row in results if row.variant == "station_only"), None
    )
    return create_local_df(dataset.sparkSession, results, metrics_df.schema).withColumn(
        "mape_gain_points", lit(station_only_mape) - col("mape_pct")
    )


def backtest(
    dataset: DataFrame,
    days: int = BACKTEST_DAYS,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Evaluate each of the most recent days with a model trained on all preceding days.

    The tree count is tuned once, on a time-based split of the rows before the first test day, so
    test data cannot leak into early stopping.
    """
    rows = get_labelled_rows(dataset)
    day = to_date(SLOT)
    latest_days = (
        rows.select(day.alias("day")).distinct().orderBy(desc("day")).take(days + 1)
    )
    # Drop the oldest: it is either the extra day or the first day, which has no training history.
    test_days = [row.day for row in latest_days[:-1]]
    empty_df = create_local_df(dataset.sparkSession, [], _BACKTEST_SCHEMA)
    if not test_days:
        return empty_df
    tuning_model = fit(
        split_by_time(rows.filter(day < min(test_days))), FEATURES, boosting
    )
    tuned_params = replace(
        boosting, trees=tuning_model.trees.getNumTrees if tuning_model.is_trained else 1
    )

    def evaluate(test_day: date) -> DataFrame:
        fold_df = rows.filter(day <= test_day).withColumn(IS_TEST, day == test_day)
        model = fit(fold_df.filter(~col(IS_TEST)), FEATURES, tuned_params)
        metrics_df = compute_holdout_metrics(score_holdout(model, fold_df))
        return metrics_df.withColumn("test_date", lit(test_day)).select(
            empty_df.columns
        )

    return _run_trials(rows, evaluate, test_days)
