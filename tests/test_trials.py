"""Test that large fits run sequentially so their cached data does not compete for memory."""

import pytest

from chargeyard.forecast import model, training
from tests.support import assert_same_rows, make_feature_rows

STUMP = model.BoostingParams(trees=1, depth=1)


def assert_large_fits_run_sequentially(run_experiment, monkeypatch) -> None:
    parallel_result = run_experiment().toArrow()
    assert parallel_result.num_rows == 2
    monkeypatch.setattr(model, "MOST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        training, "run_each", lambda *_: pytest.fail("fitted side by side")
    )
    assert_same_rows(run_experiment(), parallel_result)


def test_large_backtest_fits_days_sequentially(spark, monkeypatch):
    features_df = make_feature_rows(spark, 500)
    assert_large_fits_run_sequentially(
        lambda: training.backtest(features_df, 2, STUMP), monkeypatch
    )


def test_large_ablation_fits_variants_sequentially(spark, monkeypatch):
    features_df = make_feature_rows(spark, 500)
    assert_large_fits_run_sequentially(
        lambda: training.run_spatial_ablation(features_df, STUMP), monkeypatch
    )
