"""Test model accuracy on held-out data and check downstream queries against direct scoring."""

import math
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, to_date, when

from chargeyard.forecast import PREDICTION, day_ahead, training
from chargeyard.forecast.dataset import IS_TEST, get_labelled_rows, split_by_time
from chargeyard.forecast.model import (
    BoostingParams,
    Forecaster,
    ModelStore,
    find_best_tree_count,
    fit,
)
from chargeyard.functions.clock import timestamp_ntz_literal
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.features import FEATURES, PRICE_FEATURE, TARGET
from chargeyard.plans.warehouse import open_tables
from chargeyard.queries import FORECAST_ORIGIN, forecasts
from chargeyard.queries.sql import load_sql_statements
from chargeyard.sources.files import Location
from tests.records import Network, add_file, july_time, event, station
from tests.support import assert_same_rows, values

KEY = list(SLOT_KEY)
FAST_BOOSTING = BoostingParams(trees=4)


@pytest.fixture(scope="module")
def dataset(spark, sample_warehouse):
    return open_tables(spark, sample_warehouse)["ml_training_dataset"]


@pytest.fixture(scope="module")
def trained(spark, sample_warehouse, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    model_dir = str(tmp_path_factory.mktemp("models"))
    return (
        model_dir,
        forecasts.train_forecast_model(spark, sample_warehouse, model_dir).toPandas(),
    )


@pytest.fixture(scope="module")
def model(spark, trained) -> Forecaster:
    return ModelStore(Location(spark, trained[0])).load()


@pytest.fixture(scope="module")
def run(spark, sample_warehouse, trained):
    """Return a function that runs a query on the sample warehouse with the trained model."""

    def run_query(query, **parameters) -> pd.DataFrame:
        return query(
            spark, sample_warehouse, model_dir=trained[0], **parameters
        ).toPandas()

    return run_query


@pytest.fixture(scope="module")
def scored(model, dataset) -> pd.DataFrame:
    """Return every feature row scored at its actual price and at 25 cents, newest first."""
    repriced_df = model.score(dataset.withColumn(PRICE_FEATURE, lit(0.25)), "repriced")
    joined_df = model.score(dataset).join(repriced_df.select(*KEY, "repriced"), KEY)
    return joined_df.toPandas().sort_values(SLOT, ascending=False)


def test_reloaded_model_beats_last_value_baseline_on_test_set(trained, scored, run):
    test_pdf = trained[1][[*KEY, PREDICTION]].merge(
        scored, on=KEY, suffixes=("_fresh", "")
    )
    assert (test_pdf[f"{PREDICTION}_fresh"] == test_pdf[PREDICTION]).all()
    abs_errors = (test_pdf[PREDICTION] - test_pdf[TARGET]).abs()
    relative_errors = (abs_errors / test_pdf[TARGET])[test_pdf[TARGET] > 5]
    metrics = run(forecasts.forecast_model_metrics).iloc[0]
    assert metrics.to_dict() == pytest.approx(
        {
            "train_rows": scored[TARGET].count() * 4 // 5,
            "test_rows": len(test_pdf),
            "mape_rows": len(relative_errors),
            "mae": abs_errors.mean(),
            "rmse": math.sqrt((abs_errors**2).mean()),
            "mape_pct": 100 * relative_errors.mean(),
            "baseline_rmse": math.sqrt(
                ((test_pdf.util_lag_15min - test_pdf[TARGET]) ** 2).mean()
            ),
        }
    )
    assert metrics.rmse < 0.95 * metrics.baseline_rmse


def test_training_is_independent_of_row_order(dataset):
    train_df = get_labelled_rows(dataset).withColumn(IS_TEST, lit(False))
    first, second = (
        fit(df, boosting=FAST_BOOSTING) for df in (train_df, train_df.repartition(7))
    )
    assert_same_rows(first.score(dataset), second.score(dataset), tolerance=0)


def test_model_trains_on_two_rows_with_missing_categories(dataset):
    missing_categories = {
        "station_type": lit(None).cast("string"),
        "pricing_tier": lit(""),
    }
    df = (
        get_labelled_rows(dataset)
        .orderBy(*KEY)
        .limit(3)
        .withColumns(missing_categories)
    )
    predictions = values(fit(split_by_time(df)).score(df), PREDICTION)
    assert len(predictions) == 3 and all(map(math.isfinite, predictions))


def test_unseen_categories_and_missing_values_are_scored(model, dataset):
    overrides = {
        "station_type": lit("airship_dock"),
        "pricing_tier": lit(None).cast("string"),
        "max_capacity_kw": lit(math.nan),
    }
    predictions = values(
        model.score(dataset.limit(5).withColumns(overrides)), PREDICTION
    )
    assert len(predictions) == 5 and all(map(math.isfinite, predictions))


def test_train_test_split_can_fall_within_a_slot(spark, dataset):
    single_slot_df = dataset.select(
        "station_id", timestamp_ntz_literal(july_time("00:00")).alias(SLOT)
    ).distinct()
    test_flags = values(split_by_time(single_slot_df).orderBy("station_id"), IS_TEST)
    assert (
        test_flags == sorted(test_flags)
        and test_flags.count(False) == len(test_flags) * 4 // 5
    )


def test_station_predictions_and_price_scenarios_match_direct_scoring(scored, run):
    recent_by_station = scored.groupby("station_id").head(96).groupby("station_id")
    predicted = run(forecasts.predict_station_utilization).set_index("station_id")
    simulated = run(forecasts.simulate_price).set_index("station_id")
    curve = run(forecasts.price_response_curve).set_index(["station_id", "price_cents"])
    assert (
        len(predicted) == len(simulated) == len(curve) / 51 == recent_by_station.ngroups
    )
    for station_id, group in recent_by_station:
        current = group[PREDICTION].mean()
        proposed = group.repriced.mean()
        assert list(predicted.predictions[station_id]) == pytest.approx(
            list(group[PREDICTION]), abs=0.005
        )
        assert predicted.first_slot[station_id] == group[SLOT].min()
        actual = list(simulated.loc[station_id])
        expected = [0.25, len(group), current, proposed, proposed - current]
        assert actual == pytest.approx(expected, abs=0.005)
        assert actual[1:] == list(curve.loc[station_id, 25])
        assert actual[2] == predicted.avg_predicted_utilization[station_id]
    single_station = run(
        forecasts.simulate_price, station_id=simulated.index[0]
    ).set_index("station_id")
    assert single_station.equals(simulated.head(1))


def test_whatif_series_changes_only_price(scored, run):
    series = run(forecasts.price_whatif_series).merge(scored, on=KEY, validate="1:1")
    assert len(series) == len(scored)
    assert (series.current_price == series[PRICE_FEATURE]).all()
    assert (series.baseline_prediction == series[PREDICTION]).all()
    assert (series.whatif_prediction == series.repriced).all()


def test_prediction_intervals_cover_most_targets_and_logging_is_idempotent(
    spark, scored, run, tmp_path
):
    for run_id in ("monday", "monday", "tuesday"):
        logged = run(
            forecasts.write_predictions, output_dir=str(tmp_path), run_id=run_id
        )
    assert open_tables(spark, str(tmp_path))["fact_predictions_raw"].count() == 2 * len(
        logged
    )
    assert (
        logged[PREDICTION]
        .between(logged.prediction_lower_80, logged.prediction_upper_80)
        .all()
    )
    targets = scored[[*KEY, TARGET]].dropna()
    labelled = logged.rename(columns={"prediction_timestamp": SLOT}).merge(targets)
    in_interval = labelled[TARGET].between(
        labelled.prediction_lower_80, labelled.prediction_upper_80
    )
    assert 0.7 < in_interval.mean() < 0.9


def test_feature_importance_ranks_15min_lag_first(run):
    ranking = run(forecasts.feature_importance)
    assert sorted(ranking.feature) == sorted(FEATURES)
    assert list(ranking.importance_rank) == list(range(1, 27))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.feature[0] == "util_lag_15min"
    assert (ranking.is_spatial.sum(), ranking.in_top_15.sum()) == (8, 15)


def test_attributions_sum_to_prediction(trained, run):
    attributions = run(forecasts.feature_attributions)
    assert len(attributions) == 500 * 26 and attributions.base_value.nunique() == 1
    totals = attributions.groupby(
        [*KEY, "base_value", "prediction"], as_index=False
    ).contribution.sum()
    totals = totals.merge(trained[1], on=KEY)
    assert len(totals) == 500 and (totals.prediction == totals[PREDICTION]).all()
    assert list(totals.base_value + totals.contribution) == pytest.approx(
        list(totals.prediction)
    )
    assert run(forecasts.attribution_summary).feature[0] == FEATURES[0]


def test_early_stopping_keeps_trees_up_to_best_iteration(spark, dataset, tmp_path):
    assert find_best_tree_count([5, 4, 6, 6, 3, 9], patience=3) == 5
    assert find_best_tree_count([5, 4, 6, 4, 3, 9], patience=2) == 2
    split_df = split_by_time(get_labelled_rows(dataset))
    overfit_params = BoostingParams(trees=12, learning_rate=0.7, least_gain=None)
    full_model = fit(split_df, boosting=overfit_params)
    test_df = split_df.where(IS_TEST)
    errors = full_model.trees.evaluateEachIteration(
        full_model.vectorize(test_df), "absolute"
    )
    store = ModelStore(Location(spark, tmp_path))
    store.save(fit(split_df, boosting=replace(overfit_params, patience=2)))
    best_model = store.load()
    assert best_model.trees.getNumTrees == find_best_tree_count(errors, patience=2) < 12
    mae = (
        best_model.score(test_df)
        .agg(avg(F.abs(col(TARGET) - col(PREDICTION))))
        .first()[0]
    )
    assert mae == pytest.approx(errors[best_model.trees.getNumTrees - 1])


def test_predictions_are_logged_once_per_input_snapshot(spark, tmp_path, monkeypatch):
    def make_readings(day: int) -> list[dict]:
        return [
            event(july_time(f"{hour:02d}:00", day), power=hour) for hour in range(20)
        ]

    raw_dir = Network(make_readings(1), [station("A")]).write(tmp_path / "raw")
    output_dir = tmp_path / "out"

    def write_and_count_predictions(day: int) -> int:
        monkeypatch.setattr(forecasts, "utc_now", lambda: july_time("02:00", day))
        monkeypatch.setattr(
            forecasts, "application_folder", lambda _: str(tmp_path / f"app{day}")
        )
        forecasts.write_predictions(spark, raw_dir, str(output_dir))
        return open_tables(spark, str(output_dir))["fact_predictions_raw"].count()

    assert write_and_count_predictions(2) == write_and_count_predictions(3) == 16
    add_file(raw_dir, "raw_charger_sessions", make_readings(3))
    assert write_and_count_predictions(4) == 16 + 36


def test_backtest_beats_last_value_baseline(spark, sample_warehouse):
    (day_metrics,) = forecasts.forecast_backtest(
        spark, sample_warehouse, days=1
    ).collect()
    assert day_metrics.rmse < day_metrics.baseline_rmse


def test_day_ahead_forecast_predicts_daily_overload_and_uses_old_history(spark):
    evenings = [
        july_time(f"18:{minute:02d}", day)
        for day in range(1, 31)
        for minute in (0, 15, 30, 45)
    ]
    events = [event(time, station="busy", power=100) for time in evenings]
    events += [
        event(july_time(f"{day % 24:02d}:00", day), station="calm")
        for day in range(1, 30)
    ]
    events.append(
        event(FORECAST_ORIGIN - timedelta(weeks=5), station="dormant", power=50)
    )
    tables = Network(
        events, [station(name) for name in ("busy", "calm", "dormant")]
    ).tables(spark)
    slots_df = tables.reusable("station_utilization")
    forecast_df = day_ahead.forecast_day_ahead(
        slots_df, tables["dim_station"], FORECAST_ORIGIN
    )
    assert max(values(forecast_df.where("station_id = 'dormant'"), PREDICTION)) > 0
    metrics = (
        day_ahead.evaluate_day_ahead_forecast(forecast_df, slots_df)
        .where("scope = 'day'")
        .first()
    )
    assert (
        metrics.overloaded_slots,
        metrics.overload_precision,
        metrics.overload_recall,
    ) == (4, 1, 1)


def test_ablation_compares_two_models_on_same_split(spark, sample_warehouse):
    ablation_df = forecasts.spatial_feature_ablation(spark, sample_warehouse)
    full, ablated = ablation_df.orderBy("variant").collect()
    assert (full.feature_count, ablated.feature_count, ablated.mape_gain_points) == (
        26,
        18,
        0,
    )
    assert (full.train_rows, full.test_rows) == (ablated.train_rows, ablated.test_rows)
    assert full.mape_gain_points == ablated.mape_pct - full.mape_pct
    assert max(full.rmse, ablated.rmse) < full.baseline_rmse


def test_backtest_does_not_leak_future_data(dataset, scored):
    days = scored.dropna(subset=TARGET)[SLOT].dt.date
    corrupted_target = when(to_date(SLOT) == days.max(), col(TARGET) * -9).otherwise(
        col(TARGET)
    )
    clean_metrics, corrupted_metrics = (
        training.backtest(df, 2, FAST_BOOSTING).orderBy("test_date").collect()
        for df in (dataset, dataset.withColumn(TARGET, corrupted_target))
    )
    assert [row.test_date for row in clean_metrics] == sorted(set(days))[-2:]
    for row in clean_metrics:
        assert row.train_rows == sum(days < row.test_date)
        assert row.test_rows == sum(days == row.test_date)
    assert clean_metrics[0].rmse == pytest.approx(corrupted_metrics[0].rmse)
    assert clean_metrics[1].rmse < corrupted_metrics[1].rmse


def test_day_ahead_forecast_beats_all_idle_baseline_without_leakage(
    spark, sample_warehouse
):
    tables = open_tables(spark, sample_warehouse)
    history_df = tables["station_utilization"].where(
        to_date(SLOT) < FORECAST_ORIGIN.date()
    )
    forecast = forecasts.day_ahead_forecast(spark, sample_warehouse).toArrow()
    history_only_forecast_df = day_ahead.forecast_day_ahead(
        history_df, tables["dim_station"], FORECAST_ORIGIN
    )
    assert_same_rows(forecast, history_only_forecast_df, tolerance=0)
    station_count = (
        history_df.dropna(subset="utilization_pct")
        .select("station_id")
        .distinct()
        .count()
    )
    assert forecast.num_rows == 96 * station_count
    assert all(0 <= value <= 100 for value in forecast[PREDICTION].to_pylist())
    metrics = (
        forecasts.day_ahead_accuracy(spark, sample_warehouse)
        .where("scope = 'day'")
        .first()
    )
    assert metrics.rmse < 0.95 * metrics.all_idle_rmse
