"""Queries for forecast feature preparation, training, scoring, explainability and evaluation.

``model_dir`` is the directory that models are saved to and loaded from. If it is omitted, the
warehouse's models are used, provided the nightly run has trained any. Otherwise the model is cached
until the Spark application ends or its inputs change. ``station_id`` filters a query to one station.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from chargeyard.forecast import (
    PREDICTION,
    accuracy,
    day_ahead,
    explain,
    scoring,
    training,
)
from chargeyard.forecast.dataset import IS_TEST, get_labelled_rows, split_by_time
from chargeyard.forecast.model import Forecaster, ModelStore
from chargeyard.models import SLOT_KEY, features
from chargeyard.models.features import TARGET
from chargeyard.plans.catalog import TableResolver
from chargeyard.plans.daily import model_store, prediction_table
from chargeyard.plans.warehouse import Warehouse, open_tables, utc_now
from chargeyard.queries import FORECAST_ORIGIN
from chargeyard.sources.files import Location
from chargeyard.sources.scratch import application_folder, materialize

_DATASET = "ml_training_dataset"


def _get_model_store(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelStore:
    if model_dir:
        return ModelStore(Location(spark, model_dir))
    if (warehouse_store := model_store(Warehouse(spark, data_dir))).has_model:
        return warehouse_store
    input_fingerprint = Location(spark, data_dir).fingerprint()
    return ModelStore(
        Location(spark, application_folder(spark)) / "models" / input_fingerprint
    )


def load_or_train_model(
    tables: TableResolver, data_dir: str, model_dir: str | None
) -> Forecaster:
    """Load the current model, or train and save one if none exists."""
    store = _get_model_store(tables.spark, data_dir, model_dir)
    if store.has_model:
        return store.load()
    model, _ = training.train_and_save(tables.reusable(_DATASET), store)
    return model


def _get_model_and_dataset(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    station_id: str | None = None,
) -> tuple[Forecaster, DataFrame]:
    tables = open_tables(spark, data_dir)
    model = load_or_train_model(tables, data_dir, model_dir)
    dataset = tables[_DATASET]
    if station_id is not None:
        dataset = dataset.filter(col("station_id") == station_id)
    return model, dataset


def _get_model_and_split(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[Forecaster, DataFrame]:
    dataset = open_tables(spark, data_dir).reusable(_DATASET)
    store = _get_model_store(spark, data_dir, model_dir)
    if store.has_model:
        return store.load(), split_by_time(get_labelled_rows(dataset))
    return training.train_and_save(dataset, store)


def _split_history_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the train/test split of the history features, which need no neighbor or feed data."""
    tables = open_tables(spark, data_dir)
    dataset = tables.get(_DATASET)
    if dataset is None:
        history = features.with_history_features(tables["station_utilization"])
        dataset = materialize(history.select(*SLOT_KEY, TARGET, *columns))
    return split_by_time(get_labelled_rows(dataset))


def ml_features_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: labelled rows with numeric features and missing values set to 0."""
    return get_labelled_rows(open_tables(spark, data_dir)[_DATASET])


def latest_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest 96 feature rows, used for predictions and price scenarios."""
    return scoring.recent_rows(open_tables(spark, data_dir)[_DATASET])


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of feature rows to the training set and the rest to the test set."""
    split_label = when(col(IS_TEST), "test").otherwise("train")
    return _split_history_features(spark, data_dir).select(
        *SLOT_KEY, split_label.alias("split")
    )


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and a daily mean, treating idle slots as 0."""
    return features.build_time_based_lag_features(
        open_tables(spark, data_dir)["station_utilization"]
    )


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for the lag and rolling-mean baselines."""
    split_df = _split_history_features(spark, data_dir, *accuracy.BASELINES)
    return accuracy.compute_baseline_metrics(split_df.filter(IS_TEST))


def train_forecast_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save a new model, and return its predictions for the holdout set."""
    dataset = open_tables(spark, data_dir).reusable(_DATASET)
    model, split_df = training.train_and_save(
        dataset, _get_model_store(spark, data_dir, model_dir)
    )
    return model.score(split_df.filter(IS_TEST)).select(*SLOT_KEY, TARGET, PREDICTION)


def forecast_model_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute holdout MAE, RMSE and MAPE for the model and the last-value baseline."""
    model, split_df = _get_model_and_split(spark, data_dir, model_dir)
    return accuracy.compute_holdout_metrics(training.score_holdout(model, split_df))


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log predictions with 80% intervals for every station's latest slots.

    Writes are idempotent per ``run_id``, which defaults to a hash of the scored feature rows. A
    retry therefore appends nothing, while new rows produce a new run. If a model has to be trained
    first, it is saved in ``output_dir``.
    """
    tables = open_tables(spark, data_dir)
    output = Warehouse(spark, output_dir)
    if (
        output_dir
        and not model_dir
        and not model_store(Warehouse(spark, data_dir)).has_model
    ):
        model_dir = model_store(output).folder.path
    model = load_or_train_model(tables, data_dir, model_dir)
    recent_features = materialize(scoring.recent_rows(tables[_DATASET]))
    if run_id is None:
        digest = (
            recent_features.agg(bit_xor(xxhash64(*recent_features.columns))).first()[0]
            or 0
        )
        run_id = f"rows-{digest % 2**64:016x}"
    return scoring.append_predictions(
        model, recent_features, prediction_table(output), utc_now(), run_id
    )


def predict_station_utilization(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    station_id: str | None = None,
) -> DataFrame:
    """Return each station's predictions for its latest 96 slots, with their mean."""
    return scoring.station_predictions(
        *_get_model_and_dataset(spark, data_dir, model_dir, station_id)
    )


def simulate_price(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    proposed_price: float = scoring.PROPOSED_PRICE,
    station_id: str | None = None,
) -> DataFrame:
    """Predict each station's mean utilization at current prices and at a proposed price."""
    model, dataset = _get_model_and_dataset(spark, data_dir, model_dir, station_id)
    return scoring.price_scenarios(model, dataset, [proposed_price])


def price_whatif_series(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    proposed_price: float = scoring.PROPOSED_PRICE,
    station_id: str | None = None,
) -> DataFrame:
    """Score each station's full history at the actual price and at a proposed price."""
    model, dataset = _get_model_and_dataset(spark, data_dir, model_dir, station_id)
    return scoring.price_series(model, dataset, proposed_price)


def price_response_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each station's mean utilization at prices from 10 to 60 cents."""
    return scoring.price_curve(*_get_model_and_dataset(spark, data_dir, model_dir))


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by permutation importance on the holdout set."""
    model, split_df = _get_model_and_split(spark, data_dir, model_dir)
    return explain.permutation_importance(model, split_df.filter(IS_TEST))


def feature_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute per-feature Shapley values for a sample of holdout predictions."""
    model, split_df = _get_model_and_split(spark, data_dir, model_dir)
    return explain.attributions(model, explain.sample_rows(split_df.filter(IS_TEST)))


def attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute Shapley value over the full holdout set."""
    model, split_df = _get_model_and_split(spark, data_dir, model_dir)
    return explain.attribution_summary(
        explain.attributions(model, split_df.filter(IS_TEST))
    )


def spatial_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without the neighbor features."""
    return training.run_spatial_ablation(
        open_tables(spark, data_dir).reusable(_DATASET)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, days: int = training.BACKTEST_DAYS
) -> DataFrame:
    """Backtest nightly retraining by scoring each recent day with a model trained on prior days."""
    return training.backtest(open_tables(spark, data_dir).reusable(_DATASET), days)


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast utilization per station and slot for the day starting at ``origin``."""
    tables = open_tables(spark, data_dir)
    utilization = tables["station_utilization"]
    return day_ahead.forecast_day_ahead(utilization, tables["dim_station"], origin)


def day_ahead_accuracy(
    spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Evaluate the day-ahead forecast from ``origin`` against actuals, by hour."""
    tables = open_tables(spark, data_dir)
    utilization = tables.reusable("station_utilization")
    forecast = day_ahead.forecast_day_ahead(utilization, tables["dim_station"], origin)
    return day_ahead.evaluate_day_ahead_forecast(forecast, utilization)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest logged forecast for each station and slot to the actual utilization."""
    tables = open_tables(spark, data_dir)
    return accuracy.join_latest_forecasts_to_actuals(
        tables["fact_predictions_raw"], tables["station_utilization"]
    )


def forecast_accuracy_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station error metrics for the logged forecasts."""
    tables = open_tables(spark, data_dir)
    return accuracy.compute_accuracy_by_station(
        tables["fact_predictions_raw"], tables["station_utilization"]
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and 80% prediction interval coverage of each model version."""
    tables = open_tables(spark, data_dir)
    return accuracy.compute_interval_coverage(
        tables["fact_predictions_raw"], tables["station_utilization"]
    )
