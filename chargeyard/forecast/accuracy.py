"""Forecast accuracy metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from chargeyard.forecast import PREDICTION
from chargeyard.forecast.dataset import IS_TEST
from chargeyard.functions.numbers import is_finite
from chargeyard.models import SLOT_KEY
from chargeyard.models.features import TARGET
from chargeyard.operators.latest import keep_top_n_per_group

# Percentage errors are unstable near zero, so MAPE only includes actuals above this threshold.
MAPE_FLOOR_PCT = 5

# Features that also serve as naive forecasts. The first is the baseline a model must beat.
BASELINES = (
    "util_lag_15min",
    "util_lag_1h",
    "util_lag_1d",
    "util_lag_1w",
    "rolling_24h_avg_util",
    "rolling_7d_avg_util",
)

_FORECAST_KEY = ["station_id", "prediction_timestamp"]


def build_error_aggregates(forecast_col: str, actual_col: str) -> dict[str, Column]:
    """Build aggregate expressions for MAE, RMSE, MAPE and the MAPE row count."""
    abs_error = F.abs(col(forecast_col) - col(actual_col))
    actual = col(actual_col)
    relative_error = when(actual > MAPE_FLOOR_PCT, try_divide(abs_error, actual))
    return {
        "mae": avg(abs_error),
        "rmse": sqrt(avg(abs_error * abs_error)),
        "mape_rows": count(relative_error),
        "mape_pct": avg(relative_error) * 100,
    }


def build_holdout_aggregates() -> list[Column]:
    """Build row count and error aggregates over scored test rows and placeholder training rows."""
    errors = build_error_aggregates(PREDICTION, TARGET)
    return [
        count_if(~col(IS_TEST)).alias("train_rows"),
        count_if(IS_TEST).alias("test_rows"),
        *[
            errors[name].alias(name)
            for name in ("mape_rows", "mae", "rmse", "mape_pct")
        ],
        build_error_aggregates(BASELINES[0], TARGET)["rmse"].alias("baseline_rmse"),
    ]


def compute_holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of ``build_holdout_aggregates``, or no rows if the training set is empty."""
    return scored_df.agg(*build_holdout_aggregates()).filter("train_rows > 0")


def compute_baseline_metrics(test_df: DataFrame) -> DataFrame:
    """Compute error metrics for each lag and rolling mean baseline in a single pass."""
    metric_structs = [
        struct(
            lit(baseline).alias("baseline"),
            count("*").alias("test_rows"),
            *[
                expr.alias(name)
                for name, expr in build_error_aggregates(baseline, TARGET).items()
            ],
        )
        for baseline in BASELINES
    ]
    return test_df.agg(array(*metric_structs).alias("results")).select(
        inline("results")
    )


def _join_actuals(forecasts: DataFrame, utilization: DataFrame) -> DataFrame:
    actuals = utilization.select(*SLOT_KEY, "utilization_pct").toDF(
        *_FORECAST_KEY, "actual"
    )
    return forecasts.join(actuals.dropna(subset="actual"), _FORECAST_KEY)


def join_latest_forecasts_to_actuals(
    forecasts: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Join the latest finite forecast for each station and slot to the ``actual`` utilization."""
    valid_df = forecasts.filter(is_finite(PREDICTION))
    latest_df = keep_top_n_per_group(
        valid_df, _FORECAST_KEY, ["predicted_at", PREDICTION]
    )
    return _join_actuals(
        latest_df.select(*_FORECAST_KEY, "predicted_at", PREDICTION), utilization
    )


def compute_accuracy_by_station(
    forecasts: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute error metrics for each station's logged forecasts."""
    errors = build_error_aggregates(PREDICTION, "actual")
    return (
        join_latest_forecasts_to_actuals(forecasts, utilization)
        .groupBy("station_id")
        .agg(
            count("*").alias("compared_slots"),
            avg(PREDICTION).alias("avg_predicted"),
            avg("actual").alias("avg_actual"),
            *[errors[name].alias(name) for name in ("mae", "rmse", "mape_pct")],
        )
    )


def compute_interval_coverage(
    forecasts: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute MAE and 80% prediction interval coverage for each model version."""
    lower = col("prediction_lower_80")
    upper = col("prediction_upper_80")
    has_interval = is_finite(lower) & is_finite(upper) & (lower <= upper)
    covered_pct = when(
        has_interval, col("actual").between(lower, upper).cast("int") * 100
    )
    metadata_cols = ("model_version", "predicted_at")
    predictions = forecasts.select(
        *_FORECAST_KEY, PREDICTION, lower, upper, *metadata_cols
    )
    return (
        _join_actuals(predictions.filter(is_finite(PREDICTION)).distinct(), utilization)
        .groupBy("model_version")
        .agg(
            count("*").alias("compared_rows"),
            build_error_aggregates(PREDICTION, "actual")["mae"].alias("mae"),
            count(covered_pct).alias("interval_rows"),
            avg(covered_pct).alias("coverage_pct"),
            avg(when(has_interval, upper - lower)).alias("avg_interval_width"),
        )
    )
