"""Day-ahead utilization forecast for each station and slot.

The boosted model needs the previous slot and the neighbors' current load, which are unavailable a
day ahead, and its training data contains no idle slots. This forecast uses a seasonal profile
instead: a station's exponentially weighted mean by hour and day type over its full history, with
idle slots counted as 0. The mean is shrunk toward a prior, the station's overall level times the
daily shape of its station type. Shrinkage is strong where the station's history before the forecast
origin has high variance, and weak where it has low variance.

Because the forecast is a mean, it exceeds the overload threshold only where overloads are routine.
It does not predict sporadic overloads, as ``evaluate_day_ahead_forecast`` shows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    pmod,
    rint,
    struct,
    try_divide,
    when,
)

from chargeyard.forecast import PREDICTION
from chargeyard.forecast.accuracy import build_error_aggregates
from chargeyard.functions.clock import (
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    add_minutes,
    calendar_columns,
    interval_index,
    timestamp_ntz_literal,
)
from chargeyard.functions.numbers import stable_sum, zero_if_null
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.enrichment import with_station
from chargeyard.operators.subtotals import aggregate_by_scope
from chargeyard.sources.scratch import materialize

OVERLOAD_THRESHOLD_PCT = 80
HALF_LIFE_DAYS = 56

_SEASON_KEY = ["hour_of_day", "is_weekend"]
_HOURS = 24


def _day_type_weight() -> Column:
    return when(col("is_weekend"), 2 / 7).otherwise(5 / 7)


def _aggregate_seasonal_load(
    utilization: DataFrame, stations: DataFrame, origin: datetime, decay: float
) -> DataFrame:
    """Compute decay-weighted sums of hourly load and squared load per station and season."""
    age = floor(
        (interval_index(timestamp_ntz_literal(origin)) - interval_index(SLOT) - 1)
        / SLOTS_PER_DAY
    )
    weighted_load = F.pow(decay, "age") * col("load")
    seasonal_load = (
        utilization.filter(
            (col(SLOT) < timestamp_ntz_literal(origin))
            & col("utilization_pct").isNotNull()
        )
        .groupBy("station_id", *_SEASON_KEY, age.alias("age"))
        .agg(
            (stable_sum(greatest("utilization_pct", lit(0.0))) / SLOTS_PER_HOUR).alias(
                "load"
            )
        )
        .groupBy("station_id", *_SEASON_KEY)
        .agg(
            stable_sum(weighted_load).alias("load"),
            stable_sum(weighted_load * col("load")).alias("squares"),
            F.max("age").alias("age"),
        )
    )
    return with_station(seasonal_load, stations, "station_type").fillna(
        {"station_type": ""}
    )


def _build_load_profiles(seasonal_load: DataFrame, decay: float) -> DataFrame:
    """Estimate the expected load for every station and season."""
    effective_days = (1 - F.pow(decay, F.max("age") + 1)) / (1 - decay)
    levels = seasonal_load.groupBy("station_id", "station_type").agg(
        effective_days.alias("days"),
        (stable_sum("load") / (effective_days * _HOURS)).alias("level"),
    )
    station_type_mean = F.sum("load").over(Window.partitionBy("station_type")) / _HOURS
    shape = try_divide(col("load") / _day_type_weight(), station_type_mean)
    shapes = (
        seasonal_load.groupBy("station_type", *_SEASON_KEY)
        .agg(rint(stable_sum("load") * 1024).alias("load"))
        .select("station_type", *_SEASON_KEY, shape.alias("shape"))
    )

    sample_size = greatest(col("days") * _day_type_weight(), lit(1.0))
    mean = zero_if_null("load") / sample_size
    prior = col("level") * zero_if_null("shape")
    variance = greatest(zero_if_null("squares") / sample_size - mean * mean, lit(0.0))
    # Add an idle-or-full pseudo-observation so that a few similar days are not given too much weight.
    pseudo_variance = greatest(prior * (100 - prior), lit(1.0))
    noise_variance = (variance + pseudo_variance / sample_size) / sample_size
    station_window = (
        Window.partitionBy("station_id")
        .orderBy(*_SEASON_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # The station's variance around the prior that sampling noise does not explain.
    signal_variance = avg(F.pow(col("own") - col("prior"), 2) - col("noise")).over(
        station_window
    )
    station_weight = 1 - col("noise") / (
        greatest(signal_variance, lit(0.0)) + col("noise")
    )
    expected_load = least(
        col("prior") + station_weight * (col("own") - col("prior")), lit(100.0)
    )
    return (
        levels.withColumn("hour_of_day", explode(lit(list(range(_HOURS)))))
        .withColumn("is_weekend", explode(lit([False, True])))
        .join(shapes, ["station_type", *_SEASON_KEY], "left")
        .join(seasonal_load.drop("station_type"), ["station_id", *_SEASON_KEY], "left")
        .withColumns({"own": mean, "prior": prior, "noise": noise_variance})
        .select("station_id", *_SEASON_KEY, expected_load.alias(PREDICTION))
    )


def forecast_day_ahead(
    utilization: DataFrame,
    stations: DataFrame,
    origin: datetime,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast the 96 slots starting at ``origin``, using only earlier slots."""
    if origin.minute % SLOT_MINUTES or origin.second or origin.microsecond:
        raise ValueError(f"{origin} is not the start of a slot")
    decay = 0.5 ** (1 / half_life_days)
    profiles = _build_load_profiles(
        materialize(_aggregate_seasonal_load(utilization, stations, origin, decay)),
        decay,
    )
    slot_of_day = col("hour_of_day") * SLOTS_PER_HOUR + col("quarter")
    origin_slot = (origin.hour * 60 + origin.minute) // SLOT_MINUTES
    return (
        profiles.withColumn("quarter", explode(lit(list(range(SLOTS_PER_HOUR)))))
        .withColumn("horizon", pmod(slot_of_day - origin_slot, SLOTS_PER_DAY) + 1)
        .withColumn(
            SLOT,
            add_minutes(
                timestamp_ntz_literal(origin), (col("horizon") - 1) * SLOT_MINUTES
            ),
        )
        .filter(col("is_weekend") == calendar_columns(SLOT)["is_weekend"])
        .select(*SLOT_KEY, "horizon", PREDICTION)
        .withColumn("is_overloaded", col(PREDICTION) > OVERLOAD_THRESHOLD_PCT)
    )


def evaluate_day_ahead_forecast(
    forecast: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute a past forecast's accuracy per hour and overall, alongside an all-zero baseline.

    Missing slots count as idle. Slots with null utilization are excluded.
    """
    actuals = utilization.select(*SLOT_KEY, struct("utilization_pct").alias("reported"))
    actual = when(col("reported").isNull(), 0.0).otherwise(
        col("reported.utilization_pct")
    )
    joined_df = forecast.join(actuals, list(SLOT_KEY), "left").withColumns(
        {"actual": actual, "idle": lit(0.0), "hour_of_day": hour(SLOT)}
    )
    errors = build_error_aggregates(PREDICTION, "actual")
    predicted_overload = col("is_overloaded")
    actual_overload = col("actual") > OVERLOAD_THRESHOLD_PCT
    true_positives = count_if(predicted_overload & actual_overload)
    predicted_positives = count_if(predicted_overload & actual_overload.isNotNull())
    metrics = [
        count("actual").alias("compared_slots"),
        errors["mae"].alias("mae"),
        errors["rmse"].alias("rmse"),
        build_error_aggregates("idle", "actual")["rmse"].alias("all_idle_rmse"),
        count_if(actual_overload).alias("overloaded_slots"),
        try_divide(true_positives, predicted_positives).alias("overload_precision"),
        try_divide(true_positives, count_if(actual_overload)).alias("overload_recall"),
    ]
    return aggregate_by_scope(joined_df, {"hour": ["hour_of_day"], "day": []}, metrics)
