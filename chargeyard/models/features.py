"""Forecasting features from each station's own history.

Windows are partitioned by station. A station has at most 96 slots a day regardless of its event
volume, so high-traffic stations do not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from chargeyard.functions.clock import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    SLOTS_PER_WEEK,
    interval_index,
)
from chargeyard.functions.numbers import zero_if_null
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.enrichment import STATION_ATTRIBUTES, with_station
from chargeyard.models.spatial import NEIGHBOR_DEFAULTS

TARGET = "target_utilization_pct"

LAGS = {"15min": 1, "1h": SLOTS_PER_HOUR, "1d": SLOTS_PER_DAY, "1w": SLOTS_PER_WEEK}

# Maximum lookback of any feature, in rows per station.
HISTORY_ROWS = SLOTS_PER_WEEK

# Model inputs, in feature table column order.
FEATURES = (
    "util_lag_15min",
    "util_lag_1h",
    "util_lag_1d",
    "util_lag_1w",
    "rolling_24h_avg_util",
    "rolling_7d_avg_util",
    "rolling_24h_std_util",
    "nearby_avg_utilization",
    "nearby_weighted_avg_utilization",
    "nearby_station_count",
    "nearby_available_capacity_kw",
    "nearby_max_utilization",
    "cluster_saturation_pct",
    "nearest_neighbor_km",
    "isolation_score",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "max_capacity_kw",
    "total_connectors",
    "station_type",
    "pricing_tier",
    "price_per_kwh_usd",
)
SPATIAL_FEATURES = tuple(NEIGHBOR_DEFAULTS)
CATEGORICAL_FEATURES = ("station_type", "pricing_tier")
PRICE_FEATURE = "price_per_kwh_usd"


def with_history_features(slots: DataFrame) -> DataFrame:
    """Add the target, lags and rolling statistics, and drop rows that have no one-hour lag.

    Lags and rolling windows count a station's rows, not clock time, and exclude the current row.

    Spark recomputes a sliding frame for every row, so each rolling sum is calculated as the
    difference of two cumulative sums. Decimals keep that difference exact.
    """
    station_window = Window.partitionBy("station_id").orderBy(SLOT)
    value = col("_value")

    def rolling_total(agg_expr: Column, num_rows: int) -> Column:
        cumulative = agg_expr.over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        expired = agg_expr.over(
            station_window.rowsBetween(Window.unboundedPreceding, -1 - num_rows)
        )
        return cumulative - zero_if_null(expired)

    rolling_totals = {
        "_day_count": rolling_total(F.count(value), SLOTS_PER_DAY),
        "_day_sum": rolling_total(F.sum(value), SLOTS_PER_DAY),
        "_day_squares": rolling_total(F.sum(value * value), SLOTS_PER_DAY),
        "_week_count": rolling_total(F.count(value), SLOTS_PER_WEEK),
        "_week_sum": rolling_total(F.sum(value), SLOTS_PER_WEEK),
    }
    lags = {
        f"util_lag_{label}": lag("utilization_pct", offset).over(station_window)
        for label, offset in LAGS.items()
    }
    count = col("_day_count")
    total = col("_day_sum")
    variance_numerator = (count * col("_day_squares") - total * total).cast("double")
    rolling_stats = {
        "rolling_24h_avg_util": try_divide(total.cast("double"), count),
        "rolling_7d_avg_util": try_divide(
            col("_week_sum").cast("double"), "_week_count"
        ),
        "rolling_24h_std_util": sqrt(
            try_divide(variance_numerator, count * (count - 1))
        ),
    }
    return (
        slots.withColumn("_value", col("utilization_pct").try_cast("decimal(15,1)"))
        .withColumns(rolling_totals | lags)
        .withColumns(rolling_stats | {TARGET: col("utilization_pct")})
        .filter(col("util_lag_1h").isNotNull())
        .drop("_value", *rolling_totals)
    )


def ml_training_dataset(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the feature table: one row per station and slot with the target and all features."""
    enriched = with_station(with_history_features(fact), stations, *STATION_ATTRIBUTES)
    return enriched.select(*SLOT_KEY, TARGET, *FEATURES)


def build_time_based_lag_features(utilization: DataFrame) -> DataFrame:
    """Compute lags and a 24-hour mean by clock time, so that idle slots do not shift them.

    A missing slot counts as 0, unless it precedes the station's first row.
    """
    station_window = Window.partitionBy("station_id").orderBy("slot_no")
    value = col("utilization_pct")
    elapsed_slots = col("slot_no") - F.min("slot_no").over(station_window)

    def lag_by_time(offset: int) -> Column:
        lag_window = station_window.rangeBetween(-offset, -offset)
        has_row = F.count("*").over(lag_window) > 0
        return when(has_row, F.max(value).over(lag_window)).when(
            elapsed_slots >= offset, 0.0
        )

    day_window = station_window.rangeBetween(-SLOTS_PER_DAY, -1)
    valid_slot_count = least(elapsed_slots, lit(SLOTS_PER_DAY)) - count_if(
        value.isNull()
    ).over(day_window)
    day_sum_tenths = zero_if_null(F.sum(rint(value * 10)).over(day_window))
    return utilization.withColumn("slot_no", interval_index(SLOT)).select(
        *SLOT_KEY,
        value,
        *[
            lag_by_time(offset).alias(f"clock_lag_{label}")
            for label, offset in LAGS.items()
        ],
        try_divide(day_sum_tenths, valid_slot_count * 10).alias("clock_24h_avg"),
    )
