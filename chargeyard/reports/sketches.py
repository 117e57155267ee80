"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from chargeyard.functions.numbers import zero_if_null
from chargeyard.models.enrichment import with_station
from chargeyard.operators.subtotals import aggregate_by_scope

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A theta sketch retains the 2^14 smallest hashes. It is exact up to that cardinality, has a 0.8%
# standard error above it, and is unaffected by row order or duplicates.
SKETCH_SIZE_BITS = 14

_COUNTED_IDS = {
    "drivers": "user_id_hash",
    "chargers": "charger_id",
    "sessions": "session_id",
}


def _approx_quantiles(column: str, probabilities: dict[str, float]) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def daily_distincts(parsed: DataFrame) -> DataFrame:
    """Estimate distinct users, chargers and sessions per day, and overall from merged sketches."""

    def build_sketch(column: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_agg(hashed, SKETCH_SIZE_BITS)

    daily_sketches = (
        parsed.withColumn("event_date", to_date("event_timestamp"))
        .groupBy("event_date")
        .agg(
            count("event_date").alias("raw_rows"),
            *[
                build_sketch(column).alias(name)
                for name, column in _COUNTED_IDS.items()
            ],
        )
        .filter("raw_rows > 0")
    )
    measures = [
        zero_if_null(F.sum("raw_rows")).alias("raw_rows"),
        *[
            theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_BITS)).alias(name)
            for name in _COUNTED_IDS
        ],
    ]
    return aggregate_by_scope(
        daily_sketches, {"day": ["event_date"], "all": []}, measures
    )


def utilization_quantiles(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 utilization by station type and hour of day."""
    return (
        with_station(utilization, stations, "station_type")
        .groupBy("station_type", "hour_of_day")
        .agg(
            count("utilization_pct").alias("slot_rows"),
            *_approx_quantiles(
                "utilization_pct", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
            ),
        )
        .filter("slot_rows > 0")
    )


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50 and p95 session duration and energy per station."""
    return sessions.groupBy("station_id").agg(
        count("*").alias("sessions"),
        *_approx_quantiles(
            "duration_minutes", {"duration_p50": 0.5, "duration_p95": 0.95}
        ),
        *_approx_quantiles("energy_kwh", {"energy_p50": 0.5, "energy_p95": 0.95}),
    )
