"""Anomaly detection rules that flag station time slots for operator review."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, explode, lag, lit, rint, when

from chargeyard.functions.keys import surrogate_key
from chargeyard.functions.numbers import exceeds
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.enrichment import with_station

FLAG_KEY = ("station_id", "detected_at", "anomaly_type")

# Thresholds that a slot must strictly exceed to be flagged.
BREACH_FACTOR = 1.1
SPIKE_POINTS = 40
OVERLOAD_PCT = 90
OVERLOAD_SATURATION = 0.8


class AnomalyType(NamedTuple):
    severity: str
    description: str


# Anomaly types with their operator-facing severity and description.
ANOMALIES = {
    "GHOST_SESSION": AnomalyType("WARNING", "Active sessions but zero power draw"),
    "CAPACITY_BREACH": AnomalyType("CRITICAL", "Power exceeded rated capacity"),
    "DEMAND_SPIKE": AnomalyType(
        "WARNING", "Utilization jumped 40+ points in one interval"
    ),
    "CLUSTER_OVERLOAD": AnomalyType("CRITICAL", "Station and cluster both above 90%"),
}


def _anomaly_conditions() -> dict[str, Column]:
    """Return the condition for each anomaly type.

    Comparisons are written so that floating-point error never flags a value exactly at a threshold.
    """
    power = col("total_power_kw")
    capacity = col("max_capacity_kw")
    delta_tenths = rint((col("utilization_pct") - col("previous_pct")) * 10)
    return {
        "GHOST_SESSION": (col("active_sessions") > 0) & (power == 0),
        "CAPACITY_BREACH": exceeds(power, capacity * BREACH_FACTOR),
        "DEMAND_SPIKE": delta_tenths > SPIKE_POINTS * 10,
        "CLUSTER_OVERLOAD": col("is_overloaded"),
    }


def may_overload() -> Column:
    return col("utilization_pct") > OVERLOAD_PCT


def anomaly_flags(
    utilization: DataFrame, demand: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per station, slot and triggered rule, evaluating all rules in one pass.

    Spikes are measured against the station's previous row, regardless of the time gap.
    """
    overloaded = demand.filter(
        (col("own_utilization_pct") > OVERLOAD_PCT)
        & (col("cluster_saturation_pct") > OVERLOAD_SATURATION)
    ).select(*SLOT_KEY, lit(True).alias("is_overloaded"))
    previous_pct = lag("utilization_pct").over(
        Window.partitionBy("station_id").orderBy(SLOT)
    )
    slots = utilization.join(overloaded, list(SLOT_KEY), "left")
    slots = with_station(slots, stations, "max_capacity_kw").withColumn(
        "previous_pct", previous_pct
    )

    matched_types = [
        when(condition, name) for name, condition in _anomaly_conditions().items()
    ]
    flags = slots.select(
        "station_id",
        col(SLOT).alias("detected_at"),
        explode(array(*matched_types)).alias("anomaly_type"),
    ).filter(col("anomaly_type").isNotNull())

    def lookup_metadata(field: str) -> Column:
        anomaly_type = col("anomaly_type")
        cases = [
            when(anomaly_type == name, getattr(meta, field))
            for name, meta in ANOMALIES.items()
        ]
        return coalesce(*cases).alias(field)

    return flags.select(
        surrogate_key(*FLAG_KEY).alias("anomaly_id"),
        *FLAG_KEY,
        lookup_metadata("severity"),
        lookup_metadata("description"),
        lit(False).alias("is_resolved"),
    )
