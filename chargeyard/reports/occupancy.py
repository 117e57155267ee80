"""Connector occupancy reports at event rather than slot granularity.

Both reports process events in time order per station or session. These keys can be heavily skewed,
so the reports use a global running total instead of a window partitioned by key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, stack, struct, when

from chargeyard.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
)
from chargeyard.models.enrichment import with_station
from chargeyard.models.sessions import SESSION_GROUP_KEY
from chargeyard.models.staging import HEARTBEAT
from chargeyard.models.utilization import get_power_readings
from chargeyard.operators.groups import join_aggregate
from chargeyard.operators.running import with_running_total
from chargeyard.sources.scratch import materialize

MIN_ZERO_POWER_MINUTES = 60


def zero_power_episodes(
    events: DataFrame, min_minutes: float = MIN_ZERO_POWER_MINUTES
) -> DataFrame:
    """Find consecutive zero-power readings within a session that span at least ``min_minutes``."""
    readings = get_power_readings(events).select(
        *SESSION_GROUP_KEY,
        "event_timestamp",
        (col("event_type") == HEARTBEAT).alias("is_heartbeat"),
        (col("power_kw") != 0).cast("int").alias("draws"),
        "charger_id",
    )
    readings = materialize(readings.dropna(subset=["session_id", "draws"]))
    span_micros = F.max(epoch_micros("event_timestamp")) - F.min(
        epoch_micros("event_timestamp")
    )
    candidate_sessions = (
        readings.filter("draws = 0")
        .groupBy(*SESSION_GROUP_KEY)
        .agg((span_micros / MICROS_PER_MINUTE).alias("minutes"))
        .filter(col("minutes") >= min_minutes)
    )
    order_by = [*SESSION_GROUP_KEY, "event_timestamp", "is_heartbeat"]
    # Gaps and islands: zero readings share a run id unless a nonzero reading separates them.
    runs = with_running_total(
        join_aggregate(readings, candidate_sessions, SESSION_GROUP_KEY),
        order_by,
        col("draws"),
        "run",
    )
    duration_micros = epoch_micros("episode_end") - epoch_micros("episode_start")
    return (
        runs.filter("draws = 0")
        .groupBy(*SESSION_GROUP_KEY, "run")
        .agg(
            F.min("event_timestamp").alias("episode_start"),
            F.max("event_timestamp").alias("episode_end"),
            min_by("charger_id", struct("event_timestamp", "is_heartbeat")).alias(
                "charger_id"
            ),
            count("*").alias("readings"),
        )
        .withColumn("wasted_minutes", duration_micros / MICROS_PER_MINUTE)
        .filter(col("wasted_minutes") >= min_minutes)
        .drop("run")
    )


def concurrency_peaks(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's peak concurrent sessions and total time with all connectors in use."""
    deltas = sessions.select(
        "station_id",
        stack(lit(2), "session_start", lit(1), "session_end", lit(-1)).alias(
            "at", "step"
        ),
    )
    deltas = deltas.groupBy("station_id", "at").agg(F.sum("step").alias("step"))
    # Each station's deltas sum to zero, so the global running total resets between stations.
    concurrency = with_running_total(
        with_station(deltas, stations, "total_connectors"),
        ["station_id", "at"],
        col("step"),
        "running",
    )
    active_sessions = col("running")
    connectors = col("total_connectors")
    capacity = when(connectors < 1, 1).otherwise(connectors)
    was_full = active_sessions - col("step") >= capacity
    is_full = active_sessions >= capacity
    # Time at capacity is sum(end times) - sum(start times) over the fully occupied intervals.
    signed_micros = (was_full.cast("int") - is_full.cast("int")) * epoch_micros("at")
    full_micros = F.sum(signed_micros.cast("decimal(20,0)")).cast("double")
    return concurrency.groupBy("station_id").agg(
        F.max(active_sessions).alias("peak_sessions"),
        F.min(struct(-active_sessions, "at"))["at"].alias("peak_at"),
        F.max(connectors).alias("total_connectors"),
        (full_micros / MICROS_PER_SECOND).alias("full_seconds"),
    )
