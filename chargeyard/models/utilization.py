"""Utilization per station and 15-minute slot, and the central fact table built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nanvl,
    try_divide,
    when,
)

from chargeyard.functions.clock import calendar_columns, interval_start
from chargeyard.functions.numbers import decimal_sum, round_half_away
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.enrichment import (
    CONDITION_COLUMNS,
    with_conditions,
    with_station,
)
from chargeyard.models.spatial import NEIGHBOR_DEFAULTS, with_neighbor_demand
from chargeyard.models.staging import HEARTBEAT, START


def get_power_readings(events: DataFrame) -> DataFrame:
    """Return start and heartbeat events that have a station id and timestamp, adding their slot."""
    return events.filter(
        col("event_type").isin(START, HEARTBEAT)
        & col("station_id").isNotNull()
        & col("event_timestamp").isNotNull()
    ).withColumn(SLOT, interval_start("event_timestamp"))


def station_utilization(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute sessions, power, utilization and available connectors per station and reported slot.

    Utilization is the sum of the slot's power readings as a percentage of rated capacity, capped
    at 100. It is null, not 100, where the capacity is unknown.
    """
    slots = (
        get_power_readings(events)
        .groupBy(*SLOT_KEY)
        .agg(
            count_distinct("session_id").alias("active_sessions"),
            count("power_kw").alias("readings"),
            F.max("power_kw").alias("peak"),
            decimal_sum("power_kw").alias("total"),
        )
    )
    capacity = nanvl("max_capacity_kw", lit(None))
    enriched = with_station(
        slots, stations, "max_capacity_kw", "total_connectors"
    ).withColumns(
        {
            "spare": col("total_connectors") - col("active_sessions"),
            "share": round_half_away(try_divide("total", capacity) * 100, 1),
        }
    )
    free_connectors = col("spare")
    utilization_pct = col("share")
    return enriched.select(
        *SLOT_KEY,
        "active_sessions",
        round_half_away(try_divide("total", "readings"), 2).alias("avg_power_kw"),
        round_half_away("peak", 2).alias("peak_power_kw"),
        round_half_away("total", 2).alias("total_power_kw"),
        when(free_connectors < 0, 0)
        .otherwise(free_connectors)
        .alias("available_connectors"),
        when(utilization_pct > 100, 100.0)
        .otherwise(utilization_pct)
        .alias("utilization_pct"),
    ).withColumns(calendar_columns(SLOT))


def fact_utilization(
    utilization: DataFrame,
    demand: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Build the fact table: utilization, neighbor demand, weather and price per station slot."""
    slots = with_neighbor_demand(utilization, demand)
    return with_conditions(slots, SLOT, stations, weather, prices).select(
        *utilization.columns, *NEIGHBOR_DEFAULTS, *CONDITION_COLUMNS
    )
