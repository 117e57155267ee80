"""Utilization reports by station, time of day and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from chargeyard.functions.clock import interval_index, time_period
from chargeyard.functions.numbers import zero_if_null
from chargeyard.models import SLOT
from chargeyard.models.dimensions import Calendar
from chargeyard.models.enrichment import with_station
from chargeyard.operators.subtotals import aggregate_by_scope
from chargeyard.reports import STATION_AND_NETWORK

STATION_DIMENSIONS = ("station_type", "pricing_tier", "city", "utility_zone")
EVENING_PEAK_HOURS = (17, 21)


def utilization_by_dimension(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean utilization by each station dimension, by time period, and network-wide.

    Slots are pre-aggregated to at most five rows per station before the join and unpivot.
    """
    period = time_period("hour_of_day").alias("time_period")
    pre_aggregated = utilization.groupBy("station_id", period).agg(
        count("*").alias("slots"),
        count("utilization_pct").alias("measured"),
        F.sum("utilization_pct").alias("total"),
    )
    return (
        with_station(pre_aggregated, stations, *STATION_DIMENSIONS)
        .withColumn("network", lit("all"))
        .unpivot(
            ["slots", "measured", "total"],
            [*STATION_DIMENSIONS, "time_period", "network"],
            "dimension",
            "member",
        )
        .groupBy("dimension", "member")
        .agg(
            F.sum("slots").alias("slot_rows"),
            try_divide(F.sum("total"), F.sum("measured")).alias("avg_utilization_pct"),
        )
    )


def peak_hour_utilization(utilization: DataFrame) -> DataFrame:
    """Compare evening peak and all-day mean utilization, per station and network-wide."""
    peak_pct = when(
        col("hour_of_day").between(*EVENING_PEAK_HOURS), col("utilization_pct")
    )
    measures = [
        count(peak_pct).alias("peak_slots"),
        avg(peak_pct).alias("peak_utilization_pct"),
        avg("utilization_pct").alias("avg_utilization_pct"),
    ]
    summary = aggregate_by_scope(utilization, STATION_AND_NETWORK, measures)
    return summary.filter("avg_utilization_pct IS NOT NULL OR scope = 'network'")


def station_scorecard(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean utilization by weekday and hour for each registered station's heat map."""
    heatmap = utilization.groupBy("station_id", "day_of_week", "hour_of_day").agg(
        count("*").alias("slot_rows"),
        avg("utilization_pct").alias("avg_utilization_pct"),
    )
    return heatmap.join(stations, "station_id", "left_semi")


def utilization_trend(utilization: DataFrame) -> DataFrame:
    """Compute network-wide mean utilization for each day with activity."""
    return utilization.groupBy(to_date(SLOT).alias("calendar_date")).agg(
        count("*").alias("slot_rows"),
        count_distinct("station_id").alias("active_stations"),
        avg("utilization_pct").alias("avg_utilization_pct"),
    )


def idle_time(
    utilization: DataFrame, stations: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count each station's busy and idle slots in the calendar and find its longest idle period.

    Idle periods are derived from the gaps between busy slots, which avoids generating idle rows.
    """
    slot_index = interval_index(SLOT) - interval_index(calendar.slot_start(0))
    busy_slots = utilization.filter(
        col(SLOT).between(
            calendar.slot_start(0), calendar.slot_start(calendar.slots - 1)
        )
    ).withColumn("index", slot_index)
    station_window = Window.partitionBy("station_id").orderBy("index")
    gap_start = lag("index", 1, -1).over(station_window) + 1

    def build_gap(start, end):
        """Build a struct whose maximum is the longest gap, with ties broken by earliest start."""
        return struct((end - start).alias("length"), (-start).alias("earliness"))

    summary = (
        busy_slots.withColumn("gap", build_gap(gap_start, col("index")))
        .groupBy("station_id")
        .agg(
            count("*").alias("busy"),
            F.sum("utilization_pct").alias("total"),
            F.max("gap").alias("gap"),
            (F.max("index") + 1).alias("after_last"),
        )
    )
    max_gap = greatest(
        "gap", build_gap(zero_if_null("after_last"), lit(calendar.slots))
    )
    max_gap_start = when(
        max_gap["length"] > 0, calendar.slot_start(-max_gap["earliness"])
    )
    return stations.join(summary, "station_id", "left").select(
        "station_id",
        zero_if_null("busy").alias("busy_slots"),
        (calendar.slots - zero_if_null("busy")).alias("idle_slots"),
        max_gap["length"].alias("longest_idle_slots"),
        max_gap_start.alias("longest_idle_start"),
        (zero_if_null("total") / calendar.slots).alias("avg_utilization_all_slots"),
    )
