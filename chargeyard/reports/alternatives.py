"""Find available alternatives to saturated stations.

A station is available in a slot if it reported spare capacity, or if it reported nothing and is
able to charge. The search joins locations rather than stations, so co-located stations are handled
once. Each location's ``offer`` struct holds its available station count and lowest available id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    least,
    struct,
    when,
)

from chargeyard.functions.numbers import round_half_away, zero_if_null
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.spatial import (
    NEIGHBOR_RADIUS_KM,
    is_saturated,
    filter_valid_positions,
)
from chargeyard.operators.proximity import POSITION, join_within_radius, with_grid_cells
from chargeyard.operators.running import with_position
from chargeyard.sources.scratch import materialize

_LOCATION_SLOT_KEY = [SLOT, *POSITION]


def _availability_struct(available_count: Column, min_station_id: Column) -> Column:
    return struct(available_count.alias("free"), min_station_id.alias("first")).alias(
        "offer"
    )


def _get_active_slot_availability(
    slots: DataFrame, eligible_stations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return availability per location (``there``) for slots in which any of its stations reported.

    Eligible stations at a location are numbered consecutively, so the first idle one can be derived
    from the reported rows alone: it is either the location's first station or the first gap in the
    reported numbers.
    """
    station_number = col("number")
    next_reported = lead(station_number).over(
        Window.partitionBy(*_LOCATION_SLOT_KEY).orderBy(station_number)
    )
    has_capacity = ~is_saturated() & (col("available_connectors") > 0)
    reported_stats = (
        slots.join(
            eligible_stations.select("station_id", station_number), "station_id", "left"
        )
        .withColumn(
            "gap",
            when(~next_reported.eqNullSafe(station_number + 1), station_number + 1),
        )
        .groupBy(*_LOCATION_SLOT_KEY)
        .agg(
            (count_if(has_capacity) - count(station_number)).alias("gain"),
            F.min(when(has_capacity, col("station_id"))).alias("first_with_room"),
            F.min(station_number).alias("first_reported"),
            F.min("gap").alias("first_gap"),
        )
    )
    first_number = col("first_number")
    first_idle = when(
        col("first_reported") == first_number, col("first_gap")
    ).otherwise(first_number)
    availability = _availability_struct(
        col("offer.free") + col("gain"), least("first_with_room", "station_id")
    )
    return (
        reported_stats.join(locations, list(POSITION))
        .withColumn("number", first_idle)
        .join(eligible_stations, [*POSITION, "number"], "left")
        .select(SLOT, struct(*POSITION).alias("there"), availability)
    )


def find_free_alternatives(
    utilization: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Count the available neighbors and find the nearest for each saturated station and slot."""
    can_charge = (col("total_connectors") > 0) & (col("max_capacity_kw") > 0)
    sort_columns = [*POSITION, "station_id"]
    eligible_stations = with_position(
        filter_valid_positions(stations.filter(can_charge)), sort_columns, "number"
    )
    locations = materialize(
        eligible_stations.unionByName(
            filter_valid_positions(stations).drop("station_id"),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION)
        .agg(
            _availability_struct(count("number"), F.min("station_id")),
            F.min("number").alias("first_number"),
        )
    )
    slots = utilization.join(filter_valid_positions(stations), "station_id", "left")
    active_availability = _get_active_slot_availability(
        slots.dropna(subset=POSITION), eligible_stations, locations
    )

    gridded = with_grid_cells(locations, radius_km)
    location_pairs = join_within_radius(gridded, gridded, radius_km).select(
        *POSITION,
        struct("near.latitude", "near.longitude").alias("there"),
        col("near.offer").alias("idle_offer"),
        "distance_km",
    )
    saturated = slots.filter(is_saturated())
    availability = coalesce("offer", "idle_offer")
    alternatives = (
        saturated.select(*_LOCATION_SLOT_KEY)
        .distinct()
        .join(location_pairs, list(POSITION))
        .join(active_availability, [SLOT, "there"], "left")
        .filter(availability["free"] > 0)
        .groupBy(*_LOCATION_SLOT_KEY)
        .agg(
            F.sum(availability["free"]).alias("free"),
            F.min(
                struct("distance_km", availability["first"].alias("station_id"))
            ).alias("nearest"),
        )
    )
    return saturated.join(alternatives, _LOCATION_SLOT_KEY, "left").select(
        *SLOT_KEY,
        "utilization_pct",
        zero_if_null("free").alias("free_neighbors"),
        col("nearest.station_id").alias("alternative_station_id"),
        round_half_away("nearest.distance_km", 3).alias("distance_km"),
    )
