"""Neighboring station pairs and per-slot neighbor demand metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lead,
    lit,
    rint,
    row_number,
    try_divide,
    when,
)

from chargeyard.functions.geo import has_position
from chargeyard.functions.numbers import (
    finite_or_null,
    round_half_away,
    stable_sum,
    zero_if_null,
)
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.operators.proximity import (
    POSITION,
    join_within_radius,
    join_within_radius_by_time,
    with_grid_cells,
    with_adaptive_grid_cells,
)

NEIGHBOR_RADIUS_KM = 3.0
SATURATION_THRESHOLD_PCT = 80

# Added to the distance in inverse distance weighting, so a colocated neighbor has finite weight.
WEIGHT_OFFSET_KM = 0.1

# The neighbor columns, with their defaults for a slot in which no neighbor reported.
NEIGHBOR_DEFAULTS = {
    "nearby_avg_utilization": 0.0,
    "nearby_weighted_avg_utilization": 0.0,
    "nearby_station_count": 0,
    "nearby_available_capacity_kw": 0.0,
    "nearby_max_utilization": 0.0,
    "cluster_saturation_pct": 0.0,
    "nearest_neighbor_km": 999.9,
    "isolation_score": 1.0,
}


def filter_valid_positions(stations: DataFrame, *columns: str) -> DataFrame:
    """Return the stations that have a valid position."""
    return stations.filter(has_position()).select("station_id", *POSITION, *columns)


def is_saturated() -> Column:
    return col("utilization_pct") >= SATURATION_THRESHOLD_PCT


def station_pairs(
    stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Return all ordered station pairs within the radius, ranked by distance per focal station."""
    points = with_grid_cells(
        filter_valid_positions(stations, "max_capacity_kw", "total_connectors"),
        radius_km,
    )
    distance_window = Window.partitionBy("station_id").orderBy(
        "distance_km", "near.station_id"
    )
    return (
        join_within_radius(points, points, radius_km)
        .filter(col("station_id") != col("near.station_id"))
        .withColumn("neighbor_rank", row_number().over(distance_window))
        .select(
            col("station_id").alias("focal_station_id"),
            col("near.station_id").alias("neighbor_station_id"),
            col("near.max_capacity_kw").alias("neighbor_capacity_kw"),
            col("near.total_connectors").alias("neighbor_connectors"),
            round_half_away("distance_km", 3).alias("distance_km"),
            "neighbor_rank",
        )
    )


def _neighbor_contributions() -> dict[str, Column]:
    """Return expressions for a station's per-slot contribution to its neighbors' aggregates."""
    util_tenths = rint(col("utilization_pct") * 10)
    headroom = (
        col("available_connectors")
        * finite_or_null("max_capacity_kw")
        * (1000 - util_tenths)
    )
    return {
        "stations": lit(1),
        "measured": util_tenths.isNotNull().cast("int"),
        "saturated": zero_if_null(is_saturated().cast("int")),
        "tenths": zero_if_null(util_tenths),
        "headroom_w": zero_if_null(headroom),
    }


def _places(stations: DataFrame) -> DataFrame:
    """Return stations with valid positions; ``is_alone`` flags a unique id and unique position."""

    def is_unique(*columns: str) -> Column:
        return count("*").over(Window.partitionBy(*columns)) == 1

    flagged = stations.withColumn("is_alone", is_unique("station_id"))
    locations = filter_valid_positions(flagged, "max_capacity_kw", "is_alone")
    return locations.withColumn("is_alone", col("is_alone") & is_unique(*POSITION))


def _aggregate_colocated_stations(slots: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Aggregate colocated stations into one row per slot, with the top two utilization values.

    All other stations already have one row per position and slot, so they skip the shuffle.
    """
    group_cols = (SLOT, *POSITION, "reach")
    util_window = Window.partitionBy(SLOT, *POSITION).orderBy(
        desc_nulls_last("utilization_pct")
    )
    standalone = slots.filter("is_alone").withColumnRenamed(
        "utilization_pct", "highest"
    )
    return (
        slots.filter("NOT is_alone")
        .withColumn("next_lower", lead("utilization_pct").over(util_window))
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.max("utilization_pct").alias("highest"),
            F.max("next_lower").alias("second_highest"),
        )
        .unionByName(
            standalone.select(*group_cols, *sum_cols, "highest"),
            allowMissingColumns=True,
        )
    )


def spatial_demand(
    utilization: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOR_RADIUS_KM,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute neighbor demand for each station and slot in which at least one neighbor reported.

    ``only`` limits the result to a subset of ``utilization``.

    The join uses grid cells rather than the pair table, so shuffle size does not grow with the
    number of neighbors. Colocated stations are pre-aggregated and each station's own contribution
    is then subtracted, so many stations at a placeholder position cost no more than dispersed ones.
    """
    locations = with_adaptive_grid_cells(_places(stations), radius_km)
    contributions = _neighbor_contributions()

    def enrich_slots(slots: DataFrame) -> DataFrame:
        return slots.join(locations, "station_id").withColumns(contributions)

    focal = candidates = enrich_slots(utilization)
    if only is not None:
        focal = enrich_slots(only)
        candidates = candidates.join(only.select(SLOT).distinct(), SLOT, "left_semi")
    pairs = join_within_radius_by_time(
        focal,
        _aggregate_colocated_stations(candidates, list(contributions)),
        radius_km,
        SLOT,
    )

    is_same_site = expr("latitude = near.latitude AND longitude = near.longitude")
    is_site_max = is_same_site & (col("utilization_pct") == col("near.highest"))
    totals_excluding_self = {
        name: col("near")[name] - when(is_same_site, col(name)).otherwise(0)
        for name in contributions
    }
    neighbors = pairs.withColumns(
        {
            **totals_excluding_self,
            "highest": when(is_site_max, col("near.second_highest")).otherwise(
                col("near.highest")
            ),
            "km": round_half_away("distance_km", 3),
        }
    ).filter(col("stations") > 0)

    weight = 1 / (col("km") + WEIGHT_OFFSET_KM)
    neighbor_count = F.sum("stations")
    nearest_km = F.min("km")
    measures = {
        "nearby_avg_utilization": zero_if_null(
            try_divide(F.sum("tenths"), F.sum("measured") * 10)
        ),
        "nearby_weighted_avg_utilization": (
            stable_sum(weight * col("tenths"))
            / (stable_sum(weight * col("stations")) * 10)
        ),
        "nearby_station_count": neighbor_count,
        "nearby_available_capacity_kw": stable_sum("headroom_w") / 1000,
        "nearby_max_utilization": zero_if_null(F.max("highest")),
        "cluster_saturation_pct": F.sum("saturated") / neighbor_count,
        "nearest_neighbor_km": nearest_km,
        "isolation_score": 1 / (1 + try_divide(neighbor_count, nearest_km)),
    }
    return (
        neighbors.groupBy(*SLOT_KEY, "cell", "utilization_pct", "total_power_kw")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(
            *SLOT_KEY,
            col("utilization_pct").alias("own_utilization_pct"),
            col("total_power_kw").alias("own_power_kw"),
            *measures,
        )
    )


def with_neighbor_demand(slots: DataFrame, demand: DataFrame) -> DataFrame:
    """Add the neighbor columns from ``spatial_demand``, filling missing values with defaults."""
    joined = slots.join(
        demand.select(*SLOT_KEY, *NEIGHBOR_DEFAULTS), list(SLOT_KEY), "left"
    )
    return joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in NEIGHBOR_DEFAULTS.items()}
    )
