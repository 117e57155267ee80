"""Spatial coverage reports, computed from station metadata only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from chargeyard.functions.numbers import round_half_away, stable_sum, zero_if_null
from chargeyard.models.spatial import NEIGHBOR_RADIUS_KM, filter_valid_positions
from chargeyard.operators.components import connected_components
from chargeyard.operators.groups import join_aggregate
from chargeyard.operators.proximity import (
    POSITION,
    join_within_radius,
    build_connectivity_edges,
    find_nearest_beyond_radius,
    with_grid_cells,
    with_connectivity_grid,
)

SWEEP_RADII_KM = (1, 3, 5, 10)


def isolated_stations(
    stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Return stations with no neighbor within ``radius_km``, each with its nearest station."""
    return find_nearest_beyond_radius(
        filter_valid_positions(stations), "station_id", radius_km
    ).select(
        "station_id",
        col("nearest").alias("nearest_station_id"),
        round_half_away("distance_km", 3).alias("nearest_km"),
    )


def radius_sweep(
    stations: DataFrame, radii_km: Sequence[int] = SWEEP_RADII_KM
) -> DataFrame:
    """Aggregate neighbor count, capacity and connectors per station at each radius.

    A single self-join of distinct positions at the largest radius covers all radii. Each station's
    own contribution is then subtracted from the totals for its position.
    """
    measures = {
        "neighbors": (lit(1), F.sum),
        "neighbor_capacity_kw": (zero_if_null("max_capacity_kw"), stable_sum),
        "neighbor_connectors": (zero_if_null("total_connectors"), F.sum),
    }
    station_measures = filter_valid_positions(
        stations, "max_capacity_kw", "total_connectors"
    ).withColumns({name: expr for name, (expr, _) in measures.items()})
    totals = [agg_fn(name).alias(name) for name, (_, agg_fn) in measures.items()]
    sites = station_measures.groupBy(*POSITION).agg(*totals)
    sites = with_grid_cells(sites, max(radii_km))

    def aggregate_within_radius(radius: int):
        in_radius = col("distance_km") <= radius
        sums = [
            agg_fn(when(in_radius, col("near")[name])).alias(name)
            for name, (_, agg_fn) in measures.items()
        ]
        return struct(lit(radius).alias("radius_km"), *sums)

    radius_totals = (
        join_within_radius(sites, sites, max(radii_km))
        .groupBy(*POSITION)
        .agg(
            array(*map(aggregate_within_radius, sorted(set(radii_km)))).alias("circles")
        )
    )
    return (
        join_aggregate(station_measures, radius_totals, POSITION)
        .withColumn("circle", explode("circles"))
        .select(
            "station_id",
            "circle.radius_km",
            *[(col("circle")[name] - col(name)).alias(name) for name in measures],
        )
    )


def station_clusters(
    stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Cluster neighboring stations into connected components, labeled by minimum station id."""
    edges = build_connectivity_edges(
        with_connectivity_grid(filter_valid_positions(stations), radius_km),
        "station_id",
        radius_km,
    )
    components = connected_components(edges).withColumnRenamed("node", "station_id")
    members = stations.join(components, "station_id", "left").withColumn(
        "cluster_id", coalesce("component", "station_id")
    )
    totals = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_stations"),
        zero_if_null(F.sum("max_capacity_kw")).alias("cluster_capacity_kw"),
    )
    return join_aggregate(members, totals, ["cluster_id"]).select(
        "station_id", *totals.columns
    )
