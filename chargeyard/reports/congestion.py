"""Demand spillover and congestion hotspot reports for saturated stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    rint,
    struct,
    try_divide,
    when,
)

from chargeyard.functions.clock import SLOT_MINUTES, add_minutes
from chargeyard.functions.numbers import zero_if_null
from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.spatial import (
    NEIGHBOR_RADIUS_KM,
    is_saturated,
    filter_valid_positions,
)
from chargeyard.operators.components import connected_components
from chargeyard.operators.proximity import (
    join_within_radius_by_time,
    build_connectivity_edges,
    with_grid_cells,
    with_connectivity_grid,
    shard_dense_cells,
)
from chargeyard.sources.scratch import materialize

_PAIR = ["focal_station_id", "neighbor_station_id"]


def overflow_spillover(
    utilization: DataFrame,
    pairs: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOR_RADIUS_KM,
) -> DataFrame:
    """Compute each pair's mean neighbor utilization one slot after saturated and normal focal slots.

    A missing neighbor row counts as 0 and does not affect the sum, so only slots in which both
    stations reported are joined. The denominator comes from the focal station's row count.
    """
    conditions = {"saturated": col("saturated"), "normal": ~col("saturated")}
    slots = utilization.select(
        *SLOT_KEY, "utilization_pct", is_saturated().alias("saturated")
    )
    focal_counts = (
        slots.groupBy(col("station_id").alias("focal_station_id"))
        .agg(
            *[
                count_if(condition).alias(f"{state}_rows")
                for state, condition in conditions.items()
            ]
        )
        .filter("saturated_rows > 0")
    )

    gridded_slots = slots.join(
        shard_dense_cells(with_grid_cells(filter_valid_positions(stations), radius_km)),
        "station_id",
    )
    shifted_slots = gridded_slots.withColumn(SLOT, add_minutes(SLOT, SLOT_MINUTES))
    utilization_tenths = rint(col("near.utilization_pct") * 10)
    agg_exprs = []
    for state, condition in conditions.items():
        agg_exprs.append(
            F.sum(when(condition, utilization_tenths)).alias(f"{state}_tenths")
        )
        agg_exprs.append(
            count_if(condition & utilization_tenths.isNull()).alias(f"{state}_unknown")
        )
    neighbor_totals = (
        join_within_radius_by_time(shifted_slots, gridded_slots, radius_km, SLOT)
        .groupBy(
            col("station_id").alias(_PAIR[0]), col("near.station_id").alias(_PAIR[1])
        )
        .agg(*agg_exprs)
    )

    valid_counts = {
        state: col(f"{state}_rows") - zero_if_null(f"{state}_unknown")
        for state in conditions
    }
    return (
        pairs.join(focal_counts, "focal_station_id")
        .join(neighbor_totals, _PAIR, "left")
        .select(
            *_PAIR,
            "distance_km",
            *[count.alias(f"{state}_slots") for state, count in valid_counts.items()],
            *[
                try_divide(zero_if_null(f"{state}_tenths"), count * 10).alias(
                    f"avg_after_{state}"
                )
                for state, count in valid_counts.items()
            ],
        )
    )


def congestion_hotspots(
    utilization: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Group saturation across neighboring stations and consecutive slots into incidents.

    Each run of consecutive saturated slots at a station is one graph node, keyed by its first slot
    and station id, so the minimum node of a connected component is the incident's origin.
    """
    station_window = Window.partitionBy("station_id").orderBy(SLOT)
    is_consecutive = add_minutes(
        lag(SLOT).over(station_window), SLOT_MINUTES
    ).eqNullSafe(col(SLOT))
    node_key = struct(
        F.max("onset").over(station_window).alias("first_slot"),
        col("station_id").alias("origin_station_id"),
    )
    saturated_slots = materialize(
        utilization.filter(is_saturated())
        .withColumn("onset", when(~is_consecutive, col(SLOT)))
        .select(*SLOT_KEY, node_key.alias("node"))
        .join(
            with_connectivity_grid(filter_valid_positions(stations), radius_km),
            "station_id",
        )
    )
    components = connected_components(
        build_connectivity_edges(saturated_slots, "node", radius_km, time=SLOT)
    )
    return (
        saturated_slots.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("origin"))
        .agg(
            F.max(SLOT).alias("last_slot"),
            count_distinct("station_id").alias("stations"),
            F.count("*").alias("cells"),
        )
        .filter("stations > 1")
        .select(
            "origin.origin_station_id",
            "origin.first_slot",
            "last_slot",
            "stations",
            "cells",
        )
    )
