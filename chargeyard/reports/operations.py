"""Operations dashboard reports: station health, network KPIs and unresolved anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, row_number, when

from chargeyard.models import SLOT, SLOT_KEY
from chargeyard.models.anomalies import FLAG_KEY
from chargeyard.models.enrichment import with_station
from chargeyard.models.spatial import (
    NEIGHBOR_RADIUS_KM,
    spatial_demand,
    with_neighbor_demand,
)
from chargeyard.operators.latest import keep_top_n_per_group
from chargeyard.operators.running import with_position
from chargeyard.sources.scratch import materialize

RED_ABOVE_PCT = 80
YELLOW_ABOVE_PCT = 60


def utilization_band() -> Column:
    """Bucket utilization into a color band for the map. Null utilization maps to green."""
    pct = col("utilization_pct")
    band = when(pct > RED_ABOVE_PCT, "red").when(pct > YELLOW_ABOVE_PCT, "yellow")
    return band.otherwise("green").alias("band")


def get_latest_slots(utilization: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the latest utilization row for each registered station, regardless of age."""
    latest = keep_top_n_per_group(utilization, ["station_id"], [SLOT])
    return latest.join(stations, "station_id", "left_semi")


def station_health(
    utilization: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Return each station's latest utilization, computing neighbor demand only for those rows."""
    latest = materialize(get_latest_slots(utilization, stations))
    demand = spatial_demand(utilization, stations, radius_km, only=latest)
    station_cols = ("latitude", "longitude", "station_name", "station_type")
    return with_station(
        with_neighbor_demand(latest, demand), stations, *station_cols
    ).select(
        *SLOT_KEY,
        "utilization_pct",
        "active_sessions",
        "total_power_kw",
        "nearby_avg_utilization",
        "cluster_saturation_pct",
        "isolation_score",
        *station_cols,
        utilization_band(),
    )


def filter_unresolved(flags: DataFrame) -> DataFrame:
    return flags.filter(~col("is_resolved"))


def network_kpis(
    utilization: DataFrame, flags: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the four network-wide KPIs as a single row."""
    latest = get_latest_slots(utilization, stations).select(
        "station_id", "utilization_pct"
    )
    combined = latest.unionByName(
        filter_unresolved(flags).select("anomaly_type"), allowMissingColumns=True
    )
    return combined.agg(
        count("station_id").alias("total_stations"),
        avg("utilization_pct").alias("avg_utilization_pct"),
        count_if(col("utilization_pct") > RED_ABOVE_PCT).alias("stations_over_80"),
        count("anomaly_type").alias("active_anomalies"),
    )


def open_anomalies(flags: DataFrame) -> DataFrame:
    """Return all unresolved anomaly flags, numbered from newest to oldest."""
    unresolved = filter_unresolved(flags).select(*FLAG_KEY, "severity", "description")
    order_by = [desc("detected_at"), "station_id", "anomaly_type"]
    return with_position(unresolved, order_by, "list_position").select(
        "list_position", *unresolved.columns
    )


def active_anomalies(flags: DataFrame, stations: DataFrame) -> DataFrame:
    """Count unresolved flags by anomaly type, station type and severity."""
    per_station = (
        filter_unresolved(flags)
        .groupBy("station_id", "anomaly_type", "severity")
        .agg(count("*").alias("flags"), F.max("detected_at").alias("latest"))
    )
    return (
        with_station(per_station, stations, "station_type")
        .groupBy("anomaly_type", "station_type", "severity")
        .agg(
            F.sum("flags").alias("active_anomalies"),
            count("*").alias("stations"),
            F.max("latest").alias("latest_detected_at"),
        )
    )


def station_timeseries(
    utilization: DataFrame,
    demand: DataFrame,
    stations: DataFrame,
    station_id: str | None = None,
) -> DataFrame:
    """Return station and neighbor utilization time series for one or all registered stations."""
    if station_id is not None:
        utilization = utilization.filter(col("station_id") == station_id)
    slots = with_neighbor_demand(utilization, demand).join(
        stations, "station_id", "left_semi"
    )
    return slots.select(
        *SLOT_KEY,
        row_number()
        .over(Window.partitionBy("station_id").orderBy(SLOT))
        .alias("point_no"),
        "utilization_pct",
        "nearby_weighted_avg_utilization",
        "cluster_saturation_pct",
    )
