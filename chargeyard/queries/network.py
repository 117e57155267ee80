"""Station network queries: proximity, clustering and congestion spillover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeyard.plans.warehouse import open_tables
from chargeyard.reports import alternatives, congestion, coverage


def isolated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with no neighbor within the radius, and the distance to the nearest one."""
    tables = open_tables(spark, data_dir)
    return coverage.isolated_stations(tables["dim_station"], tables.settings.radius_km)


def neighbor_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    radii_km: Sequence[int] = coverage.SWEEP_RADII_KM,
) -> DataFrame:
    """Summarize each station's neighborhood at each radius in ``radii_km``."""
    return coverage.radius_sweep(open_tables(spark, data_dir)["dim_station"], radii_km)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the neighbor graph, within which overflow can spread."""
    tables = open_tables(spark, data_dir)
    return coverage.station_clusters(tables["dim_station"], tables.settings.radius_km)


def overflow_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand spillover for each neighbor pair after one of its stations saturates."""
    tables = open_tables(spark, data_dir)
    return congestion.overflow_spillover(
        tables.reusable("station_utilization"),
        tables["station_pairs"],
        tables["dim_station"],
        tables.settings.radius_km,
    )


def nearest_free_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest available neighbor for each saturated station and slot."""
    tables = open_tables(spark, data_dir)
    return alternatives.find_free_alternatives(
        tables.reusable("station_utilization"),
        tables["dim_station"],
        tables.settings.radius_km,
    )


def congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congestion across neighboring stations and consecutive slots into incidents."""
    tables = open_tables(spark, data_dir)
    return congestion.congestion_hotspots(
        tables["station_utilization"], tables["dim_station"], tables.settings.radius_km
    )
