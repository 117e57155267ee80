"""Queries that build warehouse tables from the raw tables, individually or as a full build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargeyard.models.spatial import NEIGHBOR_RADIUS_KM
from chargeyard.models.staging import (
    EVENTS,
    UNREADABLE,
    quarantine_payload,
    count_malformed_records,
)
from chargeyard.plans.build import build_table, build_warehouse
from chargeyard.plans.catalog import Settings
from chargeyard.plans.pairs import refresh_pairs
from chargeyard.plans.warehouse import Warehouse
from chargeyard.queries import EARLIER_REGISTRY_DATE
from chargeyard.sources.raw import STATIONS, RawTables
from chargeyard.sources.scratch import materialize


def _build(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    return build_table(RawTables(spark, data_dir), Warehouse(spark, output_dir), name)


def parse_charger_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all raw charger rows into typed columns, also quarantining any that aren't JSON objects."""
    parsed = EVENTS.parse(RawTables(spark, data_dir)[EVENTS.raw_table])
    malformed_payload = quarantine_payload().alias(UNREADABLE)
    typed = materialize(parsed.select("is_valid", *EVENTS.columns, malformed_payload))
    invalid = typed.filter("NOT is_valid").select(f"{UNREADABLE}.*")
    Warehouse(spark, output_dir).quarantine(EVENTS).replace(
        count_malformed_records(invalid)
    )
    return typed.drop(UNREADABLE)


def stg_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage charger events as typed, deduplicated rows with stable ids."""
    return _build(spark, data_dir, output_dir, "stg_sessions")


def stg_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage weather data, keeping the latest version of each region's readings."""
    return _build(spark, data_dir, output_dir, "stg_weather")


def stg_grid_pricing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage grid prices, keeping the latest version of each zone's readings."""
    return _build(spark, data_dir, output_dir, "stg_grid_pricing")


def sessions_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events enriched with station attributes and the weather and price at event time."""
    return _build(spark, data_dir, output_dir, "sessions_enriched")


def station_utilization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the load, utilization and available connectors per station and 15-minute slot."""
    return _build(spark, data_dir, output_dir, "station_utilization")


def station_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_km: float = NEIGHBOR_RADIUS_KM,
) -> DataFrame:
    """Write each station's neighbors within the radius, ranked by distance."""
    warehouse = Warehouse(spark, output_dir, Settings(radius_km))
    return build_table(RawTables(spark, data_dir), warehouse, "station_pairs")


def spatial_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write neighborhood demand, saturation and isolation metrics per station and slot."""
    return _build(spark, data_dir, output_dir, "spatial_demand")


def dim_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the station dimension."""
    return _build(spark, data_dir, output_dir, "dim_station")


def dim_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the geography dimension, with one row per distinct location and grid assignment."""
    return _build(spark, data_dir, output_dir, "dim_geography")


def charging_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the completed sessions with their duration, energy, conditions and revenue."""
    return _build(spark, data_dir, output_dir, "charging_sessions")


def fact_utilization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main fact table: station load, neighbor demand, weather and price per slot."""
    return _build(spark, data_dir, output_dir, "fact_utilization")


def anomaly_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write anomaly flags for ghost sessions, capacity breaches, demand spikes and overloads."""
    return _build(spark, data_dir, output_dir, "anomaly_flags")


def ml_training_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for forecasting."""
    return _build(spark, data_dir, output_dir, "ml_training_dataset")


def warehouse_full_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all warehouse tables and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    build_warehouse(RawTables(spark, data_dir), warehouse)
    return warehouse.row_counts()


def station_pairs_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = EARLIER_REGISTRY_DATE,
) -> DataFrame:
    """Refresh the stored neighbor pairs, and show which were added or changed rank.

    If the table does not exist, it is first initialized from stations installed before ``since``.
    """
    warehouse = Warehouse(spark, output_dir)
    stations = RawTables(spark, data_dir)[STATIONS]
    if not warehouse.table("station_pairs").exists:
        install_date = col("install_date")
        refresh_pairs(
            warehouse, stations.filter(install_date.isNull() | (install_date < since))
        )
    return refresh_pairs(warehouse, stations)
