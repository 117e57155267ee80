"""Queries for the operator console and management reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chargeyard.functions.tariff import ZONE_OFFSETS
from chargeyard.models.staging import EVENTS
from chargeyard.plans.warehouse import open_tables
from chargeyard.reports import demand, occupancy, operations, revenue, sketches
from chargeyard.sources.raw import RawTables


def station_health_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest load, neighborhood status and color band for the map view."""
    tables = open_tables(spark, data_dir)
    return operations.station_health(
        tables.reusable("station_utilization"),
        tables["dim_station"],
        tables.settings.radius_km,
    )


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs that summarize the network's current state."""
    tables = open_tables(spark, data_dir)
    return operations.network_kpis(
        tables.reusable("station_utilization"),
        tables["anomaly_flags"],
        tables["dim_station"],
    )


def open_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of unresolved anomalies, newest first."""
    return operations.open_anomalies(open_tables(spark, data_dir)["anomaly_flags"])


def active_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved anomalies by rule and station type."""
    tables = open_tables(spark, data_dir)
    return operations.active_anomalies(tables["anomaly_flags"], tables["dim_station"])


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered stations ordered by id, for the console's station picker."""
    stations = open_tables(spark, data_dir)["dim_station"]
    return stations.select("station_id", "station_name").orderBy("station_id")


def station_timeseries(
    spark: SparkSession, data_dir: str, station_id: str | None = None
) -> DataFrame:
    """Return station and neighborhood utilization time series for one or all stations."""
    tables = open_tables(spark, data_dir)
    return operations.station_timeseries(
        tables.reusable("station_utilization"),
        tables["spatial_demand"],
        tables["dim_station"],
        station_id,
    )


def avg_utilization_by_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean utilization by station, geography and time dimensions."""
    tables = open_tables(spark, data_dir)
    return demand.utilization_by_dimension(
        tables["station_utilization"], tables["dim_station"]
    )


def peak_hour_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare evening peak utilization with all-day utilization."""
    return demand.peak_hour_utilization(
        open_tables(spark, data_dir)["station_utilization"]
    )


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's utilization heat map by weekday and hour."""
    tables = open_tables(spark, data_dir)
    return demand.station_scorecard(
        tables["station_utilization"], tables["dim_station"]
    )


def utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's daily mean utilization."""
    return demand.utilization_trend(open_tables(spark, data_dir)["station_utilization"])


def station_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's idle time over the calendar range and its longest idle streak."""
    tables = open_tables(spark, data_dir)
    return demand.idle_time(
        tables["station_utilization"], tables["dim_station"], tables.settings.calendar
    )


def revenue_per_charger_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per charger per calendar day, by station and network-wide."""
    tables = open_tables(spark, data_dir)
    return revenue.revenue_per_charger_day(
        tables["priced_sessions"], tables.settings.calendar
    )


def revenue_by_station_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, energy and revenue by station, pricing tier and network."""
    return revenue.revenue_by_tier(open_tables(spark, data_dir)["priced_sessions"])


def tou_tariff(
    spark: SparkSession, data_dir: str, zone_offsets: Mapping[str, float] = ZONE_OFFSETS
) -> DataFrame:
    """Compare each session priced at the time-of-use tariff with its revenue at the feed price."""
    tables = open_tables(spark, data_dir)
    return revenue.tariff_comparison(
        tables["priced_sessions"], tables["dim_station"], zone_offsets
    )


def margin_analysis(
    spark: SparkSession, data_dir: str, zone_offsets: Mapping[str, float] = ZONE_OFFSETS
) -> DataFrame:
    """Return revenue minus time-of-use energy cost, by station, tier and network."""
    tables = open_tables(spark, data_dir)
    return revenue.margin_by_tier(
        tables["priced_sessions"], tables["dim_station"], zone_offsets
    )


def station_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's revenue at retail prices minus its energy and operating costs."""
    tables = open_tables(spark, data_dir)
    return revenue.profit_by_station(
        tables["priced_sessions"], tables["retail_prices"], tables["station_costs"]
    )


def ghost_connector_episodes(
    spark: SparkSession,
    data_dir: str,
    shortest_minutes: float = occupancy.MIN_ZERO_POWER_MINUTES,
) -> DataFrame:
    """Find episodes in which a connector is stuck in a session without drawing power."""
    return occupancy.zero_power_episodes(
        open_tables(spark, data_dir)["stg_sessions"], shortest_minutes
    )


def concurrent_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak concurrent session count and time at full capacity."""
    tables = open_tables(spark, data_dir)
    return occupancy.concurrency_peaks(
        tables["completed_sessions"], tables["dim_station"]
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of users, chargers and sessions, per day and overall."""
    return sketches.daily_distincts(
        EVENTS.parse(RawTables(spark, data_dir)[EVENTS.raw_table])
    )


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate utilization quantiles by station type and hour, for capacity planning."""
    tables = open_tables(spark, data_dir)
    return sketches.utilization_quantiles(
        tables["station_utilization"], tables["dim_station"]
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of session duration and energy per station."""
    return sketches.session_quantiles(
        open_tables(spark, data_dir)["completed_sessions"]
    )
