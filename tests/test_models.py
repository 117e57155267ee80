"""Test the edge cases of each transformation rule against hand-computed results."""

import math
import statistics
from datetime import date, timedelta

import pytest

from chargeyard.functions.geo import KM_PER_DEGREE
from chargeyard.models.dimensions import Calendar, dim_date_time
from chargeyard.models.features import with_history_features
from chargeyard.reports.operations import station_timeseries
from chargeyard.sources.literals import create_local_df
from tests.records import END, START, Network, july_time, event, price, station, weather
from tests.support import values


def test_deduplication_prefers_highest_offset_then_latest_load_then_greatest_payload(
    spark,
):
    events = [
        event(
            july_time("10:00"),
            session="offset",
            power=1,
            offset=9,
            loaded=july_time("10:00"),
        ),
        event(
            july_time("10:00"),
            session="offset",
            power=2,
            offset=8,
            loaded=july_time("12:00"),
        ),
        event(
            july_time("10:00"),
            session="offset",
            power=3,
            offset=None,
            loaded=july_time("13:00"),
        ),
        event(july_time("10:00"), session="load", power=4, loaded=july_time("11:00")),
        event(
            "2026-07-01T10:00:00-04:00",
            session="load",
            power=5,
            loaded=july_time("10:30"),
        ),
        event(None, session=None, power=6, loaded=july_time("10:00")),
        event(None, session=None, power=7, loaded=july_time("10:00")),
    ]
    staged_df = Network(events * 2).tables(spark)["stg_sessions"]
    assert sorted(values(staged_df, "power_kw")) == [1, 4, 7]


def test_utilization_is_capped_rounded_in_decimal_and_null_without_capacity(spark):
    readings = {"full": [80, 70], "tie": [0.1, 0.2, 0.75], "zero": [5], "stranger": [5]}
    events = [
        event(july_time(f"10:0{n}"), station=station_id, session=f"s{n}", power=power)
        for station_id, powers in readings.items()
        for n, power in enumerate(powers)
    ]
    events += [
        event(july_time("10:09"), END, "full", power=999),
        event(july_time("10:15"), station="tie"),
    ]
    stations = [
        station("full"),
        station("tie", connectors=2),
        station("zero", capacity=0.0),
    ]
    slots_df = Network(events, stations).tables(spark)["station_utilization"]
    first_slot_df = slots_df.filter("minute(timestamp_15min) = 0").orderBy("station_id")
    columns = (
        "station_id",
        "total_power_kw",
        "utilization_pct",
        "available_connectors",
    )
    assert values(first_slot_df, *columns) == [
        ("full", 150, 100, 0),
        ("stranger", 5, None, None),
        ("tie", 1.05, 1.1, 0),
        ("zero", 5, None, 1),
    ]


def test_nan_capacity_does_not_propagate_to_station_or_neighbor_metrics(spark):
    events = [event(july_time("10:00"), station=station_id) for station_id in "AB"]
    stations = [station("A"), station("B", capacity=math.nan)]
    fact_df = (
        Network(events, stations)
        .tables(spark)["fact_utilization"]
        .orderBy("station_id")
    )
    assert values(fact_df, "utilization_pct", "nearby_available_capacity_kw") == [
        (10, 0),
        (None, 90),
    ]


def test_station_pairs_are_within_radius_and_break_ties_by_id(spark):
    stations = [
        station("centre", 10.0),
        station("twin-b", 10.0),
        station("twin-a", 10.0),
        station("inside", 10 + 2.999 / KM_PER_DEGREE),
        station("outside", 10 - 3.0004 / KM_PER_DEGREE),
        station("unplaced", math.nan),
    ]
    pairs_df = Network(stations=stations).tables(spark)["station_pairs"]
    neighbors_df = pairs_df.filter("focal_station_id = 'centre'").orderBy(
        "neighbor_rank"
    )
    assert values(neighbors_df, "neighbor_station_id", "distance_km") == [
        ("twin-a", 0),
        ("twin-b", 0),
        ("inside", 2.999),
    ]


def test_session_duration_counts_minute_boundaries_crossed(spark):
    session_times = {
        "two seconds": (july_time("00:00:59"), july_time("00:01:01")),
        "same minute": (july_time("00:00:01"), july_time("00:00:59")),
        "almost a day": (july_time("23:59:00"), july_time("23:58:59", day=2)),
        "a day": (july_time("00:00:59"), july_time("00:00:00", day=2)),
        "backwards": (july_time("10:00"), july_time("09:00")),
    }
    events = [
        event(time, event_type, session=session_id, energy_kwh_cumulative=20)
        for session_id, times in session_times.items()
        for time, event_type in zip(times, (START, END))
    ]
    prices = [price(july_time("00:00"), dollars=0.25), price(july_time("23:55:01"))]
    tables = Network(
        events, [station("A")], [weather(july_time("00:00"))], prices
    ).tables(spark)
    sessions_df = tables["charging_sessions"].orderBy("session_start")
    assert values(
        sessions_df,
        "session_id",
        "duration_minutes",
        "temperature_c",
        "estimated_revenue",
    ) == [
        ("two seconds", 1, 20, 5),
        ("almost a day", 1439, None, 0),
    ]


def test_unicode_escaped_event_type_ends_session(spark):
    end_event = event(july_time("10:30"), END)
    end_event["record_content"] = end_event["record_content"].replace(
        END, r"SESSION\u005fEND"
    )
    sessions_df = Network([event(july_time("10:00"), START), end_event]).tables(spark)[
        "completed_sessions"
    ]
    assert values(sessions_df, "duration_minutes") == [30]


def test_value_equal_to_threshold_is_not_flagged(spark):
    readings = {
        "on-capacity": [110.0],
        "over-capacity": [110.01],
        "jump-40": [24.4, 64.4],
        "jump-40.1": [24.4, 64.5],
        "ghost": [0.0],
        "unmetered": [None],
    }
    events = [
        event(july_time("10:00", day=1 + 9 * n), station=station_id, power=power)
        for station_id, series in readings.items()
        for n, power in enumerate(series)
    ]
    stations = [
        station(station_id, latitude=float(n)) for n, station_id in enumerate(readings)
    ]
    for latitude, loads in {50.0: [95, 80, 80, 80, 80, 10], 60.0: [95, 90, 80]}.items():
        for n, load in enumerate(loads):
            stations.append(station(f"{latitude}/{n}", latitude=latitude))
            events.append(
                event(july_time("10:00"), station=f"{latitude}/{n}", power=load)
            )
    flags_df = Network(events, stations).tables(spark)["anomaly_flags"]
    assert sorted(values(flags_df, "station_id", "anomaly_type")) == [
        ("60.0/0", "CLUSTER_OVERLOAD"),
        ("ghost", "GHOST_SESSION"),
        ("jump-40.1", "DEMAND_SPIKE"),
        ("over-capacity", "CAPACITY_BREACH"),
    ]


def test_rolling_statistics_are_unaffected_by_outlier_outside_window(spark):
    series = [3.1, None, -4e11, 7.7, 50.0] + [33.3] * 700
    rows = [
        ("A", july_time("00:00") + timedelta(minutes=45 * n), value)
        for n, value in enumerate(series)
    ]
    schema = "station_id string, timestamp_15min timestamp_ntz, utilization_pct double"
    history_df = with_history_features(create_local_df(spark, rows, schema)).orderBy(
        "timestamp_15min"
    )
    actual = values(
        history_df, "rolling_24h_std_util", "rolling_7d_avg_util", "util_lag_1w"
    )
    assert len(actual) == len(series) - 5
    assert actual[0][0] == pytest.approx(statistics.stdev([3.1, -4e11, 7.7]))
    assert actual[-1] == (0, pytest.approx(33.3, abs=1e-12), 33.3)


def test_date_dimension_covers_calendar_range(spark):
    slots = values(dim_date_time(spark, Calendar(date(2026, 7, 4), days=2)))
    assert len(slots) == 192
    saturday = date(2026, 7, 4)
    assert slots[67][:-1] == (
        july_time("16:45", 4),
        saturday,
        16,
        45,
        6,
        "Sat",
        27,
        7,
        2026,
        True,
    )
    assert slots[67][-1] == "evening_peak"
    periods = [slots[hour * 4][-1] for hour in (5, 6, 9, 10, 15, 19, 20, 22, 23)]
    assert periods == [
        *("overnight", "morning_commute", "morning_commute", "midday", "midday"),
        *("evening_peak", "evening", "evening", "overnight"),
    ]


def test_station_id_filter_is_safe_from_sql_injection(spark):
    station_ids = ["x' OR '1'='1", "x"]
    events = [
        event(july_time("10:00"), station=station_id) for station_id in station_ids
    ]
    tables = Network(
        events, [station(station_id) for station_id in station_ids]
    ).tables(spark)
    inputs = [
        tables.reusable(name)
        for name in ("station_utilization", "spatial_demand", "dim_station")
    ]
    assert (
        values(station_timeseries(*inputs, station_ids[0]), "station_id")
        == station_ids[:1]
    )
    assert station_timeseries(*inputs, "unknown").isEmpty()
