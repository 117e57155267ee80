"""Test report queries on small datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from chargeyard.queries import dashboards, forecasts, loads, network, quality, tables
from tests.records import (
    END,
    START,
    Network,
    add_file,
    july_time,
    event,
    price,
    station,
    weather,
)
from tests.support import values


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted rows."""

    def run_query(query, dataset: Network, *columns: str, **parameters) -> list:
        return sorted(
            values(query(spark, dataset.write(tmp_path), **parameters), *columns)
        )

    return run_query


def load(station_id: str, time: str, power: float | None, day: int = 1) -> dict:
    return event(july_time(time, day), station=station_id, power=power)


def session(session_id: str, start: str, end: str, energy: float = 10.0) -> list[dict]:
    end_event = event(
        july_time(end), END, session=session_id, energy_kwh_cumulative=energy
    )
    return [event(july_time(start), START, session=session_id), end_event]


# B is 2.2 km from both A and C; A and C are too far apart to be neighbors.
COLLINEAR_STATIONS = [station("A", 10.0), station("B", 10.02), station("C", 10.04)]


def test_hotspot_spans_neighboring_stations_and_consecutive_intervals(run):
    connected = [
        ("A", "10:00"),
        ("B", "10:00"),
        ("B", "10:15"),
        ("C", "10:15"),
        ("C", "10:30"),
    ]
    isolated = [("A", "12:00"), ("C", "12:00"), ("B", "12:15")]
    dataset = Network(
        [load(name, time, 80) for name, time in connected + isolated],
        COLLINEAR_STATIONS,
    )
    assert run(network.congestion_hotspots, dataset) == [
        ("A", july_time("10:00"), july_time("10:30"), 3, 5)
    ]


def test_spillover_counts_idle_as_zero_and_excludes_null_utilization(run):
    source_events = [
        load("A", f"{hour}:00", power)
        for hour, power in zip(range(10, 14), (90, 90, 90, 10))
    ]
    neighbor_events = [
        load("B", "10:15", 60),
        load("B", "12:15", None),
        load("B", "13:15", 20),
    ]
    (row,) = run(
        network.overflow_spillover,
        Network(source_events + neighbor_events, COLLINEAR_STATIONS),
    )
    assert row == ("A", "B", 2.224, 2, 1, 30, 20)


def test_back_to_back_sessions_do_not_overlap(run):
    spans = [("a", "10:00", "11:00"), ("b", "10:30", "10:40"), ("c", "11:00", "11:30")]
    dataset = Network([row for span in spans for row in session(*span)], [station("A")])
    assert run(dashboards.concurrent_sessions_peak, dataset) == [
        ("A", 2, july_time("10:30"), 2, 600)
    ]


def test_ghost_episode_ends_on_positive_power_but_not_on_null(run):
    power_by_time = {
        "09:00": 0,
        "09:30": 5,
        "10:00": 0,
        "10:20": None,
        "11:00": 0,
        "11:05": 1,
    }
    dataset = Network([load("A", time, power) for time, power in power_by_time.items()])
    (episode,) = run(dashboards.ghost_connector_episodes, dataset)
    assert episode == ("A", "s", july_time("10:00"), july_time("11:00"), None, 2, 60)


def test_idle_time_includes_leading_and_trailing_calendar_intervals(run):
    dataset = Network(
        [load("A", "00:00", 72, day=3), load("A", "00:15", None, day=3)],
        COLLINEAR_STATIONS[:2],
    )
    assert run(dashboards.station_idle_time, dataset) == [
        ("A", 2, 2878, 2686, july_time("00:30", day=3), 0.025),
        ("B", 0, 2880, 2880, july_time("00:00"), 0),
    ]


def test_time_based_lags_are_zero_when_idle_and_null_before_first_interval(run):
    dataset = Network([load("A", "10:00", 40), load("A", "11:00", 20)], [station("A")])
    columns = (
        "utilization_pct",
        "clock_lag_15min",
        "clock_lag_1h",
        "clock_lag_1d",
        "clock_24h_avg",
    )
    actual = run(forecasts.clock_lag_features, dataset, *columns)
    assert actual == [(20, 0, 40, None, 10), (40, None, None, None, None)]


def test_lookback_merge_excludes_late_events_at_or_before_lower_bound(run):
    late_events = [
        event(july_time(time), loaded=july_time("09:00", day=3))
        for time in ("10:00", "10:01")
    ]
    dataset = Network(
        [event(july_time("08:00")), event(july_time("12:00")), *late_events]
    )
    merged = run(
        loads.lookback_merge,
        dataset,
        "event_timestamp",
        "load_no",
        cutoffs=[july_time("00:00", 2)],
    )
    assert merged == [
        (july_time("08:00"), 1),
        (july_time("10:01"), 2),
        (july_time("12:00"), 2),
    ]


def test_session_reconciliation_classifies_every_outcome(run):
    events = [
        *session("complete", "10:00", "11:00"),
        *session("ambiguous", "10:00", "11:00"),
        event(july_time("11:30"), END, session="ambiguous"),
        *session("bad_duration", "11:00", "10:00"),
        event(july_time("10:00"), START, session="no_end"),
        event(july_time("10:00"), END, session="no_start"),
        event(july_time("10:00"), session="no_start_no_end"),
    ]
    outcomes = run(
        quality.session_reconciliation, Network(events), "session_id", "outcome"
    )
    assert len(outcomes) == 6 and all(
        session_id == outcome for session_id, outcome in outcomes
    )


def test_feed_gaps_are_reported_between_covered_intervals(run):
    readings = [weather(july_time(time)) for time in ("10:14", "10:15", "11:07")]
    gaps = run(
        quality.feed_gaps, Network(weather=readings, prices=[price(july_time("10:00"))])
    )
    assert gaps == [("weather", "north", july_time("10:30"), july_time("11:00"), 2)]


def test_enrichment_uses_last_loaded_reading_per_interval(run):
    readings = [
        weather(july_time("10:02"), temperature=1, loaded=july_time("11:00")),
        weather(july_time("10:09")),
    ]
    dataset = Network(
        [event(july_time("10:01"))],
        [station("A")],
        readings,
        [price(july_time("09:59"))],
    )
    columns = ("reading_timestamp", "temperature_c", "price_per_kwh_usd")
    assert run(quality.aligned_feed_enrichment, dataset, *columns) == [
        (july_time("10:02"), 1, None)
    ]


def test_session_start_hour_determines_tariff(run):
    spans = [("a", "15:59", "17:00"), ("b", "20:59", "21:30"), ("c", "22:00", "22:30")]
    dataset = Network([row for span in spans for row in session(*span)], [station("A")])
    rates = run(
        dashboards.tou_tariff, dataset, "session_id", "tariff_period", "tariff_price"
    )
    assert rates == [
        ("a", "mid_peak", 0.11),
        ("b", "on_peak", 0.19),
        ("c", "off_peak", 0.07),
    ]


def test_margin_excludes_unpriced_sessions(run):
    events = session("priced", "10:00", "11:00") + session(
        "unpriced", "12:00", "13:00", 20
    )
    dataset = Network(
        events, [station("A")], prices=[price(july_time("10:00"), dollars=0.3)]
    )
    metrics = run(
        dashboards.margin_analysis, dataset, "revenue", "margin", "unpriced_cost"
    )
    assert metrics == [pytest.approx((3, 1.9, 2.2))] * 3


def test_profit_uses_effective_retail_price_and_deduplicates_costs(run, tmp_path):
    prices = [
        (1, "09:00", 0.9),
        (2, "09:00", 0.5),
        (3, "12:00", 0.6),
        (4, "11:00", None),
    ]
    columns = ("price_id", "valid_from", "retail_price_per_kwh_usd", "pricing_tier")
    price_rows = [
        dict(zip(columns, (n, july_time(time), usd, "premium")))
        for n, time, usd in prices
    ]
    add_file(tmp_path, "retail_prices", price_rows)
    cost = {
        "cost_id": 1,
        "station_id": "A",
        "cost_date": date(2026, 7, 1),
        "amount_usd": 4,
    }
    add_file(
        tmp_path,
        "station_costs",
        [cost, cost, cost | {"cost_id": 2, "station_id": "B"}],
    )
    spans = [
        ("early", "08:00", "09:30"),
        ("a", "11:30", "12:30"),
        ("b", "12:00", "13:00"),
    ]
    dataset = Network(
        [row for span in spans for row in session(*span)],
        [station("A", pricing_tier="premium")],
        prices=[price(july_time(start), dollars=0.25) for _, start, _ in spans],
    )
    profits = run(dashboards.station_profit, dataset)
    assert profits == [("A", 3, 1, 11, 5, 4, 2), ("B", 0, 0, 0, 0, 4, -4)]


def test_utilization_is_zero_for_infinite_capacity_and_null_for_nan(run):
    stations = [station("A", capacity=math.inf), station("B", capacity=math.nan)]
    dataset = Network([load(name, "10:00", 50) for name in "AB"], stations)
    utilization = run(
        tables.station_utilization, dataset, "station_id", "utilization_pct"
    )
    assert utilization == [("A", 0), ("B", None)]
