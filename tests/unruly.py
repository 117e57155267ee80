"""Generate a small synthetic network with far more data quality issues than a real one."""

import random
from datetime import date, datetime, timedelta

from tests.records import (
    END,
    HEARTBEAT,
    START,
    Network,
    event,
    price,
    raw_row,
    station,
    weather,
)

FIRST_DAY = datetime(2026, 7, 28)
MINUTES = 3 * 1440

# Synthetic payloads that are deliberately invalid.
INVALID_PAYLOADS = [
    '{"event_type": "HEART',
    "[]",
    "null",
    '"ping"',
    "link up",
    '{"a": 1} tail',
    "",
]


def _random_stations(rng: random.Random) -> list[dict]:
    positions = {
        **{
            f"town-{n}": (48 + rng.random() / 30, 11 + rng.random() / 20)
            for n in range(7)
        },
        **{f"placeholder-{n}": (0.0, 0.0) for n in range(4)},
        **{f"road-{n}": (30 + n * 0.0251 + n * n * 1e-5, -100.0) for n in range(6)},
        "dateline-east": (-17.0, 179.995),
        "dateline-west": (-17.001, -179.99),
        "pole-0": (89.995, 0.0),
        "pole-1": (89.99, 170.0),
        "Ünïcode 駅": (48.01, 11.02),
        "alone": (-45.0, -70.0),
        "off-the-map": (95.0, 10.0),
        "nowhere": (None, None),
    }
    return [
        station(
            station_id,
            *position,
            capacity=rng.choice(
                [50.0, 50.0, 50.0, 75.5, 120.0, 120.0, 350.0, 0.0, None]
            ),
            connectors=rng.choice([1, 2, 2, 4, 6, 0, None]),
            station_name=rng.choice([f'{station_id}, "lower" deck', None]),
            city=rng.choice(["Town", "TOWN", "", None]),
            zip_code=rng.choice(["01234", None]),
            grid_region=rng.choice(["north", "north", "south", "unfed", None]),
            utility_zone=rng.choice(
                ["ZONE_BIRCH", "ZONE_CEDAR", "ZONE_CEDAR", "unfed", None]
            ),
            pricing_tier=rng.choice(["standard", "Standard", "premium", "", None]),
            station_type=rng.choice(["workplace", "urban_garage", None]),
            install_date=rng.choice([date(2024, 1, 1), date(2026, 1, 1), None]),
        )
        for station_id, position in positions.items()
    ]


def _random_delay(rng: random.Random) -> timedelta:
    minutes = rng.choices(
        [0.02, -5, 120, 121, 1500, 2880, 3000], [80, 2, 2, 3, 9, 2, 2]
    )[0]
    return timedelta(minutes=minutes)


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.03 else default


def _random_session(rng: random.Random, station_id: str, session_id: str) -> list[dict]:
    # Start most sessions in the same few hours so that they overlap at neighboring stations.
    hour = rng.choice([1, 17, 17, 18, 23, rng.randrange(24)])
    time = FIRST_DAY + timedelta(
        days=rng.randrange(3), hours=hour, minutes=rng.randrange(60)
    )
    is_stuck, rows = rng.random() < 0.1, []
    for index, event_type in enumerate([START, *[HEARTBEAT] * rng.randrange(9), END]):
        event_key = (
            _maybe_edge_case(rng, time, None, "unsynced", time - timedelta(hours=26)),
            _maybe_edge_case(rng, event_type, None, "heartbeat", START, END),
            _maybe_edge_case(rng, station_id, None, f"{station_id} "),
            _maybe_edge_case(rng, session_id, None),
        )
        for _ in range(rng.choices([0, 1, 2, 3], [3, 85, 9, 3])[0]):
            power = (
                0.0
                if is_stuck and index != 6
                else round(rng.uniform(0, 60), rng.randrange(4))
            )
            rows.append(
                event(
                    *event_key,
                    power=_maybe_edge_case(
                        rng, power, None, "n/a", str(power), -power * 3
                    ),
                    offset=_maybe_edge_case(rng, rng.randrange(3), None),
                    loaded=_maybe_edge_case(
                        rng, time + _random_delay(rng), "unreadable"
                    ),
                    charger_id=_maybe_edge_case(
                        rng, f"{station_id}/{rng.randrange(2)}", None, ""
                    ),
                    energy_kwh_cumulative=_maybe_edge_case(
                        rng, index * 2.37, None, -1.5
                    ),
                    soc_pct=_maybe_edge_case(rng, 20 + index, 45.5, "7"),
                    user_id_hash=_maybe_edge_case(
                        rng, f"user-{rng.randrange(99)}", None, {"nested": 1}
                    ),
                )
            )
        time += timedelta(seconds=rng.choice([0, 20, 300, 900, 900, 1200.000001]))
    return rows


def _random_readings(
    rng: random.Random,
    row_factory,
    sources: list[str],
    interval_minutes: int,
    extra_field: str,
) -> list[dict]:
    rows = []
    for source in sources:
        for minute in range(0, MINUTES, interval_minutes):
            time = FIRST_DAY + timedelta(minutes=minute)
            for _ in range(rng.choices([0, 1, 2], [10, 78, 12])[0]):
                timestamp = _maybe_edge_case(
                    rng, time, None, time + timedelta(seconds=61)
                )
                value = _maybe_edge_case(
                    rng, round(rng.uniform(-0.02, 0.4), 3), None, "n/a"
                )
                kwargs = {extra_field: rng.choice([None, True, "false", 1.5])}
                rows.append(
                    row_factory(
                        timestamp,
                        _maybe_edge_case(rng, source, None),
                        value,
                        time + _random_delay(rng),
                        **kwargs,
                    )
                )
    return rows


def _random_forecast(rng: random.Random, station_id: str) -> dict:
    prediction = rng.uniform(-10, 110)
    time_offset = timedelta(
        days=rng.randrange(3), hours=17, minutes=15 * rng.randrange(8)
    )
    return {
        "station_id": _maybe_edge_case(rng, station_id, None),
        "prediction_timestamp": _maybe_edge_case(rng, FIRST_DAY + time_offset, None),
        "predicted_utilization_pct": _maybe_edge_case(
            rng, prediction, None, float("nan"), float("inf")
        ),
        "prediction_lower_80": _maybe_edge_case(
            rng, prediction - 30, None, prediction + 50
        ),
        "prediction_upper_80": _maybe_edge_case(
            rng, prediction + 30, float("nan"), float("inf")
        ),
        "model_version": rng.choice(["v1", "V1", None]),
        "predicted_at": rng.choice([FIRST_DAY, FIRST_DAY + timedelta(days=1), None]),
    }


def generate_dirty_network(seed: int = 7) -> Network:
    rng = random.Random(seed)
    stations = _random_stations(rng)
    station_ids = (
        [row["station_id"] for row in stations[1:]] + ["unregistered"] + ["town-1"] * 12
    )
    events = []
    for index in range(450):
        session_id = "reused" if rng.random() < 0.15 else f"session-{index}"
        events += _random_session(rng, rng.choice(station_ids), session_id)
    for payload in INVALID_PAYLOADS * 2:
        loaded_at = FIRST_DAY + timedelta(minutes=rng.randrange(MINUTES))
        events.append(
            raw_row(payload, rng.choice([{"CreateTime": loaded_at}, "no metadata"]))
        )
    events += rng.sample(events, 60) + events[-3:]
    rng.shuffle(events)
    return Network(
        events,
        stations,
        _random_readings(rng, weather, ["north", "south"], 15, "precipitation_mm"),
        _random_readings(rng, price, ["ZONE_BIRCH", "ZONE_CEDAR"], 5, "is_peak_hour"),
        [_random_forecast(rng, rng.choice(station_ids)) for _ in range(600)] * 2,
    )
