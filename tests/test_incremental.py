"""Test that tables match a full build of the ingested rows after each incremental load or restart."""

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from chargeyard.models.anomalies import ANOMALIES, FLAG_KEY
from chargeyard.models.staging import EVENTS
from chargeyard.plans import incremental
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.catalog import STORED_MODELS, Settings
from chargeyard.plans.nightly import run_incremental_load
from chargeyard.plans.warehouse import Warehouse
from chargeyard.quality.screening import VALIDATED_MODELS
from chargeyard.queries import NIGHTLY_CUTOFFS, loads
from chargeyard.queries.sql import load_sql_statements
from chargeyard.sources.raw import ACKNOWLEDGEMENTS, SCHEMAS, STATIONS, RawTables
from tests.records import (
    END,
    START,
    Network,
    add_file,
    arrow_table,
    july_time,
    event,
    raw_row,
    station,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql,
    stopping_before_publishing,
    values,
)
from tests.unruly import INVALID_PAYLOADS, generate_dirty_network

SQL = load_sql_statements()


def assert_equals_full_build(
    warehouse: Warehouse, raw_dir: str, table_names=STORED_MODELS
) -> None:
    for name in table_names:
        if name in SQL:
            assert_same_rows(warehouse.get(name), run_sql(SQL[name], raw_dir))


def filter_loaded_before(network: Network, cutoff: datetime) -> Network:
    def filter_rows(rows: list[dict]) -> list[dict]:
        timestamped_rows = [
            row for row in rows if '"CreateTime": "2' in row["record_metadata"]
        ]
        cutoff_iso = cutoff.isoformat()
        return [
            row
            for row in timestamped_rows
            if json.loads(row["record_metadata"])["CreateTime"] < cutoff_iso
        ]

    feeds = {
        name: filter_rows(getattr(network, name))
        for name in ("events", "weather", "prices")
    }
    return replace(network, **feeds)


def flags_of(raw_dir: str) -> set[tuple]:
    flags = run_sql(SQL["anomaly_flags"], raw_dir)
    return set(zip(*(flags[name].to_pylist() for name in FLAG_KEY)))


def test_three_nightly_loads_match_full_build_after_second_load_crashes(
    spark, unruly_dir, tmp_path
):
    raw = RawTables(spark, unruly_dir)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    snapshot_dirs = [
        filter_loaded_before(generate_dirty_network(), cutoff).write(
            tmp_path / f"night-{index}"
        )
        for index, cutoff in enumerate(NIGHTLY_CUTOFFS)
    ]
    run_incremental_load(raw, warehouse, until=NIGHTLY_CUTOFFS[0])
    assert_equals_full_build(warehouse, snapshot_dirs[0])

    with stopping_before_publishing("spatial_demand"), pytest.raises(SimulatedCrash):
        run_incremental_load(raw, warehouse, until=NIGHTLY_CUTOFFS[1])
    with stopping_before_publishing("anomaly_flags"), pytest.raises(SimulatedCrash):
        run_incremental_load(raw, warehouse, until=NIGHTLY_CUTOFFS[1])
    row_counts_df = loads.warehouse_incremental_build(
        spark, unruly_dir, warehouse.folder.path
    )
    assert_equals_full_build(warehouse, unruly_dir)

    for load_no, raw_dir in ((2, snapshot_dirs[1]), (3, unruly_dir)):
        expected = run_sql(SQL["warehouse_full_build"], raw_dir).drop_columns("layer")
        assert_same_rows(
            row_counts_df.filter(f"load_no = {load_no}").drop("load_no"), expected
        )

    changes = values(warehouse.flag_changes().read(), "load_no", "change", *FLAG_KEY)
    flag_snapshots = [set(), *map(flags_of, [*snapshot_dirs, unruly_dir])]
    expected = []
    for load_no, (before, after) in enumerate(
        zip(flag_snapshots, flag_snapshots[1:]), start=1
    ):
        expected += [(load_no, "raised", *flag) for flag in after - before]
        expected += [(load_no, "withdrawn", *flag) for flag in before - after]
    assert sorted(changes) == sorted(expected)
    assert any(change == "withdrawn" for _, change, *_ in changes)

    invalid_rows = [
        row
        for row in generate_dirty_network().events
        if row["record_content"] in INVALID_PAYLOADS
    ]
    assert sum(values(warehouse.quarantine(EVENTS).read(), "copies")) == len(
        invalid_rows
    )


def test_loads_after_full_build_ingest_new_rows_regardless_of_load_time(
    spark, tmp_path
):
    raw = RawTables(spark, tmp_path)
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def load_events(*events: dict) -> list[tuple]:
        Network(list(events)).write(tmp_path)
        run_incremental_load(raw, warehouse, ["stg_sessions"])
        staged_df = warehouse.table("stg_sessions").read(with_load_no=True)
        return sorted(values(staged_df, "session_id", "power_kw", "load_no"))

    initial_events = [
        event(
            july_time("10:00"),
            session="a",
            power=1,
            offset=5,
            loaded=july_time("12:00"),
        ),
        event(july_time("10:00"), session="b", power=2, loaded=datetime(2999, 1, 1)),
        raw_row(INVALID_PAYLOADS[0], {"CreateTime": july_time("12:00")}),
    ]
    Network(initial_events).write(tmp_path)
    build_warehouse(raw, warehouse, ["stg_sessions"])
    expected = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)]
    same_load_time_event = event(
        july_time("10:00"), session="c", power=3, loaded=july_time("12:00")
    )
    stale_event = event(
        july_time("10:00"), session="a", power=9, offset=4, loaded=july_time("13:00")
    )
    assert load_events(same_load_time_event, stale_event) == expected
    assert load_events() == expected
    late_event = event(
        july_time("10:00"), session="d", power=4, loaded=july_time("11:30")
    )
    assert load_events(late_event) == [*expected, ("d", 4, 4)]
    assert values(warehouse.quarantine(EVENTS).read(), "copies") == [1]
    lesser_payload = event(
        july_time("10:00"), session="c", power=2, loaded=july_time("12:00")
    )
    greater_payload = event(
        july_time("10:00"), session="d", power=5, loaded=july_time("11:30")
    )
    assert load_events(lesser_payload, greater_payload, initial_events[2]) == [
        *expected,
        ("d", 5, 5),
    ]
    assert values(warehouse.quarantine(EVENTS).read(), "copies") == [2]

    with pytest.raises(ValueError, match="other settings"):
        run_incremental_load(
            raw, Warehouse(spark, warehouse.folder.path, Settings(radius_km=5.0))
        )


def test_load_write_amplification_is_at_most_2x(spark, sample_dir, tmp_path):
    raw = RawTables(spark, sample_dir)
    warehouse = Warehouse(spark, tmp_path)

    def load_and_count_rows_on_disk(until: datetime) -> int:
        run_incremental_load(raw, warehouse, ["stg_sessions"], until)
        files = (tmp_path / "staging/stg_sessions").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    before, after = map(load_and_count_rows_on_disk, NIGHTLY_CUTOFFS)
    changed_count = (
        warehouse.table("stg_sessions")
        .read(with_load_no=True)
        .filter("load_no = 2")
        .count()
    )
    assert 0 < changed_count <= after - before <= 2 * changed_count < before / 5


def test_late_event_does_not_recompute_distant_stations(spark, tmp_path, monkeypatch):
    stations = [
        station("A"),
        station("near", latitude=10.01),
        station("far", latitude=50.0),
    ]
    events = [event(july_time("10:00"), station=name) for name in ("A", "near", "far")]
    raw = RawTables(spark, Network(events, stations).write(tmp_path))
    warehouse = Warehouse(spark)
    run_incremental_load(raw, warehouse, ["spatial_demand"])
    recomputed_ids = []
    original_spatial_demand = incremental.spatial_demand

    def spy_spatial_demand(*inputs, only):
        recomputed_ids.extend(values(only, "station_id"))
        return original_spatial_demand(*inputs, only=only)

    monkeypatch.setattr(incremental, "spatial_demand", spy_spatial_demand)
    Network([event(july_time("10:01"))]).write(tmp_path)
    run_incremental_load(raw, warehouse, ["spatial_demand"])
    assert sorted(recomputed_ids) == ["A", "near"]


def test_validated_loads_match_full_build_when_corrections_change_validity(
    spark, tmp_path
):
    def make_event_versions(
        time: str, event_type: str, session: str, power: float, corrected_power: float
    ) -> list[dict]:
        versions = ((power, 1, None), (corrected_power, 2, july_time("09:00", day=30)))
        return [
            event(july_time(time), event_type, "town-1", session, *version)
            for version in versions
        ]

    valid_to_invalid = [
        *make_event_versions("03:00", START, "x", 9e3, -1),
        *make_event_versions("03:40", END, "x", 1, 1),
    ]
    invalid_to_valid = [
        *make_event_versions("05:00", START, "y", -1, 9e3),
        *make_event_versions("05:40", END, "y", 1, 1),
    ]
    network = generate_dirty_network()
    raw_dir = replace(
        network, events=network.events + valid_to_invalid + invalid_to_valid
    ).write(tmp_path)
    raw = RawTables(spark, raw_dir)
    incremental_build = Warehouse(spark)
    full_build = Warehouse(spark)
    partial_registry_df = raw[STATIONS].filter("station_id != 'town-2'")
    run_incremental_load(
        raw,
        incremental_build,
        until=NIGHTLY_CUTOFFS[0],
        screened=True,
        registry=partial_registry_df,
    )
    assert "x" in values(incremental_build.get("charging_sessions"), "session_id")
    run_incremental_load(raw, incremental_build, screened=True)
    assert {"x", "y"} & set(
        values(incremental_build.get("charging_sessions"), "session_id")
    ) == {"y"}

    build_warehouse(raw, full_build, screened=True)
    for name in STORED_MODELS:
        assert_same_rows(incremental_build.get(name), full_build.get(name))
    for name in VALIDATED_MODELS:
        assert_same_rows(
            incremental_build.screened_out(name).read(),
            full_build.screened_out(name).read(),
        )


def test_acknowledgements_apply_to_existing_and_new_flags_and_survive_rebuild(
    spark, tmp_path
):
    rng = random.Random(3)
    network = generate_dirty_network()
    acks = []
    for ack_id in range(400):
        start = july_time("00:00", day=26) + timedelta(minutes=15 * rng.randrange(480))
        acks.append(
            {
                "ack_id": ack_id,
                "station_id": rng.choice(
                    [None, *(s["station_id"] for s in network.stations)]
                ),
                "anomaly_type": rng.choice([None, None, *ANOMALIES]),
                "covers_from": start,
                "covers_to": start
                + timedelta(minutes=rng.choice([-15, 15, 240, 4000, 10**7])),
                "action": rng.choice(["resolve", "resolve", "reopen", "Resolve", None]),
                "acknowledged_at": july_time("02:00", day=rng.randint(28, 31)),
            }
        )
    raw_dir = network.write(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    add_file(raw_dir, ACKNOWLEDGEMENTS, acks + acks[:20])
    raw = RawTables(spark, raw_dir)
    warehouse = Warehouse(spark, output_dir)
    early_acks_df = raw[ACKNOWLEDGEMENTS].filter("day(acknowledged_at) = 28")
    run_incremental_load(
        raw,
        warehouse,
        ["anomaly_flags"],
        NIGHTLY_CUTOFFS[0],
        acknowledgements=early_acks_df,
    )
    with stopping_before_publishing("anomaly_flags"), pytest.raises(SimulatedCrash):
        loads.resolve_anomalies(spark, raw_dir, output_dir)

    flag_states_df = loads.resolve_anomalies(spark, raw_dir, output_dir)
    expected = run_sql(SQL["resolved_flags"], raw_dir)
    assert set(values(flag_states_df, "load_no")) == {2, 3}
    assert_same_rows(flag_states_df.filter("load_no = 3").drop("load_no"), expected)
    build_warehouse(raw, warehouse, ["anomaly_flags"])
    resolved_count = sum(values(warehouse.get("anomaly_flags"), "is_resolved"))
    assert resolved_count == sum(expected["is_resolved"].to_pylist()) > 0


def test_late_arriving_slot_withdraws_spike_flag_dated_weeks_later(spark, tmp_path):
    events = [
        event(july_time("10:00", day=1), power=10),
        event(july_time("10:00", day=25), power=90),
        event(july_time("10:00", day=9), power=70, loaded=july_time("10:00", day=30)),
    ]
    raw_dir = Network(events, [station("A")]).write(tmp_path)
    changes_df = loads.anomaly_flags_incremental(
        spark, raw_dir, cutoffs=[july_time("00:00", day=29)]
    )
    assert sorted(values(changes_df, "load_no", "change", "detected_at")) == [
        (1, "raised", july_time("10:00", day=25)),
        (2, "raised", july_time("10:00", day=9)),
        (2, "withdrawn", july_time("10:00", day=25)),
    ]


def test_registry_changes_propagate_to_stored_rows(spark, tmp_path):
    events = [event(july_time("10:00"), station=name, power=95) for name in "ABCD"]
    network = Network(events, [station(name) for name in "ABC"])
    raw = RawTables(spark, network.write(tmp_path / "raw"))
    warehouse = Warehouse(spark, tmp_path / "warehouse", Settings(period_hours=1))
    run_incremental_load(raw, warehouse, ["anomaly_flags"])

    registry = [station("A", capacity=200.0), station("B", latitude=55.0), station("D")]
    registry_df = spark.createDataFrame(
        arrow_table(STATIONS, registry), SCHEMAS[STATIONS]
    )
    raw.registry().replace(registry_df)
    with stopping_before_publishing("spatial_demand"), pytest.raises(SimulatedCrash):
        run_incremental_load(raw, warehouse, ["anomaly_flags"])
    run_incremental_load(raw, warehouse, ["anomaly_flags"])
    changes = sorted(
        values(warehouse.registry_changes().read(), "station_id", "change")
    )
    assert changes == [
        ("A", "changed"),
        ("B", "changed"),
        ("C", "removed"),
        ("D", "added"),
    ]
    table_names = ["station_utilization", "spatial_demand", "anomaly_flags"]
    assert_equals_full_build(
        warehouse, Network(events, registry).write(tmp_path / "now"), table_names
    )
