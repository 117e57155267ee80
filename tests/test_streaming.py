"""Test that streams match batch results regardless of micro-batch boundaries or interruptions."""

import json
import os
import random
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from chargeyard.plans.warehouse import open_tables
from chargeyard.queries.sql import load_sql_statements
from chargeyard.sources import feed_files
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.raw import RawTables
from chargeyard.streaming import topic
from tests.records import add_file, july_time
from tests.support import SimulatedCrash, stopping_before_publishing, values
from tests.unruly import generate_dirty_network

SQL = load_sql_statements()


@pytest.fixture(scope="module")
def two_files(tmp_path_factory) -> str:
    """Write the dirty network dataset with its events split across two files."""
    network = generate_dirty_network()
    raw_dir = tmp_path_factory.mktemp("two_files")
    replace(network, events=network.events[::2]).write(raw_dir)
    add_file(raw_dir, "raw_charger_sessions", network.events[1::2])
    return str(raw_dir)


def test_backlog_is_ingested_in_bounded_batches(spark, tmp_path):
    messages = [
        {"topic": "t", "partition_no": 0, "message_offset": n, "message_value": b"{}"}
        for n in range(10)
    ]
    add_file(tmp_path, "charger_messages", messages)
    backlog = RawTables(spark, tmp_path)
    target = RawTables(spark, tmp_path / "raw")
    for _ in range(2):
        bounded_stream = topic.stream_backlog(
            backlog.stream("charger_messages"), target, batch_limit=4
        )
        topic.start_ingest(bounded_stream, target).awaitTermination()
    assert sorted(values(topic.batch_size_table(target).read(), "messages")) == [
        2,
        4,
        4,
    ]
    assert target["raw_charger_sessions"].count() == 10


def test_kafka_records_are_mapped_to_backlog_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    record = (b"k", b"v", "t", 1, 2, july_time("10:00").replace(tzinfo=UTC))
    records = create_local_df(spark, [record], f"{schema}, timestamp timestamp")
    assert values(topic.from_kafka_records(records)) == [
        (2, 1, "t", b"k", b"v", july_time("10:00"))
    ]


def test_each_feed_file_is_loaded_once_or_rejected(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    target = RawTables(spark, tmp_path / "raw")
    reading = json.dumps(
        {"region_id": "north", "zone_id": "z", "timestamp": "2026-07-01T10:00Z"}
    )

    def write_file(
        path: str, body: str, modified_at: datetime = july_time("10:01")
    ) -> None:
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(body)
        os.utime(landing_dir / path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)

    def load() -> None:
        feed_files.load_new_files(str(landing_dir), target)

    write_file("weather/2026/07/01/north 10+00%.json", reading.replace(", ", ",\n"))
    write_file("weather/2026/07/01/error.json", "<html>made-up error page</html>")
    write_file("weather/2026/07/01/no bytes+.json", "")
    for invalid_path in (
        "weather/2026/02/30/a.json",
        "Weather/2026/07/01/a.json",
        "weather/a.json",
    ):
        write_file(invalid_path, reading)
    write_file("weather/2026/07/01/a.json.tmp", reading)
    load()
    write_file("grid_pricing/2026/06/01/old.json", reading, datetime(2026, 6, 1))
    write_file("weather/2026/07/02/bare.json", "{}")
    edge_case_paths = [
        f"weather/2026/07/03/{name}.json" for name in (".d", "R_10:15", "_u")
    ]
    for path in edge_case_paths:
        write_file(path, "{}")
    with stopping_before_publishing("raw_grid_pricing.parquet"), pytest.raises(
        SimulatedCrash
    ):
        load()
    load()
    load()

    loaded_df = feed_files.loaded_files(target).orderBy("file_path")
    assert values(
        loaded_df, "file_path", "landing_date", "source_id", "reading_timestamp"
    ) == [
        ("grid_pricing/2026/06/01/old.json", date(2026, 6, 1), "z", july_time("10:00")),
        (
            "weather/2026/07/01/north 10+00%.json",
            date(2026, 7, 1),
            "north",
            july_time("10:00"),
        ),
        ("weather/2026/07/02/bare.json", date(2026, 7, 2), None, None),
        *((path, date(2026, 7, 3), None, None) for path in edge_case_paths),
    ]
    assert target["raw_weather_readings"].count() == 5
    rejected_df = feed_files.rejected_files(target)
    assert sorted(values(rejected_df, "file_path", "reason")) == [
        ("weather/2026/07/01/error.json", "no_json_object"),
        ("weather/2026/07/01/no bytes+.json", "empty"),
    ]
    staged_df = open_tables(spark, target.folder.path)["stg_grid_pricing"]
    assert values(staged_df, "_kafka_timestamp") == [datetime(2026, 6, 1)]
