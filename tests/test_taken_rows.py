"""Test that incremental loads skip parsing rows known to have been ingested already."""

from chargeyard.models.staging import EVENTS, LOAD_TIME, RecordSpec, with_load_time
from chargeyard.plans.deliveries import Advance
from chargeyard.sources.raw import METADATA, RawTables
from tests.records import Network, july_time, raw_row
from tests.support import values

CANONICAL_EARLY_METADATA = [
    '{"CreateTime": "2026-07-02T01:59:59.999999+00:00", "offset": 7, "topic": "a.b"}',
    '{"partition":0,"CreateTime":"2026-01-31T23:00:00Z"}',
]
# Synthetic edge-case and malformed inputs.
INVALID_DATES = [
    "2026-02-29",
    "2026-02-31",
    "2026-04-31",
    "2025-13-01",
    "2026-01-00",
    "0000-01-01",
]
OTHER_METADATA = [
    *(f'{{"CreateTime": "{day}T00:00:00"}}' for day in INVALID_DATES),
    '{"CreateTime": "2026-07-02T02:00:00"}',
    '{"CreateTime": "2026-07-02 03:00:00"}',
    '{"CreateTime": "2026-07-01 03:00"}',
    '{"CreateTime": "2026-07-01T24:00:00"}',
    '{"CreateTime": "2026-07-01T00:00:00+99:00"}',
    '{"CreateTime": "2026-07-01T00:00:00", "CreateTime": "2026-07-03"}',
    '{"CreateTime": "2026-07-01T00:00:00", "Create\\u0054ime": "2026-07-03"}',
    '{"CreateTime": "2026-07-01T00:00:00", "offset": 07}',
    '{"CreateTime": "2026-07-01T00:00:00"} tail',
    '{"CreateTime": "2026-07-01T00:00:00"',
    '{"inner": {"CreateTime": "2026-07-01T00:00:00"}}',
]


def test_only_potentially_new_rows_are_parsed(spark, tmp_path, monkeypatch):
    rows = [
        raw_row("{}", metadata)
        for metadata in CANONICAL_EARLY_METADATA + OTHER_METADATA
    ] + [{}]
    raw = RawTables(spark, Network(rows).write(tmp_path))
    cutoff = july_time("02:00", 2)
    load_times = values(with_load_time(raw[EVENTS.raw_table]), METADATA, LOAD_TIME)
    deliveries = raw.deliveries(EVENTS.raw_table)
    original_parse = RecordSpec.parse
    parsed_metadata = set()

    def parse_spy(spec, df):
        parsed_metadata.update(values(df, METADATA))
        return original_parse(spec, df)

    monkeypatch.setattr(RecordSpec, "parse", parse_spy)
    second_load = Advance.plan(
        deliveries, Advance.plan(deliveries, {}, cutoff).after, None
    )
    ingested_metadata = set(values(second_load.parsed(raw, EVENTS), METADATA))
    assert ingested_metadata == {
        metadata for metadata, time in load_times if time is None or time >= cutoff
    }
    assert parsed_metadata == {*OTHER_METADATA, None}
