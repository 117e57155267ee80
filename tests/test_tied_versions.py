"""Test that large raw tables are shuffled without payloads, which still break version ties."""

import pytest

from chargeyard.models.staging import EVENTS
from chargeyard.plans import intake
from chargeyard.plans.build import build_warehouse
from chargeyard.plans.warehouse import Warehouse
from chargeyard.sources.raw import CONTENT, RawTables
from chargeyard.sources.table import Table
from tests.records import Network, july_time, event, raw_row
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_payloads_break_ties_without_being_shuffled(
    spark, tmp_path, monkeypatch, most_broadcast
):
    powers_and_offsets = {
        "tied": [(1, 1), (1, 1), (3, 1), (3, 1), (2, 1)],
        "outranked": [(8, 1), (9, 1), (4, 2)],
        "resent": [(9, 1), (6, 1), (5, 2), (6, 2)],
        "copied": [(7, 1), (7, 1)],
        None: [(1, None), (2, None)],
    }
    events = [
        event(july_time("10:00"), session=session, power=power, offset=offset)
        for session, versions in powers_and_offsets.items()
        for power, offset in versions
    ]
    # The malformed payload is synthetic test data.
    raw = RawTables(
        spark, Network(events + 2 * [raw_row("{cut", "{}")]).write(tmp_path)
    )
    warehouse = Warehouse(spark)
    original_gather = Table.gather
    shuffled_payloads = set()

    def gather_spy(table, df, *args):
        shuffled_payloads.update(values(df, CONTENT))
        return original_gather(table, df, *args)

    monkeypatch.setattr(Table, "gather", gather_spy)
    monkeypatch.setattr(intake, "SAMPLED_FROM_BYTES", 0)
    monkeypatch.setattr(intake, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(intake, "MOST_BROADCAST_TIES", most_broadcast)
    build_warehouse(raw, warehouse, ["stg_sessions"])
    staging_table = warehouse.table("stg_sessions")
    assert shuffled_payloads == {None, "{cut"}
    assert sorted(values(staging_table.changes(), "power_kw")) == [2, 3, 4, 6, 7]
    assert_same_rows(staging_table.read(), EVENTS.stage(raw[EVENTS.raw_table]))
    assert values(warehouse.quarantine(EVENTS).read(), CONTENT, "copies") == [
        ("{cut", 2)
    ]
