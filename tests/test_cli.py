from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from chargeyard.cli import main
from chargeyard.queries import dashboards, loads
from chargeyard.queries.lookup import discover_queries, parse_parameters
from chargeyard.sources.raw import STATIONS
from tests.records import add_file, arrow_table, july_time, event


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_parse_parameters_casts_to_declared_types():
    args = ["output_dir=7", "lookback=90min", "cutoffs=2026-07-02,2026-07-03T02:00"]
    assert parse_parameters(loads.lookback_merge, args) == {
        "output_dir": "7",
        "lookback": timedelta(minutes=90),
        "cutoffs": [datetime(2026, 7, 2), datetime(2026, 7, 3, 2)],
    }
    params = parse_parameters(dashboards.tou_tariff, ['zone_offsets={"z": 0.5}'])
    assert params == {"zone_offsets": {"z": 0.5}}
    with pytest.raises(ValueError, match="no parameter"):
        parse_parameters(dashboards.tou_tariff, ["radius=3"])


def test_failed_data_tests_return_nonzero_exit_code(spark, unruly_warehouse):
    assert main(["test", unruly_warehouse]) == 1


def test_ingest_to_query_end_to_end(spark, tmp_path):
    raw_dir, warehouse_dir, result_dir = (
        str(tmp_path / name) for name in ("raw", "warehouse", "answer")
    )
    header = ",".join(arrow_table(STATIONS, []).column_names)
    (tmp_path / "registry.csv").write_text(
        f"{header}\r\nA,,1,2,,,,,,50,2,,,2026-01-01\r\n"
    )
    assert main(["load-registry", str(tmp_path / "registry.csv"), raw_dir]) == 0
    for offset in (1, 2):
        payload = event(july_time(f"10:0{offset}"))["record_content"].encode()
        message = dict(
            topic="t", partition_no=0, message_offset=offset, message_value=payload
        )
        add_file(tmp_path, "charger_messages", [message])
        assert main(["ingest", raw_dir, "--backlog", str(tmp_path)]) == 0
        assert (
            main(
                ["catch-up", raw_dir, warehouse_dir, "--tables", "station_utilization"]
            )
            == 0
        )
    assert (
        main(["query", "utilization_trend", warehouse_dir, "--save", result_dir]) == 0
    )
    assert pq.read_table(result_dir)["avg_utilization_pct"].to_pylist() == [40]

    with pytest.raises(ValueError, match="cannot write"):
        main(["stream", raw_dir, warehouse_dir])
    streaming_dir = str(tmp_path / "live")
    count_dir = str(tmp_path / "count")
    assert main(["stream", raw_dir, streaming_dir, "--tables", "stg_sessions"]) == 0
    assert (
        main(
            [
                "sql",
                streaming_dir,
                "SELECT count(*) AS n FROM stg_sessions",
                "--save",
                count_dir,
            ]
        )
        == 0
    )
    assert pq.read_table(count_dir)["n"].to_pylist() == [2]
