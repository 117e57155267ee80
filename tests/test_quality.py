import math
from datetime import timedelta

from chargeyard.forecast.model import BoostingParams
from chargeyard.plans import daily
from chargeyard.plans.daily import DailyRun
from chargeyard.plans.warehouse import Warehouse
from chargeyard.queries import LAST_NIGHTLY_RUN, quality
from chargeyard.queries.sql import load_sql_statements
from chargeyard.sources.raw import RawTables
from tests.records import Network, july_time, event, station
from tests.support import run_sql, stopping_before_publishing, values

SQL = load_sql_statements()

# A failing value for each type of data quality check.
INVALID_VALUES = {
    "not_null": None,
    "accepted_values": "UNHEARD_OF",
    "relationships": "unheard of",
    "range": -1,
    "symmetry": 77,
}


def test_stale_input_fails_daily_run_after_one_retry(
    spark, unruly_dir, tmp_path, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(daily, "sleep", retry_delays.append)
    as_of = LAST_NIGHTLY_RUN + timedelta(days=30)
    status = quality.daily_run(
        spark, unruly_dir, str(tmp_path), as_of, timedelta(minutes=5)
    )
    assert (
        values(status, "status", "measure") == [("failed", 0)] + [("skipped", None)] * 5
    )
    assert retry_delays == [300]
    assert not (tmp_path / "staging").exists()


def test_daily_run_with_quarantine_resumes_from_failed_step(
    spark, unruly_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    daily_run = DailyRun(
        RawTables(spark, unruly_dir),
        warehouse,
        LAST_NIGHTLY_RUN,
        screened=True,
        retry_wait=timedelta(0),
        boosting=BoostingParams(trees=3),
    )
    with stopping_before_publishing("fact_predictions_raw.parquet"):
        assert not daily_run.run()
    assert values(daily_run.status(), "status") == ["success"] * 4 + [
        "failed",
        "skipped",
    ]

    for _ in range(2):
        status = quality.daily_run_quarantined(spark, unruly_dir, str(tmp_path))
        assert values(status, "status") == ["success"] * 6
        assert (
            daily.prediction_table(warehouse).read().count()
            == values(status, "measure")[4]
            > 0
        )
    assert warehouse.finished_loads() == 1
    for name in ("dim_station", "stg_sessions", "stg_weather", "stg_grid_pricing"):
        quarantined_count = (
            warehouse.screened_out(name).read().dropna(subset="reason").count()
        )
        assert quarantined_count > 0
        assert (
            quarantined_count + warehouse.get(name).count()
            == run_sql(SQL[name], unruly_dir).num_rows
        )


def test_rows_from_failed_daily_run_are_loaded_by_next_run(spark, tmp_path):
    def make_readings(day: int) -> list[dict]:
        times = [july_time("20:00", day) + timedelta(minutes=15 * n) for n in range(20)]
        return [
            event(time, station=name, power=time.minute)
            for time in times
            for name in "ABC"
        ]

    stations = [
        station("A"),
        station("B", capacity=math.inf),
        station("C", capacity=math.nan),
    ]
    raw_dir = Network(make_readings(27) + make_readings(30), stations).write(
        tmp_path / "raw"
    )
    run_times = [july_time("02:00", day) for day in (30, 31)]
    for _ in range(2):
        report = quality.daily_run_incremental(
            spark, raw_dir, str(tmp_path / "out"), run_times, patience=1
        )
        assert (
            values(report, "status") == ["failed"] + ["skipped"] * 5 + ["success"] * 6
        )
    assert [row[:2] for row in values(report.dropna())] == [(2, 4)]
    warehouse = Warehouse(spark, tmp_path / "out")
    assert warehouse.get("stg_sessions").count() == 80
    assert (
        daily.prediction_table(warehouse).read().count()
        == values(report, "measure")[10]
        > 0
    )
    assert values(warehouse.screened_out("dim_station").read(), "station_id") == ["C"]
