"""Test approximate aggregates against exact results."""

import math

import pandas as pd

from chargeyard.queries import dashboards
from chargeyard.queries.sql import load_sql_statements
from chargeyard.reports.sketches import daily_distincts
from tests.support import assert_same_rows, run_sql

SQL = load_sql_statements()


def is_quantile(estimate: float, sample: pd.Series, quantile: float) -> bool:
    sorted_values = sorted(sample)
    min_rank = max(math.floor((quantile - 0.01) * len(sorted_values)), 1)
    return (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_values))
        ]
    )


def test_distinct_counts_are_within_five_percent(spark, sample_dir, unruly_dir):
    for data_dir in (str(sample_dir), unruly_dir):
        events = (
            run_sql(SQL["parsed_events"], data_dir)
            .to_pandas()
            .dropna(subset="event_timestamp")
        )
        groups = {
            None: events,
            **dict(list(events.groupby(events.event_timestamp.dt.date))),
        }
        estimates = dashboards.approx_daily_distincts(spark, data_dir).collect()
        assert len(estimates) == len(groups)
        for row in estimates:
            group = groups[row.event_date]
            assert (row.scope, row.raw_rows) == (
                "day" if row.event_date else "all",
                len(group),
            )
            exact_counts = group[["user_id_hash", "charger_id", "session_id"]].nunique()
            for estimate, exact in zip(
                (row.drivers, row.chargers, row.sessions), exact_counts
            ):
                assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    events = spark.range(120_000).selectExpr(
        "make_timestamp_ntz(2026, 7, 1 + int(id % 2), 0, 0, 0) AS event_timestamp",
        *[
            f"string(id) AS {name}"
            for name in ("user_id_hash", "charger_id", "session_id")
        ],
    )
    estimates = daily_distincts(events.coalesce(1))
    estimates_with_duplicates = daily_distincts(
        events.union(events.where("id % 3 = 0")).repartition(5)
    )
    assert_same_rows(
        estimates.drop("raw_rows"), estimates_with_duplicates.drop("raw_rows")
    )
    assert all(
        0 < abs(row.sessions / row.raw_rows - 1) < 0.05 for row in estimates.collect()
    )


def test_utilization_quantiles_are_within_one_percent_in_rank(spark, sample_warehouse):
    slots = run_sql(SQL["station_utilization"], sample_warehouse).to_pandas()
    stations = run_sql(SQL["dim_station"], sample_warehouse).to_pandas()
    slots = slots.dropna(subset="utilization_pct").merge(stations, "left", "station_id")
    groups = slots.groupby(
        [slots.station_type.fillna("none"), "hour_of_day"]
    ).utilization_pct
    estimates = dashboards.approx_utilization_quantiles(
        spark, sample_warehouse
    ).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        sample = groups.get_group((row.station_type or "none", row.hour_of_day))
        assert row.slot_rows == len(sample)
        assert all(
            is_quantile(row[f"p{pct}"], sample, pct / 100) for pct in (50, 90, 99)
        )


def test_session_quantiles_are_within_one_percent_in_rank(spark, sample_warehouse):
    groups = (
        run_sql(SQL["charging_sessions"], sample_warehouse)
        .to_pandas()
        .groupby("station_id")
    )
    estimates = dashboards.approx_session_quantiles(spark, sample_warehouse).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group(row.station_id)
        assert row.sessions == len(group)
        for name, sample in (
            ("duration", group.duration_minutes),
            ("energy", group.energy_kwh),
        ):
            assert all(
                is_quantile(row[f"{name}_p{pct}"], sample, pct / 100)
                for pct in (50, 95)
            )
