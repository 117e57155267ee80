"""Test the query plan properties that determine whether a job scales."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from chargeyard.models.features import with_history_features
from chargeyard.models.spatial import spatial_demand
from chargeyard.models.staging import EVENTS
from chargeyard.operators.groups import join_aggregate
from chargeyard.plans.catalog import STORED_MODELS
from chargeyard.plans.warehouse import Warehouse, open_tables
from chargeyard.queries import dashboards, quality, tables
from chargeyard.reports import alternatives, coverage
from tests.records import END, START, Network, july_time, event, station
from tests.support import assert_same_rows, get_query_plan, values


@contextmanager
def settings(spark, changes: dict[str, str]) -> Iterator[None]:
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(name)


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", STORED_MODELS)
def test_model_avoids_forced_broadcast_cross_join_and_single_partition(
    spark, unruly_warehouse, nothing_is_small, name
):
    plan = get_query_plan(open_tables(spark, unruly_warehouse).derive(name))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_json_columns_are_parsed_once_and_rows_deduplicated_before_shuffle(
    spark, unruly_dir
):
    plan = get_query_plan(open_tables(spark, unruly_dir)["station_utilization"])
    assert plan.count("from_json") == 2
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_typed_events_and_quarantine_share_one_parse(spark, unruly_dir, tmp_path):
    typed_df = tables.parse_charger_events(spark, unruly_dir, str(tmp_path))
    assert "from_json" not in get_query_plan(typed_df)
    quarantined_df = Warehouse(spark, str(tmp_path)).quarantine(EVENTS).read()
    assert (
        sum(values(quarantined_df, "copies"))
        == typed_df.filter("NOT is_valid").count()
        > 0
    )


@pytest.mark.parametrize(
    "name", ["stg_sessions", "station_utilization", "session_boundaries"]
)
def test_parsing_codegen_stays_below_jit_method_size_limit(spark, unruly_dir, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(open_tables(spark, unruly_dir)[name], "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_freshness_reads_only_metadata(spark, unruly_dir):
    assert "record_content" not in get_query_plan(
        quality.raw_freshness(spark, unruly_dir), "formatted"
    )


def test_all_lags_and_rolling_statistics_share_one_window(spark, unruly_warehouse):
    plan = get_query_plan(
        with_history_features(
            open_tables(spark, unruly_warehouse)["station_utilization"]
        )
    )
    assert (plan.count("Exchange"), plan.count("Window")) == (1, 1)


def test_station_filter_is_pushed_down_to_every_scan(spark, unruly_warehouse):
    plan = get_query_plan(
        dashboards.station_timeseries(spark, unruly_warehouse, "town-1"), "formatted"
    )
    assert plan.count("EqualTo(station_id,town-1)") == plan.count("PushedFilters") == 3


def test_period_filter_prunes_partitions(spark, unruly_warehouse):
    Warehouse(spark, unruly_warehouse).register_views()
    by_period_df = spark.sql(
        "SELECT event_id FROM stg_sessions WHERE period_start = '2026-07-29'"
    )
    assert re.search(
        r"PartitionFilters: \[.*period", get_query_plan(by_period_df, "formatted")
    )
    by_timestamp_df = spark.table("stg_sessions").filter(
        "date(event_timestamp) = '2026-07-29'"
    )
    assert by_period_df.count() == by_timestamp_df.count() > 0


def test_neighbor_pairs_are_aggregated_without_shuffle(
    spark, unruly_warehouse, nothing_is_small
):
    plan = get_query_plan(open_tables(spark, unruly_warehouse).derive("spatial_demand"))
    assert plan.index("SortMergeJoin") < plan.index("Exchange")


def test_join_aggregate_splits_skewed_partition(spark, nothing_is_small):
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, id, -1)")
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"]).select(
        "id", "count"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df)


def test_colocated_stations_avoid_pairwise_join(spark):
    """A pairwise join of 50,000 stations would produce 2.5 billion rows and hang this test."""
    num_stations = 50_000
    stations = spark.range(num_stations).selectExpr(
        "string(id) AS station_id",
        "0D AS latitude",
        "0D AS longitude",
        "50D AS max_capacity_kw",
        "2 AS total_connectors",
    )
    slots = stations.selectExpr(
        "station_id",
        "TIMESTAMP_NTZ '2026-07-01' AS timestamp_15min",
        "if(station_id = '7', 90D, 10D) AS utilization_pct",
        "5D AS total_power_kw",
        "1L AS available_connectors",
    )
    metric_columns = ("nearby_station_count", "nearby_max_utilization")
    demand = spatial_demand(slots, stations).groupBy(*metric_columns)
    assert sorted(values(demand.count())) == [
        (num_stations - 1, 10, 1),
        (num_stations - 1, 90, num_stations - 1),
    ]
    assert set(values(coverage.station_clusters(stations), "cluster_stations")) == {
        num_stations
    }
    assert set(values(coverage.radius_sweep(stations), "neighbors")) == {
        num_stations - 1
    }
    assert coverage.isolated_stations(stations).isEmpty()
    alternatives_df = alternatives.find_free_alternatives(slots, stations)
    assert values(alternatives_df, "free_neighbors", "alternative_station_id") == [
        (num_stations - 1, "0")
    ]


def count_rows_per_partition(spark, df) -> list[int]:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return values(df.groupBy(spark_partition_id()).count(), "count")


def test_skewed_session_join_is_split_across_partitions(spark):
    starts = [
        event(july_time("10:00") + timedelta(seconds=n), START) for n in range(3000)
    ]
    ends = [event(july_time(f"12:0{n}"), END) for n in range(5)]
    pair_counts = count_rows_per_partition(
        spark, Network(starts + ends).tables(spark)["completed_sessions"]
    )
    assert sum(pair_counts) == 15_000 and max(pair_counts) < 10_000


def test_dense_cell_in_one_slot_is_split_without_changing_results(spark, monkeypatch):
    stations = [
        station(str(n), 10 + n % 40 * 1e-3, 20 + n // 40 * 1e-4) for n in range(2000)
    ]
    events = [
        event(july_time("10:00"), station=str(n), power=n % 100) for n in range(2000)
    ]
    tables = Network(events, stations).tables(spark)
    split_df = tables["spatial_demand"]
    assert len(count_rows_per_partition(spark, split_df)) > 2
    monkeypatch.setattr("chargeyard.operators.proximity.has_crowd", lambda *_: False)
    assert_same_rows(split_df, tables["spatial_demand"])
