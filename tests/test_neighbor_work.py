"""Test the optimizations that minimize shuffling of slot rows in the spatial neighbor join."""

from pyspark.sql.functions import avg, lit, size

from chargeyard.models import spatial
from chargeyard.operators.proximity import (
    with_grid_cells,
    with_adaptive_grid_cells,
    shard_dense_cells,
)
from tests.records import Network, july_time, event, station
from tests.support import assert_same_rows, values


def make_point_grid(spark, spacing_degrees: float):
    return spark.range(1600).selectExpr(
        f"10 + id % 40 * {spacing_degrees}D AS latitude",
        f"20 + (id div 40) * {spacing_degrees}D AS longitude",
    )


def test_adaptive_grid_uses_coarse_cells_unless_points_are_dense(spark):
    sparse_df = make_point_grid(spark, 0.013)
    dense_df = make_point_grid(spark, 0.002)
    assert (
        with_adaptive_grid_cells(sparse_df, 3.0).agg(avg(size("reach"))).first()[0]
        < 2.5
    )
    assert_same_rows(
        with_adaptive_grid_cells(dense_df, 3.0).select("cell.*"),
        shard_dense_cells(with_grid_cells(dense_df, 3.0)).select("cell.*"),
    )


def test_preaggregating_only_colocated_stations_preserves_spatial_demand(
    spark, monkeypatch
):
    stations = [station("A"), station("B"), station("C", 10.01)]
    stations += [station("twice", 10.02), station("twice", None)]
    station_ids = ["A", "B", "C", "twice"]
    events = [
        event(july_time("10:00"), station=station_id, power=20 * n)
        for n, station_id in enumerate(station_ids, 1)
    ]
    tables = Network(events, stations).tables(spark)
    get_locations = spatial._places
    assert values(
        get_locations(tables["dim_station"]).filter("is_alone"), "station_id"
    ) == ["C"]
    demand = tables["spatial_demand"].toArrow()
    all_colocated_df = get_locations(tables["dim_station"]).withColumn(
        "is_alone", lit(False)
    )
    monkeypatch.setattr(spatial, "_places", lambda _: all_colocated_df)
    assert demand.num_rows == 4
    assert_same_rows(demand, tables["spatial_demand"], tolerance=0)
