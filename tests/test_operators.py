"""Test the generic operators against brute-force reference implementations."""

import math
import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, count

from chargeyard.operators import groups, proximity
from chargeyard.operators.components import connected_components
from chargeyard.operators.running import with_running_total
from chargeyard.operators.subtotals import aggregate_by_scope
from chargeyard.sources.literals import create_local_df
from tests.support import values

POINT_SCHEMA = "id int, latitude double, longitude double"


def haversine_km(p, q) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*p[1:], *q[1:]))
    a = math.sin((lat2 - lat1) / 2) ** 2
    b = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 12742 * math.asin(min(1, math.sqrt(a + b)))


def reference_connected_components(edges) -> dict:
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent if find_root(node) != node}


@pytest.fixture(scope="module")
def globe() -> list[tuple]:
    """Return polar, antimeridian, clustered, co-located and globally scattered points."""
    rng = random.Random(3)
    coordinates = [
        (90.0, 0.0),
        (-90.0, 77.0),
        (12.0, 180.0),
        (12.0, -180.0),
        *[(0.0, 0.0)] * 12,
    ]
    for _ in range(50):
        coordinates += [
            (rng.choice([1, -1]) * rng.uniform(89.9, 90), rng.uniform(-180, 180)),
            (rng.uniform(59.9, 60.1), rng.choice([1, -1]) * rng.uniform(179.8, 180)),
            (rng.uniform(42.2, 42.35), rng.uniform(-71.2, -71.0)),
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        ]
    return [(point_id, *lat_lon) for point_id, lat_lon in enumerate(coordinates)]


@pytest.mark.parametrize("radius", [0.5, 3.0, 900.0, 25_000.0])
def test_radius_join_finds_every_pair_once(spark, globe, radius, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_SHARD", 5)
    points = proximity.with_grid_cells(
        create_local_df(spark, globe, POINT_SCHEMA), radius
    )
    actual = values(
        proximity.join_within_radius(points, points, radius), "id", "near.id"
    )
    expected = [
        (p[0], q[0]) for p, q in product(globe, globe) if haversine_km(p, q) <= radius
    ]
    assert sorted(actual) == expected


def test_connectivity_edges_are_sparse_and_preserve_components(spark, globe):
    points = proximity.with_connectivity_grid(
        create_local_df(spark, globe, POINT_SCHEMA), 3.0
    )
    edges = values(proximity.build_connectivity_edges(points, "id", 3.0).distinct())
    pairs = [(p[0], q[0]) for p, q in product(globe, globe) if haversine_km(p, q) <= 3]
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )
    assert len(edges) < 2 * len(globe) < len(pairs)


def test_nearest_neighbor_is_found_at_any_distance(spark, globe):
    result_df = proximity.find_nearest_beyond_radius(
        create_local_df(spark, globe, POINT_SCHEMA), "id", 3.0
    )
    nearest = {
        p[0]: min((haversine_km(p, q), q[0]) for q in globe if q is not p)
        for p in globe
    }
    expected = [
        (point_id, neighbor_id, pytest.approx(km))
        for point_id, (km, neighbor_id) in nearest.items()
        if km > 3
    ]
    assert sorted(values(result_df)) == expected


def test_nearest_neighbor_handles_antipodal_and_single_points(spark):
    antipodes = [(1, 40.0, 170.0), (2, -40.0, -10.0)]
    antipodal_df = proximity.find_nearest_beyond_radius(
        create_local_df(spark, antipodes, POINT_SCHEMA), "id", 3.0
    )
    assert sorted(values(antipodal_df, "id", "nearest")) == [(1, 2), (2, 1)]
    single_df = proximity.find_nearest_beyond_radius(
        create_local_df(spark, antipodes[:1], POINT_SCHEMA), "id", 3.0
    )
    assert values(single_df) == [(1, None, None)]


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(n, n + 1) for n in range(1000, 1200)],
        *[(2500, n) for n in range(2000, 2400)],
        *[(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(160)],
        (9000, 9000),
    ]
    actual = values(
        connected_components(create_local_df(spark, edges * 2, "a int, b int"))
    )
    assert sorted(actual) == sorted(reference_connected_components(edges).items())


def test_running_total_spans_range_partitions_with_skewed_key(spark):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aaab"), step, rng.randrange(-5, 9)) for step in range(2000)
    )
    unordered_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, step int, n int"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        totals_df = with_running_total(unordered_df, ["key", "step"], col("n"), "total")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert values(totals_df.orderBy("key", "step"), "total") == list(
        accumulate(n for *_, n in rows)
    )


def test_grand_total_row_is_returned_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "key string, n int")
    totals_df = aggregate_by_scope(empty_df, {"key": ["key"], "all": []}, [count("n")])
    assert values(totals_df) == [("all", None, 0)]
