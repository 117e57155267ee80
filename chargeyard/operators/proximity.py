"""Distance joins, implemented as equi-joins on grid cells.

All inputs must have valid ``latitude`` and ``longitude`` columns. A joined row contains the point's
columns, a ``near`` struct with the neighbor's columns, and the unrounded ``distance_km``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chargeyard.functions.geo import (
    CELL_DIAMETER,
    KM_PER_DEGREE,
    cells_within_radius,
    grid_cell,
    haversine_km,
)
from chargeyard.operators.groups import (
    ROWS_PER_SHARD,
    has_crowd,
    join_aggregate,
    join_sharded,
)
from chargeyard.sources.scratch import materialize

POSITION = ("latitude", "longitude")

_MIN_CELL_KM = 1e-4
_LEVEL_GROWTH = 3
_WIDE_CELL_RADII = 4
_MAX_DENSE_FRACTION = 0.25


def with_grid_cells(
    points: DataFrame, radius_km: float, cell_km: float | None = None
) -> DataFrame:
    """Add each point's ``cell`` and its ``reach``, the cells that overlap its search radius.

    The cell width defaults to the search diameter, so a search covers about four cells.
    """
    cell_km = cell_km or 2 * radius_km
    if cell_km < _MIN_CELL_KM:
        raise ValueError(f"a radius of {radius_km} km is too small")
    return points.withColumns(
        {"cell": grid_cell(cell_km), "reach": cells_within_radius(radius_km, cell_km)}
    )


def shard_dense_cells(points: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Hash the points of dense cells into shards. ``cell`` then includes the point's shard index,
    and each cell in ``reach`` includes that cell's highest shard index.

    Points per cell are counted within each ``group_cols`` group. Points must be distinct.
    """
    keys = [*group_cols, "cell"]
    if not has_crowd(points, keys):
        return points
    shard_counts = points.groupBy(*keys).agg(
        ceil(F.count("*") / ROWS_PER_SHARD).alias("shards")
    )
    point = struct(*points.drop("reach").columns).alias("point")
    point_cells = points.select(point, "reach", *group_cols).withColumn(
        "cell", explode(array_union("reach", array("point.cell")))
    )

    def build_shard_key(shard_index: Column) -> Column:
        return struct("cell", shard_index.alias("shard"))

    shard_key = build_shard_key(pmod(xxhash64("point"), "shards"))
    own_cell = when(col("cell") == col("point.cell"), shard_key)
    search_cell = when(
        array_contains("reach", col("cell")), build_shard_key(col("shards") - 1)
    )
    return materialize(
        join_aggregate(point_cells, shard_counts, keys)
        .groupBy("point")
        .agg(
            F.max(own_cell).alias("home"),
            sort_array(collect_list(search_cell)).alias("reach"),
        )
        .select("point.*", "home", "reach")
        .withColumn("cell", col("home"))
        .select(points.columns)
    )


def with_adaptive_grid_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Apply ``with_grid_cells`` and ``shard_dense_cells`` to points that each represent many rows.

    A row is shuffled once per cell in ``reach``, and doubling the cell width cuts that from four
    cells to just over two. Wide cells are used unless too many points would fall in dense cells.
    """
    coarse_grid = with_grid_cells(points, radius_km, _WIDE_CELL_RADII * radius_km)
    count = col("count")
    fraction_expr = F.sum(when(count > ROWS_PER_SHARD, count)) / F.sum(count)
    if not (
        dense_fraction := coarse_grid.groupBy("cell")
        .count()
        .agg(fraction_expr)
        .first()[0]
    ):
        return coarse_grid
    return shard_dense_cells(
        coarse_grid
        if dense_fraction <= _MAX_DENSE_FRACTION
        else with_grid_cells(points, radius_km)
    )


def _distance() -> Column:
    return haversine_km(*POSITION, "near.latitude", "near.longitude")


def _filter_within_radius(candidates: DataFrame, radius_km: float) -> DataFrame:
    # Prefiltering on latitude removes half of the candidates before any trigonometry.
    lat_delta = F.abs(col("latitude") - col("near.latitude"))
    filtered = candidates.filter(lat_delta <= 1.001 * radius_km / KM_PER_DEGREE)
    return filtered.withColumn("distance_km", _distance()).filter(
        col("distance_km") <= radius_km
    )


def _explode_neighbor_cells(
    neighbors: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per neighbor and cell in its ``reach``."""
    payload_cols = [
        name for name in neighbors.columns if name not in ("reach", *group_cols)
    ]
    packed = neighbors.select(*group_cols, "reach", struct(*payload_cols).alias("near"))
    return packed.select(*group_cols, explode_outer("reach").alias("cell"), "near")


def join_within_radius(
    points: DataFrame, neighbors: DataFrame, radius_km: float
) -> DataFrame:
    """Join points to all neighbors within the radius. Both inputs come from ``with_grid_cells``."""
    candidates = join_sharded(
        points.drop("reach"), _explode_neighbor_cells(neighbors, ()), ["cell"]
    )
    return _filter_within_radius(candidates, radius_km)


def join_within_radius_by_time(
    points: DataFrame, neighbors: DataFrame, radius_km: float, time: str
) -> DataFrame:
    """Like ``join_within_radius``, with column ``time`` as an additional join key.

    Both inputs must come from the same ``shard_dense_cells`` call. The result is partitioned by
    time and cell, so an aggregation that groups by both needs no further shuffle.
    """
    search_cells = _explode_neighbor_cells(neighbors, [time])
    if isinstance(search_cells.schema["cell"].dataType, StructType):
        search_cells = search_cells.withColumn(
            "shard", explode(sequence(lit(0), "cell.shard"))
        )
        search_cells = search_cells.withColumn(
            "cell", struct("cell.cell", "shard")
        ).drop("shard")
    return _filter_within_radius(
        points.drop("reach").hint("merge").join(search_cells, [time, "cell"]), radius_km
    )


def with_connectivity_grid(points: DataFrame, radius_km: float) -> DataFrame:
    """Apply ``with_grid_cells``, sized so that any two points in a cell are within the radius."""
    return with_grid_cells(points, radius_km, cell_km=radius_km / CELL_DIAMETER)


def build_connectivity_edges(
    points: DataFrame, node_col: str, radius_km: float, time: str | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all pairs within the radius.

    The points must come from ``with_connectivity_grid``, so each cell is fully connected and its
    smallest node can represent it. One edge per point and one per pair of connected cells is then
    enough, regardless of point density.
    """
    group_cols = [time] if time else []
    representatives = points.groupBy(*group_cols, "cell").agg(
        F.min(node_col).alias("leader")
    )
    labeled = materialize(
        join_aggregate(points, representatives, [*group_cols, "cell"])
    )
    sites = labeled.select(*group_cols, *POSITION, "cell", "reach", "leader").distinct()
    # Edges are undirected, so check each pair of cells in one direction only.
    sites = sites.withColumn(
        "reach", F.filter("reach", lambda cell: cell > col("cell"))
    )
    if time:
        sites = shard_dense_cells(sites, group_cols)
        cross_cell_pairs = join_within_radius_by_time(sites, sites, radius_km, time)
    else:
        cross_cell_pairs = join_within_radius(sites, sites, radius_km)
    intra_cell_edges = labeled.select(
        col(node_col).alias("a"), col("leader").alias("b")
    )
    return intra_cell_edges.union(cross_cell_pairs.select("leader", "near.leader"))


def find_nearest_beyond_radius(
    points: DataFrame, id_col: str, radius_km: float
) -> DataFrame:
    """Find the ``nearest`` neighbor and its ``distance_km`` for points with none within the radius.

    ``id_col`` identifies a point and breaks ties. Points are indexed on increasingly coarse grids,
    up to a single global cell. The finest level at which a point shares its cell bounds the
    distance to its nearest neighbor, so only the surrounding cells at that level are searched.
    Each query point is the only point in its cell one level finer, which limits the query points
    per cell and keeps the number of candidates linear in the number of points.
    """
    finest_km = radius_km / CELL_DIAMETER
    max_level = max(
        1, math.ceil(math.log(361 * KM_PER_DEGREE / finest_km, _LEVEL_GROWTH))
    )
    cell_km = F.pow(float(_LEVEL_GROWTH), "level") * finest_km
    indexed = points.select(
        id_col, *POSITION, explode(sequence(lit(0), lit(max_level))).alias("level")
    ).withColumn("cell", grid_cell(cell_km))
    singletons = (
        indexed.groupBy("level", "cell")
        .agg(
            F.count("*").alias("points"),
            F.min(struct(id_col, *POSITION)).alias("point"),
        )
        .filter(col("points") == 1)
        .select("point.*", "level")
    )
    first_shared_level = array_min(
        array_except(lit([*range(max_level + 2)]), collect_list("level"))
    )
    query_points = materialize(
        singletons.groupBy(id_col, *POSITION)
        .agg(first_shared_level.alias("level"))
        .filter(col("level") > 0)
        .withColumn("reach", cells_within_radius(cell_km * CELL_DIAMETER, cell_km))
    )
    search_cells = _explode_neighbor_cells(query_points, ["level"])
    candidates = indexed.join(search_cells, ["level", "cell"], "left_semi")
    nearest = (
        join_sharded(candidates, search_cells, ["level", "cell"])
        .filter(col(id_col) != col("near")[id_col])
        .groupBy(col("near")[id_col].alias(id_col))
        .agg(
            F.min(struct(_distance().alias("km"), col(id_col).alias("name"))).alias(
                "best"
            )
        )
    )
    return (
        query_points.join(nearest, id_col, "left")
        .filter(col("best").isNull() | (col("best.km") > radius_km))
        .select(
            id_col,
            col("best.name").alias("nearest"),
            col("best.km").alias("distance_km"),
        )
    )
