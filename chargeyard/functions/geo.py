"""Great-circle distances and a spatial grid that turns proximity joins into equi-joins on cell ID.

The grid divides the globe into latitude bands, and each band into enough cells that none is wider
than it is tall. It therefore remains valid at the poles and across the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    ceil,
    col,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
)

from chargeyard.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# Upper bound on the distance between two points in a cell, in side lengths (sqrt(2) plus a margin).
CELL_DIAMETER = 1.42

_CELLS_PER_BAND = 2**32
_ROUNDING_MARGIN_KM = 1e-6


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km. Swapping the points gives a bit-identical result."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) * 0.5), 2.0)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1))
    # For antipodal points, rounding error can push the value just outside the domain of asin.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def has_position() -> Column:
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def _latitude_band(latitude: Column, cell_deg: Column) -> Column:
    return floor((latitude + 90) / cell_deg)


def _cell_count(band: Column, cell_deg: Column) -> Column:
    south = band * cell_deg - 90
    widest_latitude = greatest(south, -(south + cell_deg), lit(0.0))
    return greatest(ceil(cos(radians(widest_latitude)) * 360 / cell_deg), lit(1))


def _cell_index_in_band(longitude: Column, num_cells: Column) -> Column:
    return floor((longitude + 180) / 360 * num_cells)


def grid_cell(cell_km: Column | float) -> Column:
    """Return the ID of the cell containing the row's ``latitude`` and ``longitude``."""
    cell_deg = lit(cell_km / KM_PER_DEGREE)
    band = _latitude_band(col("latitude"), cell_deg)
    num_cells = _cell_count(band, cell_deg)
    return band * _CELLS_PER_BAND + pmod(
        _cell_index_in_band(col("longitude"), num_cells), num_cells
    )


def cells_within_radius(radius_km: Column | float, cell_km: Column | float) -> Column:
    """Return the distinct cells that may contain a point within the radius of the row's position."""
    latitude = col("latitude")
    longitude = col("longitude")
    cell_deg = lit(cell_km / KM_PER_DEGREE)
    lat_delta = lit((radius_km + _ROUNDING_MARGIN_KM) / KM_PER_DEGREE)
    lon_delta = when(F.abs(latitude) + lat_delta >= 90, 180.0).otherwise(
        F.degrees(
            asin(least(sin(radians(lat_delta)) / cos(radians(latitude)), lit(1.0)))
        )
    )

    def get_band_cells(band: Column) -> Column:
        num_cells = _cell_count(band, cell_deg)
        west = _cell_index_in_band(longitude - lon_delta, num_cells)
        east = _cell_index_in_band(longitude + lon_delta, num_cells)
        return transform(
            sequence(west, east),
            lambda index: band * _CELLS_PER_BAND + pmod(index, num_cells),
        )

    bands = sequence(
        _latitude_band(greatest(latitude - lat_delta, lit(-90.0)), cell_deg),
        _latitude_band(least(latitude + lat_delta, lit(90.0)), cell_deg),
    )
    # Spark may evaluate this before a filter drops rows without valid coordinates, whose search
    # area would cover the whole globe.
    return when(
        has_position(), array_distinct(flatten(transform(bands, get_band_cells)))
    )
