"""Geospatial distance and grid helpers.

Positions are Earth-centred Cartesian coordinates in kilometres. Chord length increases monotonically with
great-circle distance, and a 3D grid has no discontinuity at the antimeridian or the poles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to a chord length in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude in degrees to an ``(x, y, z)`` struct."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def is_within(left: Column, right: Column, chord: float) -> Column:
    """Check whether the Euclidean distance between two points is at most ``chord``."""
    x, y, z = ((left[axis] - right[axis]) ** 2 for axis in _AXES)
    return x + y + z <= chord**2


def bounding_box(position: Column) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low = _xyz_struct(lambda axis: F.min(position[axis]))
    high = _xyz_struct(lambda axis: F.max(position[axis]))
    return F.struct(low.alias("low"), high.alias("high"))


def nearest_in_box(position: Column, bbox: Column) -> Column:
    """Return the point in the bounding box closest to ``position``."""
    return _xyz_struct(
        lambda axis: F.greatest(
            bbox["low"][axis], F.least(position[axis], bbox["high"][axis])
        )
    )


def grid_cell(position: Column, cell_size_km: float) -> Column:
    """Return the grid cell containing ``position`` as a struct of integer coordinates."""
    return _xyz_struct(lambda axis: F.floor(position[axis] / cell_size_km))


def neighbour_offsets(max_offset: int) -> Column:
    """Return an array of all cell offsets up to ``max_offset`` along each axis, including the zero offset."""
    offsets = itertools.product(range(-max_offset, max_offset + 1), repeat=len(_AXES))
    structs = ", ".join(f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets)
    return F.expr(f"array({structs})")


def offset_cell(cell: Column, offset: Column) -> Column:
    """Shift a grid cell by ``offset``."""
    return _xyz_struct(lambda axis: cell[axis] + offset[axis])


def _xyz_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(coordinate_fn(axis).alias(axis) for axis in _AXES))
