"""Distances in metres, and cubes that bring near positions together.

The globe is a sphere of 6371 km radius in three-dimensional space, cut into
cubes. Whatever is within a cube's side of a position lies in the position's
cube or in one that touches it, at the poles and across the 180th meridian too.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

RADIUS_M = 6_371_000.0
# Cubes are numbered along each axis; so many numbers are enough for sides from 7 metres.
PER_AXIS = 1 << 21


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two usable positions in degrees."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    # Rounding can push the sum just past 1 for opposite points.
    root = F.sqrt(across + along)
    return F.asin(F.when(root > 1.0, 1.0).otherwise(root)) * (2 * RADIUS_M)


def cube(latitude: Column, longitude: Column, side_m: float) -> Column:
    """The number of the cube with sides of ``side_m`` that holds a position."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    x, y, z = (F.floor(part * (RADIUS_M / side_m)) for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    return (x * PER_AXIS + y) * PER_AXIS + z


def cubes_around(number: Column, reach: int = 1) -> Column:
    """An array of a cube's number and those of all cubes up to ``reach`` away
    along each axis: positions within ``reach`` sides lie in one of them."""
    steps = product(range(-reach, reach + 1), repeat=3)
    return F.array(*[number + ((x * PER_AXIS + y) * PER_AXIS + z) for x, y, z in steps])
