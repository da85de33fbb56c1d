"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8


def in_range(lat: Column, lon: Column) -> Column:
    """Finite latitude in [-90, 90] and longitude in [-180, 180]."""
    return (
        lat.isNotNull() & lon.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius EARTH_RADIUS_M."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the sphere in metres (x, y, z). The chord between two points is
    never longer than their great-circle distance, so a cube grid over these
    coordinates finds every pair within a distance in neighbouring cubes."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def metres_per_degree() -> float:
    return 2 * math.pi * EARTH_RADIUS_M / 360.0
