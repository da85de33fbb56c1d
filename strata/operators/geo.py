"""Spatial analytics over silver coordinates.

Proximity uses a cube grid over points on the sphere (see
``strata.functions.geo.unit_vector``): each point probes the 27 cubes around
its own, so candidate pairs come from an equi-join on the cube key instead of
comparing every point with every other. The exact haversine distance then
decides. The grid works the same at the poles and across the date line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import haversine_m, in_range, unit_vector


def grid_density(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows per one-degree cell (floor of latitude, floor of longitude)."""
    ok = df.where(in_range(F.col(lat), F.col(lon)))
    return ok.groupBy(
        F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def with_cube(points: DataFrame, size_m: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Adds the integer cube coordinates (_cx, _cy, _cz) of each point."""
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return points.withColumns({
        "_cx": F.floor(x / size_m), "_cy": F.floor(y / size_m), "_cz": F.floor(z / size_m),
    })


def _neighbour_cubes(points: DataFrame) -> DataFrame:
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        points.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .withColumns({
            "_cx": F.col("_cx") + F.col("_dx"),
            "_cy": F.col("_cy") + F.col("_dy"),
            "_cz": F.col("_cz") + F.col("_dz"),
        })
        .drop("_dx", "_dy", "_dz")
    )


def pairs_within(points: DataFrame, key: str, radius_m: float,
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Pairs of points with ``key`` a < b lying within ``radius_m``:
    columns ``<key>_a``, ``<key>_b``, lat/lon of both and distance_m."""
    base = with_cube(points.select(key, lat, lon), radius_m, lat, lon)
    a = _neighbour_cubes(base).select(
        F.col(key).alias("_ka"), F.col(lat).alias("_lat_a"), F.col(lon).alias("_lon_a"), "_cx", "_cy", "_cz")
    b = base.select(
        F.col(key).alias("_kb"), F.col(lat).alias("_lat_b"), F.col(lon).alias("_lon_b"), "_cx", "_cy", "_cz")
    j = a.join(b, ["_cx", "_cy", "_cz"]).where(F.col("_ka") < F.col("_kb"))
    d = haversine_m(F.col("_lat_a"), F.col("_lon_a"), F.col("_lat_b"), F.col("_lon_b"))
    return j.select(
        F.col("_ka").alias(f"{key}_a"), F.col("_kb").alias(f"{key}_b"),
        "_lat_a", "_lon_a", "_lat_b", "_lon_b", d.alias("distance_m"),
    ).where(F.col("distance_m") <= radius_m)


def nearby_pairs(df: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Pairs of distinct (id, latitude, longitude) with different ids, id_a <
    id_b in binary order, within ``radius_m`` by haversine distance."""
    pts = df.where(F.col("id").isNotNull() & in_range(F.col("latitude"), F.col("longitude"))).select(
        "id", "latitude", "longitude").distinct()
    return pairs_within(pts, "id", radius_m).select("id_a", "id_b", "distance_m")
