"""Finding listings that are probably one business.

Shared-value links are expressed as stars: every id of a group points to the
group's smallest id, so a value shared by n ids costs n edges, never n^2.
Proximity links use the same idea on small cubes of the sphere.
Groups are the connected components of the link graph.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import haversine_m, in_range, unit_vector
from strata.functions.text import digit_count, name_key, website_host
from strata.operators.components import connected_components


def same_name_and_postcode(df: DataFrame) -> DataFrame:
    """Groups of at least two distinct ids sharing normalised name and exact
    postal code: name_key, postal_code, ids (ascending) and id_count."""
    rows = df.where(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("postal_code").isNotNull())
    keyed = rows.select("id", "postal_code", name_key(F.col("name")).alias("name_key")).distinct()
    return keyed.groupBy("name_key", "postal_code").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("id_count")
    ).where(F.col("id_count") >= 2)


def star_edges(keyed: DataFrame, key: str) -> DataFrame:
    """Edges (src, dst) from every id to the smallest id sharing ``key``."""
    pairs = keyed.select(key, "id").distinct()
    hub = pairs.groupBy(key).agg(F.min("id").alias("_hub"))
    return pairs.join(hub, key).where(F.col("id") != F.col("_hub")).select(
        F.col("id").alias("src"), F.col("_hub").alias("dst"))


def proximity_edges(located: DataFrame, radius_m: float) -> DataFrame:
    """Edges (src, dst) whose connected components equal those of "lies
    within ``radius_m``" over distinct (id, latitude, longitude) points,
    without comparing every close pair.

    Points are bucketed in cubes small enough that any two points of one cube
    are within the radius (side radius / sqrt(3), less a margin); each cube is
    a star to its smallest id. Two cubes are linked when some point of one has
    a point of the other within the radius: each point probes only the cubes
    its radius can reach, and a semi-join stops at the first hit."""
    side = radius_m / math.sqrt(3.0) * 0.99
    reach = math.ceil(radius_m / side)
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = located.select("id", "latitude", "longitude", x.alias("_x"), y.alias("_y"), z.alias("_z")).withColumns({
        "_cx": F.floor(F.col("_x") / side), "_cy": F.floor(F.col("_y") / side),
        "_cz": F.floor(F.col("_z") / side)})
    cells = pts.groupBy("_cx", "_cy", "_cz").agg(F.min("id").alias("_rep"))
    members = pts.join(cells, ["_cx", "_cy", "_cz"]).where(F.col("id") != F.col("_rep")).select(
        F.col("id").alias("src"), F.col("_rep").alias("dst"))
    offsets = [(dx, dy, dz) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
               for dz in range(-reach, reach + 1) if (dx, dy, dz) != (0, 0, 0)]

    def gap(coord: str, cell: str, d) -> Column:
        lo = (F.col(cell) + d) * side
        return F.greatest(lo - F.col(coord), F.col(coord) - (lo + side), F.lit(0.0))

    reachable = F.filter(
        F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                  for dx, dy, dz in offsets]),
        lambda o: (F.pow(gap("_x", "_cx", o["dx"]), 2) + F.pow(gap("_y", "_cy", o["dy"]), 2)
                   + F.pow(gap("_z", "_cz", o["dz"]), 2)) <= radius_m * radius_m)
    probes = pts.select(
        "_cx", "_cy", "_cz", F.col("latitude").alias("_la"), F.col("longitude").alias("_lo"),
        F.explode(reachable).alias("_o"),
    ).select(
        F.col("_cx").alias("_ax"), F.col("_cy").alias("_ay"), F.col("_cz").alias("_az"), "_la", "_lo",
        (F.col("_cx") + F.col("_o.dx")).alias("_bx"), (F.col("_cy") + F.col("_o.dy")).alias("_by"),
        (F.col("_cz") + F.col("_o.dz")).alias("_bz"))
    targets = pts.select(F.col("_cx").alias("_tx"), F.col("_cy").alias("_ty"), F.col("_cz").alias("_tz"),
                         F.col("latitude").alias("_tla"), F.col("longitude").alias("_tlo"))
    hit = probes.join(
        targets,
        (F.col("_bx") == F.col("_tx")) & (F.col("_by") == F.col("_ty")) & (F.col("_bz") == F.col("_tz"))
        & (haversine_m(F.col("_la"), F.col("_lo"), F.col("_tla"), F.col("_tlo")) <= radius_m),
        "left_semi",
    ).select("_ax", "_ay", "_az", "_bx", "_by", "_bz").distinct()
    a = cells.select(F.col("_cx").alias("_ax"), F.col("_cy").alias("_ay"), F.col("_cz").alias("_az"),
                     F.col("_rep").alias("src"))
    b = cells.select(F.col("_cx").alias("_bx"), F.col("_cy").alias("_by"), F.col("_cz").alias("_bz"),
                     F.col("_rep").alias("dst"))
    linked = hit.join(a, ["_ax", "_ay", "_az"]).join(b, ["_bx", "_by", "_bz"]).select("src", "dst")
    return members.unionByName(linked)


def entity_groups(df: DataFrame, radius_m: float = 100.0, min_phone_digits: int = 8) -> DataFrame:
    """Ids linked by a shared phone (at least ``min_phone_digits`` digits),
    a shared website host or locations within ``radius_m``, closed
    transitively: id, group_id (smallest id of its group), group_size."""
    rows = df.where(F.col("id").isNotNull())
    phones = rows.where(F.col("phone").isNotNull() & (digit_count(F.col("phone")) >= min_phone_digits)).select(
        "id", F.col("phone").alias("_k"))
    hosts = rows.select("id", website_host(F.col("website_url")).alias("_k")).where(
        F.col("_k").isNotNull() & (F.col("_k") != ""))
    located = rows.where(in_range(F.col("latitude"), F.col("longitude"))).select(
        "id", "latitude", "longitude").distinct()
    edges = (star_edges(phones, "_k").unionByName(star_edges(hosts, "_k"))
             .unionByName(proximity_edges(located, radius_m)))
    comp = connected_components(edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("id"), F.col("label").alias("group_id"), "group_size")
