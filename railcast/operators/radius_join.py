"""Great-circle radius joins as grid equi-joins.

A bare distance predicate plans as a nested-loop join.  Instead, points are
mapped to unit vectors and bucketed in cubes whose side is the chord of the
radius; any two points within the radius then lie in the same or adjacent
cubes.  One side is replicated to its 27 neighbouring cubes, the join is an
equi-join on the cube (shuffled by cube, skewed cubes split by AQE), and the
exact haversine filter runs inside the join's code-generated stage.  The
candidate set is bounded by the density of points within one cube's
neighbourhood, and works at the poles and across the antimeridian.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.geo import chord_for_km, haversine_km, unit_vector

#: Relative slack added to the cube side so floating-point rounding of the
#: unit vectors can never push a qualifying pair into non-adjacent cubes.
_CELL_SLACK = 1e-6

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))
#: The cube itself and the 13 neighbours that follow it in lexicographic
#: order: every unordered pair of distinct cubes is probed from one side only.
_HALF_NEIGHBOURS = [d for d in _NEIGHBOURS if d >= (0, 0, 0)]


def _cells(df: DataFrame, lat: str, lon: str, side: float) -> list[Column]:
    x, y, z = unit_vector(lat, lon)
    return [
        F.floor(x / side).alias("_cx"),
        F.floor(y / side).alias("_cy"),
        F.floor(z / side).alias("_cz"),
    ]


def _neighbour_cells(offsets=None) -> Column:
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                for dx, dy, dz in (offsets or _NEIGHBOURS)
            ]
        )
    )


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    left_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
    right_cols: tuple[str, str, str] = ("id", "latitude", "longitude"),
    left_name: str = "left_id",
    right_name: str = "right_id",
) -> DataFrame:
    """All (left, right) pairs whose great-circle distance is at most
    ``radius_km``: columns ``left_name, right_name, km``.

    ``left`` is the side replicated to the 27 neighbouring cubes; pass the
    smaller side there.  Rows with a NULL coordinate never match.
    """
    side = chord_for_km(radius_km) * (1 + _CELL_SLACK)
    lid, llat, llon = left_cols
    rid, rlat, rlon = right_cols
    probe = (
        left.where(F.col(llat).isNotNull() & F.col(llon).isNotNull())
        .select(
            F.col(lid).alias("_lid"),
            F.col(llat).cast("double").alias("_llat"),
            F.col(llon).cast("double").alias("_llon"),
            *_cells(left, llat, llon, side),
        )
        .select("*", _neighbour_cells().alias("_d"))
        .select(
            "_lid",
            "_llat",
            "_llon",
            (F.col("_cx") + F.col("_d.dx")).alias("_cx"),
            (F.col("_cy") + F.col("_d.dy")).alias("_cy"),
            (F.col("_cz") + F.col("_d.dz")).alias("_cz"),
        )
    )
    build = right.where(F.col(rlat).isNotNull() & F.col(rlon).isNotNull()).select(
        F.col(rid).alias("_rid"),
        F.col(rlat).cast("double").alias("_rlat"),
        F.col(rlon).cast("double").alias("_rlon"),
        *_cells(right, rlat, rlon, side),
    )
    km = haversine_km("_llat", "_llon", "_rlat", "_rlon")
    return (
        probe.join(build, ["_cx", "_cy", "_cz"])
        .select(
            F.col("_lid").alias(left_name),
            F.col("_rid").alias(right_name),
            km.alias("km"),
        )
        .where(F.col("km") <= F.lit(float(radius_km)))
    )


def radius_pairs(
    points: DataFrame,
    radius_km: float,
    id_col: str = "station_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Self radius join: each unordered pair of distinct points at most
    ``radius_km`` apart once, as ``src < dst`` with the distance ``km``.
    Points at identical positions pair at 0 km.

    Each point probes only its own cube and the 13 cubes after it, so every
    pair of cubes is compared once (half the candidates of a full
    27-cube probe); pairs inside one cube are kept once by id order.
    """
    side = chord_for_km(radius_km) * (1 + _CELL_SLACK)
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).alias("_id"),
        F.col(lat).cast("double").alias("_lat"),
        F.col(lon).cast("double").alias("_lon"),
        *_cells(points, lat, lon, side),
    )
    probe = located.select("*", _neighbour_cells(_HALF_NEIGHBOURS).alias("_d")).select(
        F.col("_id").alias("_lid"),
        F.col("_lat").alias("_llat"),
        F.col("_lon").alias("_llon"),
        (F.col("_cx") + F.col("_d.dx")).alias("_cx"),
        (F.col("_cy") + F.col("_d.dy")).alias("_cy"),
        (F.col("_cz") + F.col("_d.dz")).alias("_cz"),
        ((F.col("_d.dx") == 0) & (F.col("_d.dy") == 0) & (F.col("_d.dz") == 0)).alias("_same"),
    )
    build = located.select(
        F.col("_id").alias("_rid"), F.col("_lat").alias("_rlat"), F.col("_lon").alias("_rlon"),
        "_cx", "_cy", "_cz",
    )
    km = haversine_km("_llat", "_llon", "_rlat", "_rlon")
    return (
        probe.join(build, ["_cx", "_cy", "_cz"])
        .where(~F.col("_same") | (F.col("_lid") < F.col("_rid")))
        .select(
            F.least("_lid", "_rid").alias("src"),
            F.greatest("_lid", "_rid").alias("dst"),
            km.alias("km"),
        )
        .where(F.col("km") <= F.lit(float(radius_km)))
    )
