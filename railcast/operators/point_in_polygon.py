"""Even-odd point-in-polygon test as a banded equi-join.

Polygon rings are cut into edges; each edge is assigned to every latitude
band its span touches.  Points are assigned to their band, joined to that
band's edges by equality, and a crossing is counted when a ray cast east
from the point crosses the edge.  A point is inside when its crossings over
all rings of the area are odd, so holes exclude.  Distinct positions are
tested once; the join never pairs a point with edges outside its band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Height of a latitude band in degrees.
BAND_DEGREES = 0.05


def area_edges(areas: DataFrame, area_id: str = "area_id", rings: str = "rings") -> DataFrame:
    """One row per ring edge: ``area_id, y1, x1, y2, x2`` (degrees)."""
    ring = areas.select(F.col(area_id).alias("area_id"), F.explode(rings).alias("ring"))
    pts = ring.select(
        "area_id",
        F.col("ring.points").alias("pts"),
    )
    edges = pts.select(
        "area_id",
        F.posexplode(
            F.arrays_zip(
                F.slice("pts", 1, F.greatest(F.size("pts") - 1, F.lit(0))),
                F.slice("pts", 2, F.greatest(F.size("pts") - 1, F.lit(0))),
            )
        ).alias("i", "e"),
    )
    return edges.select(
        "area_id",
        F.col("e.0.lat").alias("y1"),
        F.col("e.0.lon").alias("x1"),
        F.col("e.1.lat").alias("y2"),
        F.col("e.1.lon").alias("x2"),
    )


def _band(y) -> F.Column:
    return F.floor(y / F.lit(BAND_DEGREES)).cast("bigint")


def areas_around(points: DataFrame, edges: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``lat``, ``lon`` and ``area_id`` for each distinct position of ``points`` and
    each area that it is inside of (even-odd rule over the area's ring edges)."""
    banded_edges = edges.where(F.col("y1") != F.col("y2")).select(
        "area_id",
        "y1",
        "x1",
        "y2",
        "x2",
        F.explode(
            F.sequence(_band(F.least("y1", "y2")), _band(F.greatest("y1", "y2")))
        ).alias("band"),
    )
    pos = (
        points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(F.col(lat).cast("double").alias("py"), F.col(lon).cast("double").alias("px"))
        .distinct()
    )
    banded_pts = pos.select("py", "px", _band(F.col("py")).alias("band"))
    straddles = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    x_cross = F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (
        F.col("y2") - F.col("y1")
    )
    crossings = (
        banded_pts.join(banded_edges, "band")
        .where(straddles & (F.col("px") < x_cross))
        .groupBy("py", "px", "area_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return crossings.where(F.col("n") % 2 == 1).select(F.col("py").alias(lat), F.col("px").alias(lon), "area_id")


def points_inside(points: DataFrame, edges: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct ``(lat, lon)`` positions of ``points`` inside the area whose
    ring edges are ``edges`` (even-odd rule)."""
    return areas_around(points, edges.withColumn("area_id", F.lit(0)), lat, lon).drop("area_id")
