"""Geodesy and geometry expressions on latitude/longitude columns (degrees)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
#: Sphere radius of the web-mercator projection (EPSG:3857), in metres.
MERCATOR_RADIUS_M = 6378137.0
#: Spatial reference id of longitude/latitude points.
WGS84_SRID = 4326


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km: 2R asin(sqrt(h)), with
    h = sin²(Δφ/2) + cos φ₁ cos φ₂ sin²(Δλ/2) capped at 1."""
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Position on the unit sphere; chord length is monotone in arc length,
    so a box in these coordinates bounds a great-circle neighbourhood without
    special cases at the poles or the antimeridian."""
    phi = F.radians(_col(lat).cast("double"))
    lmb = F.radians(_col(lon).cast("double"))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance through the unit sphere for an arc of ``km``."""
    angle = min(km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def point_geometry(lon, lat, srid: int = WGS84_SRID) -> Column:
    """Point struct with x = longitude, y = latitude; NULL when either is NULL."""
    x = _col(lon).cast("double")
    y = _col(lat).cast("double")
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(
        F.struct(x.alias("x"), y.alias("y"), F.lit(srid).cast(T.IntegerType()).alias("srid"))
    )


def web_mercator_x(lon) -> Column:
    return F.lit(MERCATOR_RADIUS_M) * F.radians(_col(lon).cast("double"))


def web_mercator_y(lat) -> Column:
    return F.lit(MERCATOR_RADIUS_M) * F.log(
        F.tan(F.lit(math.pi / 4) + F.radians(_col(lat).cast("double")) / 2)
    )


def seven_places(c) -> Column:
    """Fixed-point text with exactly seven decimals (no exponent, no plus)."""
    return _col(c).cast(T.DecimalType(18, 7)).cast("string")


def wkt_point(lon, lat) -> Column:
    """Well-known text ``POINT(lon lat)``, longitude first, seven places each."""
    return F.concat(F.lit("POINT("), seven_places(lon), F.lit(" "), seven_places(lat), F.lit(")"))
