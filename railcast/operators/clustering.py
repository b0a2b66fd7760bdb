"""Density clustering of stations with a great-circle radius.

With a minimum group size of one, every station is a core point, so the
clusters are exactly the connected components of the radius graph: there is
no noise, and a chain of stations each within the radius of the next forms
one cluster however long it is.  Labels are numbered from 0 in ascending
order of each cluster's smallest station id, so they depend on neither row
order nor partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.geo import haversine_km
from railcast.operators.keyed_values import with_values
from railcast.operators.numbering import row_positions
from railcast.operators.radius_components import cube, cube_components

#: Linking radius of the station clusters, in km.
CLUSTER_RADIUS_KM = 6.0


def cluster_labels(
    stations: DataFrame,
    radius_km: float = CLUSTER_RADIUS_KM,
    id_col: str = "station_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """``(id_col, cluster)`` for stations with both coordinates.

    Links are sought between cubes of stations, not between stations, so a
    dense area costs no more than its number of positions.
    """
    located = stations.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col), F.col(lat).cast("double").alias(lat), F.col(lon).cast("double").alias(lon)
    )
    in_cube = located.select(id_col, cube(lat, lon, radius_km).alias("cube"))
    components = cube_components(located.select(lat, lon).distinct(), radius_km, lat, lon)
    smallest = in_cube.groupBy("cube").agg(F.min(id_col).alias("first"))
    joined = smallest.join(components.withColumnRenamed("id", "cube"), "cube").checkpoint()
    clusters = joined.groupBy("component").agg(F.min("first").alias("first"))
    numbers = row_positions(clusters, [F.col("first").asc()], "cluster")
    return in_cube.join(joined.join(numbers, "component").select("cube", "cluster"), "cube").select(id_col, "cluster")


def cluster_stations(
    stations: DataFrame,
    radius_km: float = CLUSTER_RADIUS_KM,
    id_col: str = "station_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """All station columns plus ``cluster`` (NULL when a coordinate is NULL)."""
    labels = cluster_labels(stations, radius_km, id_col, lat, lon)
    return stations.join(labels, id_col, "left")


def representatives(clustered: DataFrame, columns: list[str], id_col: str = "station_id") -> DataFrame:
    """One row per cluster: ``cluster`` and ``columns`` of its member with the
    smallest ``id_col`` (a member, not the centroid)."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(id_col)).alias("_rep")
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(picked)
        .select("cluster", *[F.col(f"_rep.{c}").alias(c) for c in columns])
    )


def centroids(clustered: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Mean latitude and longitude (degrees) per cluster, over all members."""
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.avg(F.col(lat).cast("double")).alias("clusterLatitude"),
            F.avg(F.col(lon).cast("double")).alias("clusterLongitude"),
        )
    )


def cluster_reach(clustered: DataFrame, id_col: str = "station_id", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per cluster: member count and the largest distance from the
    representative (smallest id) to any member, in km."""
    reps = representatives(clustered, [id_col, lat, lon], id_col).select(
        "cluster", F.col(lat).alias("_rlat"), F.col(lon).alias("_rlon")
    )
    members = clustered.where(F.col("cluster").isNotNull())
    return (
        with_values(members.select("cluster", id_col, lat, lon), reps, "cluster", id_col)
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.max(haversine_km("_rlat", "_rlon", lat, lon)).alias("span_km"),
        )
    )
