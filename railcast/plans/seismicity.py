"""Earthquakes as sequences of main shock and aftershocks, and by region beside
the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.keyed_values import unbroadcast, with_values
from railcast.operators.point_in_polygon import area_edges, areas_around
from railcast.operators.radius_components import cube, cube_components

#: Tags of the regions that have a bulletin.
REGION_TAGS = {"admin_level": "4"}


def _magnitude() -> F.Column:
    return F.when(~F.isnan("magnitude"), F.col("magnitude"))


def aftershock_sequences(events: DataFrame, radius_km: float, days: float) -> DataFrame:
    """Each earthquake with the size and the main shock of its sequence.

    A chain of earthquakes, each within ``radius_km`` and ``days`` of the next, is
    one sequence.  Its main shock has the largest magnitude; of equal ones the
    earliest counts, then the smaller id.  ``events`` is read twice, so pass a
    stored table.  A swarm costs no more than its number of earthquakes, because
    cubes of space and time are linked instead of pairs.
    """
    near = {"time": "originTime", "hours": 24 * days}
    members = events.withColumn("cube", cube("latitude", "longitude", radius_km, **near))
    # The least of these is the main shock.
    rank = F.struct(_magnitude().isNull().alias("unknown"), (-_magnitude()).alias("weakness"), "originTime", "event_id")
    cubes = members.groupBy("cube").agg(F.count(F.lit(1)).alias("events"), F.min(rank).alias("main"))
    linked = cube_components(events, radius_km, **near).withColumnRenamed("id", "cube")
    parts = cubes.join(unbroadcast(linked, "cube"), "cube").checkpoint()
    sequences = parts.groupBy("component").agg(F.sum("events").alias("events"), F.min("main").alias("main"))
    found = with_values(parts.select("cube", "component"), sequences, "component", "cube")
    found = found.select("cube", "events", F.col("main.event_id").alias("main_event_id"))
    return with_values(members, found, "cube", "event_id").select("event_id", "originTime", "events", "main_event_id")


def regional_bulletin(boundaries: DataFrame, history: DataFrame, events: DataFrame) -> DataFrame:
    """For each region and UTC day, the stations with readings, their range of
    temperatures, the earthquakes that struck and the largest magnitude.

    Days with neither give no row.  Regions may overlap; each then counts the place.
    """
    regions = boundaries
    for key, value in REGION_TAGS.items():
        regions = regions.where(F.try_element_at("tags", F.lit(key)) == value)
    temperature = F.col("temperature_2m")
    stations = (
        history.where(temperature.isNotNull() & ~F.isnan(temperature))
        .groupBy(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"), F.to_date("timestamp").alias("day"))
        .agg(F.lit(1).alias("stations"), F.min(temperature).alias("low"), F.max(temperature).alias("high"))
    )
    quakes = events.groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.to_date("originTime").alias("day")).agg(
        F.count(F.lit(1)).alias("quakes"), F.max(_magnitude()).alias("magnitude")
    )
    places = stations.unionByName(quakes, allowMissingColumns=True).where("day IS NOT NULL").checkpoint()
    days = (
        places.join(areas_around(places, area_edges(regions)), ["lat", "lon"])
        .groupBy("area_id", "day")
        .agg(
            F.coalesce(F.sum("stations"), F.lit(0)).alias("stations"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
            F.coalesce(F.sum("quakes"), F.lit(0)).alias("quakes"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    names = regions.select("area_id", F.try_element_at("tags", F.lit("name")).alias("name"))
    return days.join(names, "area_id").select(
        "area_id", "day", "name", "stations", "min_temperature", "max_temperature", "quakes", "max_magnitude"
    )
