"""The weather at the stations around an earthquake when it struck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators.asof import latest_before
from railcast.operators.latest import latest_by
from railcast.operators.radius_join import radius_join
from railcast.plans import quakes as qk
from railcast.plans import weather as wp
from railcast.session import use_utc
from railcast.sources import sinks
from railcast.sources.tables import read_station_file, read_table

MEASURES = ["temperature_2m", "precipitation", "wind_speed_10m"]


def located_events(accepted: DataFrame) -> DataFrame:
    """Each earthquake once, by its latest report that has a place and a time."""
    facts = qk.report_facts(accepted).where(
        F.col("event_id").isNotNull()
        & F.col("originTime").isNotNull()
        & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
        & F.col("depth").isNotNull()
    )
    return latest_by(facts, ["event_id"], ["report_time", "fetch_id"], ["latitude", "longitude", "originTime", "magnitude"])


def quake_station_conditions(spark: SparkSession, root: str, radius_km: float) -> DataFrame:
    """For each earthquake, the stations within ``radius_km`` of its epicentre
    and the latest weather that had been fetched for each when it struck."""
    use_utc(spark)
    events = sinks.materialize_table(located_events(qk.accepted_reports(read_table(spark, root, "quake_reports"))), "located_events")
    stations = read_station_file(spark, root).select(
        "station_id", F.col("latitude").alias("lat_dec"), F.col("longitude").alias("lon_dec"),
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    )
    sides = ("station_id", "latitude", "longitude"), ("event_id", "latitude", "longitude")
    near = radius_join(stations, events, radius_km, *sides, "station_id", "event_id")
    struck = near.join(events.select("event_id", "originTime"), "event_id").join(stations.select("station_id", "lat_dec", "lon_dec"), "station_id")
    struck = sinks.materialize_table(struck, "stations_near_events")
    readings = wp.position_readings(read_table(spark, root, "weather_responses"), struck)
    readings = sinks.materialize_table(readings, "readings_near_events")
    return latest_before(
        struck, readings, ["lat_dec", "lon_dec"], "originTime", "fetched_at", ["fetched_at", "response_id"], ["fetched_at", *MEASURES]
    ).select("event_id", "station_id", "km", "originTime", "fetched_at", *MEASURES)
