"""Job entry points: each takes ``(spark, root)`` — ``root`` being the folder
that holds the landed ``<table>.parquet`` files — and returns the job's
result as a DataFrame with its published columns.

Parameters beyond the root have defaults: instants default to the replay
clock (the landed data as a whole), radii to the station-cluster radius,
addresses to the feeds the landed responses came from.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.functions import geo
from railcast.functions import json as js
from railcast.functions import quake as qf
from railcast.functions import weather as wx
from railcast.operators import clustering
from railcast.operators.numbering import row_positions
from railcast.operators.lookup_points import lookup_plan
from railcast.operators.response_cache import cached_lookup as lookup_responses
from railcast.operators.radius_join import radius_pairs as _radius_pairs
from railcast.plans import conditions
from railcast.plans import quakes as qk
from railcast.plans import seismicity
from railcast.plans import snapshots as sn
from railcast.plans import station_series
from railcast.plans import stations as osm
from railcast.plans import weather as wp
from railcast.session import state_path, use_utc
from railcast.sources import sinks
from railcast.sources.tables import read_station_file, read_table
from railcast.streaming import jobs as stream_jobs

#: Default search radius around an epicentre, in km.
NEAR_QUAKE_RADIUS_KM = 50.0
#: Earthquakes at most this far apart, in km and days, belong to one sequence.
SEQUENCE_RADIUS_KM, SEQUENCE_DAYS = 30.0, 7
#: How far, in km, a reading tells the temperature around its station.
TEMPERATURE_RADIUS_KM = 50.0


def _digest(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


# ============================================================ stations

def station_table(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """Load the uploaded station file into the ``stations`` table (replacing
    the previous one) and return it."""
    st = wp.stations(spark, root)
    return sinks.materialize_table(st, "stations", database)


def point_geometry(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wp.station_points(spark, root)


def web_mercator(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wp.station_web_mercator(spark, root)


def wkt_point(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wp.station_wkt(spark, root)


# ============================================================ clustering

def radius_pairs(spark: SparkSession, root: str, radius_km: float = clustering.CLUSTER_RADIUS_KM) -> DataFrame:
    """Every unordered station pair at most ``radius_km`` apart."""
    return _radius_pairs(wp.stations(spark, root), radius_km)


def cluster_stations(spark: SparkSession, root: str) -> DataFrame:
    return wp.clustered_stations(spark, root).select("station_id", "cluster")


def cluster_representatives(spark: SparkSession, root: str) -> DataFrame:
    c = wp.clustered_stations(spark, root)
    return clustering.representatives(c, ["station_id", "name", "latitude", "longitude"])


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    return clustering.centroids(wp.clustered_stations(spark, root))


def sort_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Stations numbered in order of (cluster, station_id), NULL clusters last."""
    c = wp.clustered_stations(spark, root).select("station_id", "cluster")
    order = [F.col("cluster").asc_nulls_last(), F.col("station_id").asc()]
    return row_positions(c, order, "position")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return clustering.cluster_reach(wp.clustered_stations(spark, root)).select(
        "cluster", "stations", "span_km"
    )


# ============================================================ weather

def weather_requests(spark: SparkSession, root: str, base: str = wx.WEATHER_API_BASE) -> DataFrame:
    return wp.weather_requests(wp.clustered_stations(spark, root), base)


def weather_lookup_plan(spark: SparkSession, root: str, radius_km: float = clustering.CLUSTER_RADIUS_KM) -> DataFrame:
    """The station whose lookup serves each station, never over ``radius_km``
    away, also on long chains of stations."""
    return lookup_plan(wp.stations(spark, root), radius_km, "station_id")


def project_readings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    c = wp.clustered_stations(spark, root)
    responses = read_table(spark, root, "weather_responses")
    return wp.cluster_readings(c, responses, as_of)


def weather_raw_table(spark: SparkSession, root: str, as_of=None, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    c = wp.clustered_stations(spark, root)
    responses = read_table(spark, root, "weather_responses")
    raw = wp.weather_raw(c, wp.cluster_readings(c, responses, as_of))
    return sinks.materialize_table(raw, "weather", database)


def weather_silver_table(spark: SparkSession, root: str, as_of=None, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    raw = weather_raw_table(spark, root, as_of, database)
    return sinks.materialize_table(wp.weather_silver(raw), "weather_silver", database)


def weather_layers(spark: SparkSession, root: str, as_of=None, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """The flagship daily job; returns the gold layer."""
    return wp.weather_layers(spark, root, as_of, database)["weather_gold"]


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wp.decode_readings(read_table(spark, root, "weather_responses"))


def ingest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    r = read_table(spark, root, "weather_responses")
    return r.select("response_id", wp.ingest_timestamp("fetched_at").alias("timestamp"))


def weather_lookup_rejects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wp.lookup_rejects(read_table(spark, root, "weather_responses"))


def grid_offset_km(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each requested position and the provider's grid
    point in the successful response."""
    use_utc(spark)
    r = wp.accepted_responses(read_table(spark, root, "weather_responses"))
    glat = js.number_or_nan("doc", ["latitude"])
    glon = js.number_or_nan("doc", ["longitude"])
    numeric = js.is_number("doc", ["latitude"]) & js.is_number("doc", ["longitude"])
    return r.where(numeric).select(
        "response_id",
        geo.haversine_km("req_latitude", "req_longitude", glat, glon).alias("offset_km"),
    )


def cached_lookup(spark: SparkSession, root: str, now=None, ttl_seconds: int = 3600) -> DataFrame:
    """Which station positions can be served from responses younger than the
    TTL at ``now`` (default: the latest landing time), and by which one."""
    use_utc(spark)
    st = read_station_file(spark, root)
    requests = st.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()
    clock = wp.instant(now)
    if clock is None:
        clock = read_table(spark, root, "weather_responses").select(F.max("landed_at")).scalar()
    # The time to live leaves few responses; only those are parsed.
    recent = F.col("fetched_at") > clock - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    landed = read_table(spark, root, "weather_responses").where(F.col("status").eqNullSafe(200) & recent)
    responses = wp.parsed_responses(landed)
    valid = F.col("doc").isNotNull()
    return lookup_responses(requests, responses, clock, ttl_seconds, valid=valid)


def weather_fetch_with_retry(spark: SparkSession, root: str) -> DataFrame:
    """How each cluster's reading was obtained, from the log of landed
    attempts: the latest successful attempt for the cluster's request address
    and how many attempts it took, counted since the success before it.
    Requests never answered give their latest failure and all attempts."""
    requests = wp.weather_requests(wp.clustered_stations(spark, root))
    log = read_table(spark, root, "weather_responses").select(
        F.col("request_url").alias("url"), "response_id", "status", "fetched_at"
    )
    attempts = log.join(requests.select("url"), "url", "left_semi").dropDuplicates(["response_id"])
    ok = F.col("status").eqNullSafe(200)
    earlier = Window.partitionBy("url").orderBy("fetched_at", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    calls = (
        attempts.withColumn("call", F.coalesce(F.count(F.when(ok, 1)).over(earlier), F.lit(0)))
        .groupBy("url", "call")
        .agg(
            F.max(ok).alias("answered"),
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.max_by(F.struct("response_id", "status", "fetched_at"), F.struct("fetched_at", "response_id")).alias("last"),
        )
    )
    latest = calls.groupBy("url").agg(F.max_by(F.struct("attempts", "last"), F.struct("answered", "call")).alias("got"))
    return requests.join(latest, "url", "left").select(
        "cluster",
        "url",
        "got.last.response_id",
        "got.last.status",
        F.coalesce("got.attempts", F.lit(0)).alias("attempts"),
        "got.last.fetched_at",
    )


def append_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All readings, grown by the landed batches."""
    use_utc(spark)
    folder = target or state_path(spark, f"readings/{_digest(root)}")
    return wp.append_readings(read_table(spark, root, "weather_responses"), folder)


# ============================================================ reports

def _reports(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "quake_reports")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return qk.accepted_reports(_reports(spark, root))


def report_rejects(spark: SparkSession, root: str) -> DataFrame:
    return qk.report_rejects(_reports(spark, root))


def rename_quake_columns(spark: SparkSession, root: str) -> DataFrame:
    return qk.renamed_fields(_accepted(spark, root))


def require_coordinate(spark: SparkSession, root: str) -> DataFrame:
    return qk.require_coordinate(qk.renamed_fields(_accepted(spark, root))).select("fetch_id", "coordinate")


def parse_coordinate(spark: SparkSession, root: str) -> DataFrame:
    coords = qk.renamed_fields(_accepted(spark, root)).where(F.col("coordinate").isNotNull())
    return coords.select("coordinate").distinct().select("coordinate", *qf.parse_coordinate("coordinate"))


def cast_magnitude(spark: SparkSession, root: str) -> DataFrame:
    texts = qk.renamed_fields(_accepted(spark, root)).where(F.col("magnitude").isNotNull())
    return texts.select(F.col("magnitude").alias("magnitude_text")).distinct().select(
        "magnitude_text", qf.cast_magnitude("magnitude_text").alias("magnitude")
    )


def cast_origin_time(spark: SparkSession, root: str) -> DataFrame:
    texts = qk.renamed_fields(_accepted(spark, root)).where(F.col("originTime").isNotNull())
    return texts.select(F.col("originTime").alias("origin_text")).distinct().select(
        "origin_text", qf.cast_instant("origin_text").alias("originTime")
    )


def earthquake_silver_table(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    return sinks.materialize_table(qk.silver(_accepted(spark, root)), "earthquake_silver", database)


def earthquake_gold_table(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    silver = earthquake_silver_table(spark, root, database)
    return sinks.materialize_table(qk.gold(silver), "earthquake_gold", database)


def quake_layers(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """The seismic job; returns the gold layer."""
    return qk.quake_layers(spark, root, database)["earthquake_gold"]


def event_report_counts(spark: SparkSession, root: str) -> DataFrame:
    return qk.event_report_counts(_accepted(spark, root))


def latest_report_per_event(spark: SparkSession, root: str) -> DataFrame:
    return qk.latest_report_per_event(_accepted(spark, root)).select(
        "event_id", "fetch_id", "serial", "info_type", "report_time",
        "latitude", "longitude", "depth", "magnitude", "originTime",
    )


def quake_swarm_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reports per event and hour, with the largest magnitude."""
    return qk.hourly_event_activity(_accepted(spark, root))


def felt_intensity_by_area(spark: SparkSession, root: str) -> DataFrame:
    return qk.felt_intensity(_accepted(spark, root))


def report_fetch_delay(spark: SparkSession, root: str) -> DataFrame:
    return qk.fetch_delay(_accepted(spark, root))


def quakes_near_stations(spark: SparkSession, root: str, radius_km: float = NEAR_QUAKE_RADIUS_KM) -> DataFrame:
    return qk.quakes_near_stations(_accepted(spark, root), wp.stations(spark, root), radius_km)


def quake_station_conditions(spark: SparkSession, root: str, radius_km: float = NEAR_QUAKE_RADIUS_KM) -> DataFrame:
    """Stations near each earthquake, with the weather each had when it struck."""
    return conditions.quake_station_conditions(spark, root, radius_km)


def _events(spark: SparkSession, root: str) -> DataFrame:
    """Each located earthquake once, as a stored table."""
    return sinks.materialize_table(conditions.located_events(_accepted(spark, root)), "located_events")


def aftershock_sequences(
    spark: SparkSession, root: str, radius_km: float = SEQUENCE_RADIUS_KM, days: float = SEQUENCE_DAYS
) -> DataFrame:
    """Earthquakes grouped into sequences, with the main shock of each."""
    return seismicity.aftershock_sequences(_events(spark, root), radius_km, days)


def regional_bulletin(spark: SparkSession, root: str) -> DataFrame:
    """Weather and earthquakes of each region, day by day."""
    events = _events(spark, root)
    return seismicity.regional_bulletin(read_table(spark, root, "boundaries"), sn.weather_history(spark, root), events)


def flatten_reports(spark: SparkSession, root: str) -> DataFrame:
    return qk.flatten_reports(_accepted(spark, root))


def report_leaf_paths(spark: SparkSession, root: str) -> DataFrame:
    return qk.leaf_paths(_accepted(spark, root))


def drop_unstable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Reports flattened to one column for each value they have, minus the two
    unstable headline information columns."""
    values = sinks.materialize_table(qk.report_values(_accepted(spark, root)), "flat_reports")
    return qk.drop_unstable_columns(qk.wide_reports(values))


def union_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports flattened per fetch quarter (each batch with its own columns),
    then unioned by name with absent columns as NULL.  Reports without a fetch
    time are a batch of their own."""
    values = sinks.materialize_table(qk.report_values(_accepted(spark, root)), "report_batches")
    batches = (values.where(F.quarter("fetched_at").eqNullSafe(q)) for q in (1, 2, 3, 4, None))
    return qk.union_reports([qk.drop_unstable_columns(qk.wide_reports(batch)) for batch in batches])


def wide_report_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every report, read back from one wide table."""
    return qk.archived_values(qk.archive_reports(_reports(spark, root)))


def quake_index_files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    index = read_table(spark, root, "quake_index")
    qk.require_index(index)
    return qk.index_files(index)


def report_urls(spark: SparkSession, root: str, base: str = qk.QUAKE_FEED_BASE) -> DataFrame:
    use_utc(spark)
    return qk.report_urls(read_table(spark, root, "quake_index"), base)


def report_latest_per_file(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return qk.latest_per_file(read_table(spark, root, "quake_index"), read_table(spark, root, "quake_reports"))


def run_stamp(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "quake_index").select("index_id", sn.run_stamp("fetched_at").alias("run_id"))


# ============================================================ map stations

def _osm(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "osm_responses")


def osm_nodes(spark: SparkSession, root: str) -> DataFrame:
    return osm.elements(_osm(spark, root)).select("response_id", "element_id", "type", "lat", "lon", "tags")


def filter_station_tags(spark: SparkSession, root: str) -> DataFrame:
    tagged = osm.station_tagged(osm.elements(_osm(spark, root)))
    return tagged.select(
        "response_id", F.col("element_id").alias("node_id"), "lat", "lon", osm.tag("name").alias("name")
    )


def named_stations(spark: SparkSession, root: str) -> DataFrame:
    kept = osm.named(osm.station_tagged(osm.elements(_osm(spark, root))))
    return kept.select(
        "response_id",
        F.col("element_id").alias("node_id"),
        osm.tag("name").alias("name"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


def decimal_coordinates(spark: SparkSession, root: str) -> DataFrame:
    nodes = osm.elements(_osm(spark, root)).where(
        (F.col("type") == "node") & F.col("lat_dec").isNotNull() & F.col("lon_dec").isNotNull()
    )
    return nodes.select(
        "response_id",
        F.col("element_id").alias("node_id"),
        F.col("lat_dec").alias("latitude"),
        F.col("lon_dec").alias("longitude"),
    )


def nodes_in_area(spark: SparkSession, root: str) -> DataFrame:
    nodes = osm.elements(_osm(spark, root)).where(
        (F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    inside = osm.inside_country(nodes, read_table(spark, root, "boundaries"))
    return inside.select("response_id", F.col("element_id").alias("node_id"), "lat", "lon")


def osm_station_list(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """Build the station list and write it as the table ``osm_stations``."""
    return sinks.materialize_table(osm.osm_station_list(spark, root), "osm_stations", database)


def station_history(spark: SparkSession, root: str) -> DataFrame:
    return osm.station_versions(_osm(spark, root), read_table(spark, root, "boundaries"))


def station_list_load_or_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return osm.station_list_load_or_build(spark, root, path)


# ============================================================ snapshots

def weather_history_table(spark: SparkSession, root: str) -> DataFrame:
    return sn.weather_history(spark, root)


def snapshot_sink(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return sn.snapshot_sink_job(spark, root, target)


def quake_history_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw report snapshots of all runs as one table, columns merged."""
    target = folder or state_path(spark, f"quake_history/{_digest(root)}")
    return sn.snapshot_reports_by_quarter(spark, root, target)


def external_snapshot_table(spark: SparkSession, root: str, namespace: str = "railcast_snapshots", name: str = "weather") -> DataFrame:
    return sn.external_snapshot_table(spark, root, namespace, name)


def latest_station_weather(spark: SparkSession, root: str) -> DataFrame:
    return sn.latest_station_weather(sn.weather_history(spark, root))


def station_weather_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per station position and month: readings, mean temperature, day share."""
    return sn.monthly_station_trend(sn.weather_history(spark, root))


def repaired_weather_history(spark: SparkSession, root: str, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """The snapshot history with lost measures restored, written as the table
    ``repaired_weather``.  The snapshots stay as they are."""
    return sinks.materialize_table(station_series.repaired_history(sn.weather_history(spark, root)), "repaired_weather", database)


def daily_station_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperatures of each station, with the gaps between runs filled."""
    return station_series.daily_temperature(sn.weather_history(spark, root))


def temperature_map(spark: SparkSession, root: str, radius_km: float = TEMPERATURE_RADIUS_KM) -> DataFrame:
    """Temperatures between the stations, on a grid, for each run."""
    return station_series.temperature_map(sn.weather_history(spark, root), radius_km)


def cluster_lookup_savings(spark: SparkSession, root: str) -> DataFrame:
    return sn.lookup_savings(sn.weather_history(spark, root))


def weather_summary_by_run(spark: SparkSession, root: str) -> DataFrame:
    return sn.summary_by_run(sn.weather_history(spark, root))


def snapshot_run(spark: SparkSession, root: str, run_ts=None, target: str | None = None) -> DataFrame:
    return sn.snapshot_run(spark, root, run_ts, target)


def weather_history_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The weather history of all scheduled runs, rebuilt from landed responses."""
    return sn.backfill_weather(spark, root, target)


def snapshot_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream landed snapshot files (``weather_snapshots*.parquet`` in the
    root) into a run-partitioned history, exactly once."""
    folder = work or state_path(spark, f"snapshot_stream/{_digest(root)}")
    return stream_jobs.ingest_snapshots(
        spark, f"{root.rstrip('/')}/weather_snapshots*.parquet", f"{folder}/history", f"{folder}/checkpoint"
    )


def quake_silver_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    folder = work or state_path(spark, f"quake_silver_stream/{_digest(root)}")
    return stream_jobs.silver_reports_stream(
        spark, f"{root.rstrip('/')}/quake_reports*.parquet", f"{folder}/silver", f"{folder}/checkpoint"
    )


def reading_upsert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    folder = work or state_path(spark, f"latest_readings/{_digest(root)}")
    return stream_jobs.upsert_readings_stream(
        spark, f"{root.rstrip('/')}/weather_responses*.parquet", f"{folder}/readings", f"{folder}/checkpoint"
    )
