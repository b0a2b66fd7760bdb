"""Station weather job: cluster stations, read one weather reading per
cluster, share it with the members, add centroids, keep complete rows.

Layers
------
weather          every station with its cluster label and shared reading
weather_silver   weather plus the cluster centroid in degrees
weather_gold     silver rows without NULL or NaN in any column

One lookup serves a whole cluster: the reading of a cluster is the landed
provider response at its representative's position (the member with the
smallest station id).  Responses that fail or cannot be parsed are logged
to a rejects table instead of stopping the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast import schemas
from railcast.functions import geo
from railcast.functions import json as js
from railcast.functions import weather as wx
from railcast.operators import clustering
from railcast.operators.keyed_values import with_values
from railcast.operators.latest import latest_by
from railcast.session import state_path, use_utc
from railcast.sources import sinks
from railcast.sources.tables import conform, read_station_file, read_table, stations_from_file, table_path

Instant = str | dt.datetime | None


def instant(value: Instant) -> Column | None:
    """A parameter instant as a timestamp literal (None stays None)."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


# ---------------------------------------------------------------- stations

def stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations table: one row per uploaded station, coordinates as doubles."""
    use_utc(spark)
    return stations_from_file(read_station_file(spark, root))


def clustered_stations(
    spark: SparkSession,
    root: str,
    radius_km: float = clustering.CLUSTER_RADIUS_KM,
    station_file: str | None = None,
) -> DataFrame:
    """Station file rows (stored decimals kept as ``lat_dec``/``lon_dec``)
    with doubles and the cluster label.  ``station_file`` is the path of the
    list, by default the one uploaded to ``root``.

    Labels depend only on the station file and the radius, so they are
    computed once per version of the file and stored under the shared
    checkpoint folder, keyed by the files' names, sizes and modification
    times; every job of the run that needs them reads the stored labels.
    """
    use_utc(spark)
    path = station_file or table_path(root, "station_file")
    raw = spark.read.schema(schemas.STATION_FILE).parquet(path)
    st = raw.select(
        "station_id",
        "name",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").alias("lat_dec"),
        F.col("longitude").alias("lon_dec"),
        "geography",
    )
    key = sinks.input_fingerprint(spark, path, float(radius_km))
    labels = sinks.store_once(
        spark,
        state_path(spark, f"station_clusters/{key}"),
        lambda: clustering.cluster_labels(st, radius_km),
    )
    return st.join(labels, "station_id", "left")


# --------------------------------------------------------------- responses

def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``doc``: the body as a variant when it is a JSON object."""
    return responses.withColumn("doc", js.parse_json_object(F.col("body")))


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Status 200 responses whose body is a JSON object."""
    return parsed_responses(responses.where(F.col("status").eqNullSafe(200))).where(
        F.col("doc").isNotNull()
    )


def decode_readings(responses: DataFrame) -> DataFrame:
    """One row per successful response with a ``current`` object: the
    provider's grid point and the five current values by name."""
    ok = accepted_responses(responses).where(wx.has_current(F.col("doc")))
    return ok.select(
        "response_id",
        js.number_or_nan("doc", ["latitude"]).alias("grid_latitude"),
        js.number_or_nan("doc", ["longitude"]).alias("grid_longitude"),
        *wx.current_measures(F.col("doc")),
    )


def lookup_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot supply a reading, with the reason: ``status``
    for a non-200 answer, ``parse`` for an empty, invalid or ``current``-less
    body."""
    parsed = parsed_responses(responses)
    reason = F.when(~F.col("status").eqNullSafe(200), F.lit("status")).when(
        F.col("doc").isNull() | ~wx.has_current(F.col("doc")), F.lit("parse")
    )
    return parsed.select(
        "response_id", "request_url", "status", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def ingest_timestamp(fetched_at) -> Column:
    """Fetch time floored to whole milliseconds (UTC)."""
    c = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return F.date_trunc("millisecond", c)


def latest_position_readings(responses: DataFrame, as_of: Instant = None) -> DataFrame:
    """Per requested position: the decoded reading of the latest successful
    object response fetched and landed by ``as_of`` (ties: larger
    response_id)."""
    r = responses
    cutoff = instant(as_of)
    if cutoff is not None:
        r = r.where((F.col("fetched_at") <= cutoff) & (F.col("landed_at") <= cutoff))
    ok = accepted_responses(r).select(
        "req_latitude",
        "req_longitude",
        "response_id",
        "fetched_at",
        *wx.current_measures(F.col("doc")),
    )
    return latest_by(
        ok,
        ["req_latitude", "req_longitude"],
        ["fetched_at", "response_id"],
        ["response_id", "fetched_at", *schemas.MEASURES],
    )


def position_readings(responses: DataFrame, positions: DataFrame) -> DataFrame:
    """Every accepted response at one of the ``positions`` (``lat_dec`` and
    ``lon_dec``), decoded.  Others are left out before their bodies are parsed."""
    at = positions.select(F.col("lat_dec").alias("req_latitude"), F.col("lon_dec").alias("req_longitude"))
    wanted = responses.join(at, ["req_latitude", "req_longitude"], "left_semi")
    return accepted_responses(wanted).select(
        F.col("req_latitude").alias("lat_dec"),
        F.col("req_longitude").alias("lon_dec"),
        "response_id",
        "fetched_at",
        "landed_at",
        *wx.current_measures(F.col("doc")),
    )


def cluster_readings(clustered: DataFrame, responses: DataFrame, as_of: Instant = None) -> DataFrame:
    """One reading per cluster, from its representative's position: five
    measures and the millisecond fetch timestamp; NULLs when no response
    qualifies."""
    reps = clustering.representatives(clustered, ["station_id", "lat_dec", "lon_dec"])
    asked = reps.select(F.col("lat_dec").alias("req_latitude"), F.col("lon_dec").alias("req_longitude"))
    latest = latest_position_readings(responses.join(asked, ["req_latitude", "req_longitude"], "left_semi"), as_of)
    joined = reps.join(
        latest,
        (reps["lat_dec"] == latest["req_latitude"]) & (reps["lon_dec"] == latest["req_longitude"]),
        "left",
    )
    return joined.select(
        "cluster",
        *[F.col(m) for m in schemas.MEASURES],
        ingest_timestamp("fetched_at").alias("timestamp"),
    )


def weather_requests(clustered: DataFrame, base: str = wx.WEATHER_API_BASE) -> DataFrame:
    """One request address per cluster, at its representative's position."""
    reps = clustering.representatives(clustered, ["station_id", "lat_dec", "lon_dec"])
    return reps.select("cluster", wx.request_url(base, "lat_dec", "lon_dec").alias("url"))


# ------------------------------------------------------------------ layers

def reading_batches(responses: DataFrame) -> DataFrame:
    """A reading for each successful response with a ``current`` object, at
    the requested position, with its batch: the UTC day it landed on."""
    ok = accepted_responses(responses).where(wx.has_current(F.col("doc")))
    return ok.select(
        "response_id",
        F.col("req_latitude").alias("latitude"),
        F.col("req_longitude").alias("longitude"),
        *wx.current_measures(F.col("doc")),
        ingest_timestamp("fetched_at").alias("timestamp"),
        F.to_date("landed_at").alias("landed_on"),
    )


def append_readings(responses: DataFrame, target: str) -> DataFrame:
    """Add the batches in ``responses`` to the readings stored at ``target``
    and return all of them.

    Each batch has a partition of its own, so appending it again replaces it
    and leaves the others as they are.  Pass whole days.
    """
    sinks.write_run_partitions(reading_batches(responses), target, "landed_on")
    return responses.sparkSession.read.parquet(target).drop("landed_on")


def weather_raw(clustered: DataFrame, readings: DataFrame) -> DataFrame:
    """Every station with its cluster and its cluster's shared reading,
    bound to the declared weather schema."""
    return conform(with_values(clustered, readings, "cluster", "station_id"), schemas.WEATHER)


def weather_silver(raw: DataFrame) -> DataFrame:
    """Raw weather plus the mean latitude/longitude of each station's cluster
    (NULL for a NULL cluster)."""
    cents = clustering.centroids(raw)
    return with_values(raw, cents, "cluster", "station_id").select(
        *[f.name for f in schemas.WEATHER.fields], "clusterLatitude", "clusterLongitude"
    )


def weather_gold(silver: DataFrame) -> DataFrame:
    """Silver rows with no NULL and no NaN in any column."""
    return silver.na.drop(how="any")


def weather_layers(
    spark: SparkSession,
    root: str,
    as_of: Instant = None,
    database: str | None = sinks.DEFAULT_DATABASE,
) -> dict[str, DataFrame]:
    """Run the daily job and return its layers.

    With a ``database``, the layers are written as the tables ``weather``,
    ``weather_silver`` and ``weather_gold`` (each rerun replaces them) and the
    rejected representative responses as ``weather_lookup_rejects``; each
    layer is then read from the table written before it.
    """
    use_utc(spark)
    responses = read_table(spark, root, "weather_responses")
    clustered = clustered_stations(spark, root)
    if database is not None:
        clustered = sinks.materialize_table(clustered, "station_clusters", database)
    readings = cluster_readings(clustered, responses, as_of)
    raw = weather_raw(clustered, readings)
    if database is not None:
        raw = sinks.materialize_table(raw, "weather", database)
    silver = weather_silver(raw)
    if database is not None:
        silver = sinks.materialize_table(silver, "weather_silver", database)
    gold = weather_gold(silver)
    cutoff = instant(as_of)
    if cutoff is not None:
        responses = responses.where((F.col("fetched_at") <= cutoff) & (F.col("landed_at") <= cutoff))
    rejects = representative_rejects(clustered, responses)
    if database is not None:
        gold = sinks.materialize_table(gold, "weather_gold", database)
        rejects = sinks.materialize_table(rejects, "weather_lookup_rejects", database)
    return {"weather": raw, "weather_silver": silver, "weather_gold": gold, "rejects": rejects}


def representative_rejects(clustered: DataFrame, responses: DataFrame) -> DataFrame:
    """Rejected responses at representative positions (the quarantine log)."""
    reps = clustering.representatives(clustered, ["station_id", "lat_dec", "lon_dec"])
    keys = reps.select(F.col("lat_dec").alias("req_latitude"), F.col("lon_dec").alias("req_longitude"))
    at_reps = responses.join(keys, ["req_latitude", "req_longitude"], "left_semi")
    return lookup_rejects(at_reps)


# ------------------------------------------------------ station geometry

def station_points(spark: SparkSession, root: str) -> DataFrame:
    st = read_station_file(spark, root)
    return st.select(
        "station_id",
        geo.point_geometry(F.col("longitude").cast("double"), F.col("latitude").cast("double")).alias("point"),
    )


def station_web_mercator(spark: SparkSession, root: str) -> DataFrame:
    st = read_station_file(spark, root)
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return st.select(
        "station_id",
        F.when(ok, geo.web_mercator_x(F.col("longitude").cast("double"))).alias("x"),
        F.when(ok, geo.web_mercator_y(F.col("latitude").cast("double"))).alias("y"),
    )


def station_wkt(spark: SparkSession, root: str) -> DataFrame:
    st = read_station_file(spark, root)
    return st.select("station_id", geo.wkt_point("longitude", "latitude").alias("wkt"))
