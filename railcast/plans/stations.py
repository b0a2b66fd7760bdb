"""Station list from map-service responses.

A station is a map node tagged both ``railway=station`` and
``public_transport=station``, with a usable name, lying inside the
country's administrative area.  Each node is taken from the latest
successful response that returned it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast.functions import geo
from railcast.functions import json as js
from railcast.operators.latest import latest_by
from railcast.operators.point_in_polygon import area_edges, points_inside
from railcast.session import state_path, use_utc
from railcast.sources import sinks
from railcast.sources.tables import read_table, table_path

#: Tags selecting the country area the stations must lie in.
COUNTRY_AREA_TAGS = {"admin_level": "2", "ISO3166-1": "JP"}
#: Tags a node must carry, exactly, to be a station.
STATION_TAGS = {"railway": "station", "public_transport": "station"}


def counted_responses(responses: DataFrame) -> DataFrame:
    """Status 200 responses whose body is a JSON object with an elements
    array, with the parsed ``doc``.  Error pages, cut-off documents and
    remark-only answers without elements fall out here."""
    parsed = responses.where(F.col("status").eqNullSafe(200)).withColumn(
        "doc", js.parse_json_object(F.col("body"))
    )
    return parsed.where(js.is_array(F.col("doc"), ["elements"]))


def elements(responses: DataFrame) -> DataFrame:
    """One row per element of each counted response (repeats across
    responses kept): ids, type, node coordinates as doubles and as
    seven-place decimals (NULL for other element types or when not
    numeric), and tags as a string map (empty when absent)."""
    counted = counted_responses(responses)
    items = counted.select(
        "response_id",
        "requested_at",
        F.posexplode(F.try_variant_get(F.col("doc"), "$.elements", "array<variant>")).alias("place", "e"),
    )
    lat = js.at(F.col("e"), ["lat"])
    lon = js.at(F.col("e"), ["lon"])
    kind = js.leaf_text(F.col("e"), ["type"])
    node = kind == F.lit("node")
    lat_ok = node & js.is_number(F.col("e"), ["lat"])
    lon_ok = node & js.is_number(F.col("e"), ["lon"])
    tags = F.try_variant_get(F.col("e"), "$.tags", "map<string,string>")
    return items.select(
        "response_id",
        "requested_at",
        "place",
        F.try_variant_get(F.col("e"), "$.id", "bigint").alias("element_id"),
        kind.alias("type"),
        F.when(lat_ok, F.try_variant_get(lat, "$", "double")).alias("lat"),
        F.when(lon_ok, F.try_variant_get(lon, "$", "double")).alias("lon"),
        F.when(lat_ok, F.try_variant_get(lat, "$", "decimal(9,7)")).alias("lat_dec"),
        F.when(lon_ok, F.try_variant_get(lon, "$", "decimal(10,7)")).alias("lon_dec"),
        F.coalesce(tags, F.create_map().cast(T.MapType(T.StringType(), T.StringType()))).alias("tags"),
    )


def station_tagged(df: DataFrame) -> DataFrame:
    """Nodes carrying every station tag exactly (case-sensitive, untrimmed)."""
    cond = F.col("type") == "node"
    for k, v in STATION_TAGS.items():
        cond = cond & F.coalesce(F.try_element_at(F.col("tags"), F.lit(k)) == F.lit(v), F.lit(False))
    return df.where(cond)


def tag(name: str) -> F.Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


def named(df: DataFrame) -> DataFrame:
    """Nodes whose name tag is present and not the empty string (blank or
    padded names stay)."""
    return df.where(tag("name").isNotNull() & (tag("name") != ""))


def country_edges(boundaries: DataFrame, tags: dict[str, str] = COUNTRY_AREA_TAGS) -> DataFrame:
    cond = F.lit(True)
    for k, v in tags.items():
        cond = cond & F.coalesce(F.try_element_at(F.col("tags"), F.lit(k)) == F.lit(v), F.lit(False))
    return area_edges(boundaries.where(cond))


def inside_country(nodes: DataFrame, boundaries: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows of ``nodes`` whose position lies inside the country area."""
    inside = points_inside(nodes, country_edges(boundaries), lat, lon)
    return nodes.join(inside, [lat, lon], "left_semi")


def station_list(responses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Station-tagged, named nodes inside the country, each from the latest
    counted response returning it: ``node_id, name, latitude, longitude``
    (seven-place decimals) and ``geography`` (WKT, seven places)."""
    nodes = elements(responses).where(F.col("type") == "node")
    latest = latest_by(
        nodes,
        ["element_id"],
        ["requested_at", "response_id"],
        ["type", "lat", "lon", "lat_dec", "lon_dec", "tags"],
    )
    kept = named(station_tagged(latest)).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    inside = inside_country(kept, boundaries)
    return inside.select(
        F.col("element_id").alias("node_id"),
        tag("name").alias("name"),
        F.col("lat_dec").alias("latitude"),
        F.col("lon_dec").alias("longitude"),
        geo.wkt_point("lon_dec", "lat_dec").alias("geography"),
    )


def station_versions(responses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every version of each station, with the time it was valid.

    A version starts where a station's name or seven-place position differs
    from that of the sighting before.  A station that is not seen for a while
    keeps its version, and one that returns to an old state starts a new one.
    """
    seen = named(station_tagged(elements(responses))).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    sightings = inside_country(seen, boundaries).select(
        F.col("element_id").alias("node_id"),
        "requested_at",
        "response_id",
        "place",
        F.struct(tag("name").alias("name"), F.col("lat_dec").alias("latitude"), F.col("lon_dec").alias("longitude")).alias("state"),
    )
    in_order = Window.partitionBy("node_id").orderBy("requested_at", "response_id", "place")
    starts = sightings.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "node_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        "state.*",
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(in_order).alias("valid_to"),
    )


def load_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """The stored station list at ``path`` if present; otherwise ``build()``,
    stored once at ``path`` (atomically, by rename) and read back.  Never
    refreshes, even when the map responses change."""
    return sinks.store_once(spark, path, build)


# ---------------------------------------------------------------- jobs

def osm_station_list(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return station_list(read_table(spark, root, "osm_responses"), read_table(spark, root, "boundaries"))


def ensure_station_file(spark: SparkSession, root: str) -> str:
    """Path of the uploaded station file.  Where none was uploaded, that of a
    list built once from the map responses, with the same columns."""
    uploaded = table_path(root, "station_file")
    if sinks.path_exists(spark, uploaded):
        return uploaded
    built = default_station_list_path(spark, root) + "-file"
    load_or_build(spark, built, lambda: osm_station_list(spark, root).withColumnRenamed("node_id", "station_id"))
    return built


def default_station_list_path(spark: SparkSession, root: str) -> str:
    """A per-source location for the stored list under the shared folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return state_path(spark, f"station_lists/{digest}")


def station_list_load_or_build(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    use_utc(spark)
    target = path or default_station_list_path(spark, root)
    return load_or_build(spark, target, lambda: osm_station_list(spark, root))
