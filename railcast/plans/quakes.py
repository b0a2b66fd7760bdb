"""Seismic report job: listed report files to raw, silver and gold
hypocentre tables, plus report-level analytics.

Layers
------
earthquakes         one row per accepted report: its leaves as text columns
earthquake_silver   reports with a coordinate string: typed hypocentre,
                    magnitude and origin time
earthquake_gold     silver rows with latitude, longitude and depth

A report is accepted when its fetch answered status 200 with a JSON object
body.  Repeated rows and refetches stay, one row each: the layers hold one
row per landed report, not one per earthquake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast import schemas
from railcast.functions import json as js
from railcast.functions import quake as qf
from railcast.operators.flatten import ARRAY, OBJECT, column_keys, document_paths, document_values
from railcast.operators.latest import latest_by
from railcast.operators.radius_join import radius_join
from railcast.session import use_utc
from railcast.sources import sinks
from railcast.sources.tables import conform, read_table

#: Address of the report feed's data folder the landed fetches came from.
QUAKE_FEED_BASE = "https://feed.quake.example/data/"

COORDINATE = "Body.Earthquake.Hypocenter.Area.Coordinate"
EN_NAME = "Body.Earthquake.Hypocenter.Area.enName"
MAGNITUDE = "Body.Earthquake.Magnitude"
ORIGIN_TIME = "Body.Earthquake.OriginTime"
EVENT_ID = "Head.EventID"
SERIAL = "Head.Serial"
REPORT_TIME = "Head.ReportDateTime"
INFO_TYPE = "Head.InfoType"


# ------------------------------------------------------------ acceptance

def with_document(reports: DataFrame) -> DataFrame:
    return reports.withColumn("doc", js.parse_json_object(F.col("body")))


def accepted_reports(reports: DataFrame) -> DataFrame:
    """Fetches with status exactly 200 whose body is a JSON object, with the
    parsed document in ``doc``."""
    return with_document(reports.where(F.col("status").eqNullSafe(200))).where(
        F.col("doc").isNotNull()
    )


def report_rejects(reports: DataFrame) -> DataFrame:
    """Rejected fetches with the reason: ``status`` when the status is not
    200, else ``parse`` when the body is empty or not a JSON object."""
    parsed = with_document(reports)
    reason = F.when(~F.col("status").eqNullSafe(200), F.lit("status")).when(
        F.col("doc").isNull(), F.lit("parse")
    )
    return parsed.select(
        "fetch_id", "url", "status", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# ------------------------------------------------------------ index

def index_files(index: DataFrame) -> DataFrame:
    """One row per listed report: ``index_id, position, file``; only status
    200 fetches whose body is a JSON array count; duplicates stay."""
    ok = index.where(F.col("status").eqNullSafe(200)).select(
        "index_id", js.parse_json_array(F.col("body")).alias("doc")
    )
    items = ok.where(F.col("doc").isNotNull()).select(
        "index_id",
        F.posexplode(F.try_variant_get(F.col("doc"), "$", "array<variant>")).alias(
            "position", "item"
        ),
    )
    return items.select(
        "index_id",
        F.col("position").cast("int").alias("position"),
        js.leaf_text(F.col("item"), ["json"]).alias("file"),
    )


def require_index(index: DataFrame) -> None:
    """Fail clearly when no index fetch succeeded (nothing could be listed)."""
    ok = index.where(F.col("status").eqNullSafe(200)).select(
        js.parse_json_array(F.col("body")).alias("doc")
    ).where(F.col("doc").isNotNull())
    if ok.limit(1).count() == 0:
        raise RuntimeError("no report index fetch succeeded: no status-200 JSON array body")


def report_urls(index: DataFrame, base: str = QUAKE_FEED_BASE) -> DataFrame:
    """Fetch address of every listing: base followed by the file name."""
    return index_files(index).select(
        "index_id", "position", F.concat(F.lit(base), F.col("file")).alias("url")
    )


def landed_file(url) -> F.Column:
    """The file name of a fetch address: the text after its last slash."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "/", -1)


def latest_per_file(index: DataFrame, reports: DataFrame) -> DataFrame:
    """Each distinct listed file with its latest landed fetch (any status),
    or NULLs when it was never fetched."""
    files = index_files(index).where(F.col("file").isNotNull()).select("file").distinct()
    landed = reports.select(landed_file("url").alias("file"), "fetch_id", "status", "fetched_at")
    latest = latest_by(landed, ["file"], ["fetched_at", "fetch_id"], ["fetch_id", "status", "fetched_at"])
    return files.join(latest, "file", "left")


def missing_files(index: DataFrame, reports: DataFrame) -> DataFrame:
    """Listed files that no landed fetch matches."""
    files = index_files(index).where(F.col("file").isNotNull()).select("file").distinct()
    landed = reports.select(landed_file("url").alias("file"))
    return files.join(landed, "file", "left_anti")


# ------------------------------------------------------------ fields

def renamed_fields(accepted: DataFrame) -> DataFrame:
    """The four leaves read downstream under readable names, still text."""
    return accepted.select(
        "fetch_id",
        *[js.leaf_text("doc", path).alias(name) for path, name in schemas.REPORT_RENAMES.items()],
    )


def require_coordinate(renamed: DataFrame) -> DataFrame:
    """Reports whose coordinate string is present (an empty string counts)."""
    return renamed.where(F.col("coordinate").isNotNull())


def typed_hypocentres(renamed: DataFrame) -> DataFrame:
    """Typed silver columns from the renamed text fields."""
    return renamed.select(
        *qf.parse_coordinate("coordinate"),
        "hypocenterName",
        qf.cast_magnitude("magnitude").alias("magnitude"),
        qf.cast_instant("originTime").alias("originTime"),
    )


def silver(accepted: DataFrame) -> DataFrame:
    """Silver layer of accepted reports."""
    return typed_hypocentres(require_coordinate(renamed_fields(accepted)))


def gold(silver_df: DataFrame) -> DataFrame:
    """Silver rows with latitude, longitude and depth all present; a NULL or
    NaN magnitude, name or time stays."""
    return silver_df.na.drop(how="any", subset=["latitude", "longitude", "depth"])


def raw_report_table(accepted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw layer: fetch id and time, then one text column per report leaf
    (arrays kept whole as JSON text, objects giving no column)."""
    cols = columns if columns is not None else schemas.REPORT_COLUMNS
    return accepted.select(
        "fetch_id",
        "fetched_at",
        *[js.leaf_or_array_text("doc", path).alias(path) for path in cols],
    )


def drop_unstable_columns(df: DataFrame) -> DataFrame:
    """Drop the two headline information columns whose shape varies, if
    present; longer names below them stay."""
    return df.drop(*schemas.UNSTABLE_REPORT_COLUMNS)


def union_reports(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# ------------------------------------------------------------ flattening

def report_paths(accepted: DataFrame, with_objects: bool = True) -> DataFrame:
    """Every path of every accepted report with its kind (see flatten)."""
    return document_paths(accepted.select("fetch_id", "body"), "fetch_id", with_objects=with_objects)


def flatten_reports(accepted: DataFrame) -> DataFrame:
    """One row per leaf of each accepted report: ``fetch_id, path, value``."""
    return report_paths(accepted, with_objects=False).select("fetch_id", "path", "value")


def leaf_paths(accepted: DataFrame) -> DataFrame:
    """Per path that is a leaf somewhere: in how many reports it is a leaf,
    an array, or an object instead."""
    paths = report_paths(accepted)
    counts = paths.groupBy("path").agg(
        F.count(F.when(F.col("kind") != OBJECT, 1)).alias("leaf_reports"),
        F.count(F.when(F.col("kind") == ARRAY, 1)).alias("array_reports"),
        F.count(F.when(F.col("kind") == OBJECT, 1)).alias("object_reports"),
    )
    return counts.where(F.col("leaf_reports") > 0)


def report_values(accepted: DataFrame) -> DataFrame:
    """``fetch_id``, ``fetched_at`` and ``leaves`` of each accepted report: its
    values as text, by a column name that holds all of their keys."""
    known = [*schemas.REPORT_COLUMNS, *schemas.UNSTABLE_REPORT_COLUMNS]
    return document_values(accepted.select("fetch_id", "fetched_at", "body"), known=known)


def column_names(values: DataFrame) -> list[str]:
    """Names of all columns that the reports need.  They are as many as the wide
    table has columns, and reach the driver for that."""
    names = values.select(F.explode(F.map_keys("leaves")).alias("name")).distinct()
    return sorted(row.name for row in names.collect())


def wide_reports(values: DataFrame, names: list[str] | None = None) -> DataFrame:
    """A text column for each of ``names``, by default all that ``values`` has."""
    own = column_names(values) if names is None else names
    return values.select(
        *(name for name in values.columns if name != "leaves"), *(F.col("leaves")[name].alias(name) for name in own)
    )


def archive_reports(reports: DataFrame, database: str = sinks.DEFAULT_DATABASE) -> DataFrame:
    """Write all accepted reports as the wide table ``report_archive``, one row
    each, without the two unstable headline columns.  Repeated rows of a fetch
    are one report."""
    values = report_values(accepted_reports(reports)).drop("fetched_at").dropDuplicates(["fetch_id"])
    values = sinks.materialize_table(values, "report_values", database)
    return sinks.materialize_table(drop_unstable_columns(wide_reports(values)), "report_archive", database)


def archived_values(archive: DataFrame) -> DataFrame:
    """``fetch_id, keys, value`` for each value that a report archive holds."""
    names = [name for name in archive.columns if name != "fetch_id"]
    entry = "struct<keys:array<string>,value:string>"
    entries = [F.struct(F.array(*map(F.lit, column_keys(name))), F.col(f"`{name}`")).cast(entry) for name in names]
    values = archive.select("fetch_id", F.explode(F.array(*entries).cast(f"array<{entry}>")).alias("entry"))
    return values.select("fetch_id", "entry.*").where("value IS NOT NULL")


# ------------------------------------------------------------ analytics

def report_facts(accepted: DataFrame) -> DataFrame:
    """Typed per-report facts used by the event analytics."""
    coord = js.leaf_text("doc", COORDINATE)
    return accepted.select(
        "fetch_id",
        "fetched_at",
        js.leaf_text("doc", EVENT_ID).alias("event_id"),
        js.leaf_text("doc", SERIAL).alias("serial"),
        js.leaf_text("doc", INFO_TYPE).alias("info_type"),
        qf.cast_instant(js.leaf_text("doc", REPORT_TIME)).alias("report_time"),
        *[qf.coordinate_part(coord, p).alias(p) for p in ("latitude", "longitude", "depth")],
        qf.cast_magnitude(js.leaf_text("doc", MAGNITUDE)).alias("magnitude"),
        qf.cast_instant(js.leaf_text("doc", ORIGIN_TIME)).alias("originTime"),
    )


def event_report_counts(accepted: DataFrame) -> DataFrame:
    """Per event id: reports, distinct serials, first and last report time,
    and the largest numeric magnitude."""
    facts = report_facts(accepted).where(F.col("event_id").isNotNull())
    mag = F.when(~F.isnan("magnitude"), F.col("magnitude"))
    return facts.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct("serial").alias("serials"),
        F.min("report_time").alias("first_report"),
        F.max("report_time").alias("last_report"),
        F.max(mag).alias("max_magnitude"),
    )


def latest_report_per_event(accepted: DataFrame) -> DataFrame:
    """Newest report of each event (greatest report time, then serial as an
    integer, then fetch id) with its parsed hypocentre."""
    facts = report_facts(accepted).where(F.col("event_id").isNotNull())
    values = ["fetch_id", "serial", "info_type", "report_time", "latitude", "longitude", "depth", "magnitude", "originTime"]
    return latest_by(
        facts,
        ["event_id"],
        ["report_time", F.expr("try_cast(serial AS BIGINT)"), "fetch_id"],
        values,
    )


def hourly_event_activity(accepted: DataFrame) -> DataFrame:
    """Per event and hour of report time (UTC): reports landed and the
    largest numeric magnitude — follows a swarm as it develops.  Reports
    without an event id or a parseable report time are left out."""
    facts = report_facts(accepted).where(
        F.col("event_id").isNotNull() & F.col("report_time").isNotNull()
    )
    mag = F.when(~F.isnan("magnitude"), F.col("magnitude"))
    return facts.groupBy("event_id", F.date_trunc("hour", "report_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.max(mag).alias("max_magnitude"),
    )


def felt_intensity(accepted: DataFrame) -> DataFrame:
    """Per event and local area: the strongest seismic intensity reported.

    Intensities are a digit from 0 to 7; where a digit is divided, ``-`` is its
    lower and ``+`` its upper part.  Other texts are ignored.  The lists of
    prefectures and areas may each be a single object instead.
    """

    def listed(value: Column) -> Column:
        return F.explode(F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value)))

    events = accepted.select(
        js.leaf_text("doc", EVENT_ID).alias("event_id"), js.at("doc", "Body.Intensity.Observation.Pref").alias("prefectures")
    ).where(F.col("event_id").isNotNull() & F.col("prefectures").isNotNull())
    prefectures = events.select("event_id", listed(F.col("prefectures")).alias("prefecture"))
    areas = prefectures.select("event_id", listed(js.at("prefecture", "Area")).alias("area")).select(
        "event_id",
        js.leaf_text("area", "Code").alias("area_code"),
        js.leaf_text("area", "Name").alias("area_name"),
        js.leaf_text("area", "MaxInt").alias("intensity"),
    )
    part = F.when(F.col("intensity").endswith("-"), 0).when(F.col("intensity").endswith("+"), 2).otherwise(1)
    strength = F.when(F.col("intensity").rlike(r"\A[0-7][+-]?\z"), F.substring("intensity", 1, 1).try_cast("int") * 3 + part)
    return (
        areas.where(F.col("area_code").isNotNull())
        .withColumn("strength", strength)
        .groupBy("event_id", "area_code")
        .agg(F.max("area_name").alias("area_name"), F.max_by("intensity", "strength").alias("max_intensity"))
    )


def fetch_delay(accepted: DataFrame) -> DataFrame:
    """Seconds from publication (report time) to landing, truncated toward
    zero; negative when fetched before the stated report time."""
    facts = report_facts(accepted)
    micros = F.unix_micros("fetched_at") - F.unix_micros("report_time")
    return facts.select(
        "fetch_id",
        "report_time",
        micros.alias("_micros"),
    ).select("fetch_id", "report_time", F.expr("_micros div 1000000").alias("delay_seconds"))


def epicentres(accepted: DataFrame) -> DataFrame:
    """One row per located report fetch (repeats collapse by fetch id)."""
    facts = report_facts(accepted)
    located = facts.where(
        F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
        & F.col("depth").isNotNull()
    )
    return located.select("fetch_id", "latitude", "longitude").dropDuplicates(["fetch_id"])


def quakes_near_stations(accepted: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """Distinct (report fetch, station) pairs within ``radius_km`` of the
    epicentre, with the distance."""
    pairs = radius_join(
        stations.select("station_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")),
        epicentres(accepted),
        radius_km,
        ("station_id", "latitude", "longitude"),
        ("fetch_id", "latitude", "longitude"),
        "station_id",
        "fetch_id",
    )
    return pairs.select("fetch_id", "station_id", "km")


# ------------------------------------------------------------ the job

def quake_layers(
    spark: SparkSession, root: str, database: str | None = sinks.DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Run the seismic job: listed files → raw → silver → gold.

    Raw reports are accepted fetches whose file is listed by a successful
    index fetch.  With a ``database`` the job writes ``earthquakes``,
    ``earthquake_silver``, ``earthquake_gold``, the rejected index and report
    fetches (``quake_index_rejects``, ``quake_report_rejects``) and the listed
    files never landed (``quake_missing_files``).
    """
    use_utc(spark)
    index = read_table(spark, root, "quake_index")
    reports = read_table(spark, root, "quake_reports")
    require_index(index)
    listed = index_files(index).where(F.col("file").isNotNull()).select("file").distinct()
    # Only listed documents are worth parsing.
    listed_reports = accepted_reports(reports.join(listed, landed_file("url") == listed["file"], "left_semi"))
    raw = conform(drop_unstable_columns(raw_report_table(listed_reports)), schemas.RAW_REPORTS)
    index_rejects = index.select(
        "index_id",
        "fetched_at",
        "status",
        F.when(~F.col("status").eqNullSafe(200), F.lit("status"))
        .when(js.parse_json_array(F.col("body")).isNull(), F.lit("parse"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    out = {}
    if database is not None:
        raw = sinks.materialize_table(raw, "earthquakes", database)
        out["quake_index_rejects"] = sinks.materialize_table(index_rejects, "quake_index_rejects", database)
        out["quake_report_rejects"] = sinks.materialize_table(report_rejects(reports), "quake_report_rejects", database)
        out["quake_missing_files"] = sinks.materialize_table(missing_files(index, reports), "quake_missing_files", database)
    renamed = raw.select(
        "fetch_id", *[F.col(f"`{p}`").alias(n) for p, n in schemas.REPORT_RENAMES.items()]
    )
    silver_df = typed_hypocentres(require_coordinate(renamed))
    if database is not None:
        silver_df = sinks.materialize_table(silver_df, "earthquake_silver", database)
    gold_df = gold(silver_df)
    if database is not None:
        gold_df = sinks.materialize_table(gold_df, "earthquake_gold", database)
    out.update({"earthquakes": raw, "earthquake_silver": silver_df, "earthquake_gold": gold_df})
    return out
