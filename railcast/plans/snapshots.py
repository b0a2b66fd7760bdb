"""Snapshot history: per-run weather and report snapshots written under a
shared run stamp, and the history tables and summaries read from them.

History folders are partitioned by ``run_id`` (``yyyyMMdd-HHmmss`` in
UTC), so a filter on a run reads only that run's files and rewriting a run
replaces only its own partition.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast import schemas
from railcast.operators.asof import latest_before
from railcast.operators.clustering import representatives
from railcast.operators.latest import latest_by
from railcast.plans import quakes as qk
from railcast.plans import weather as wp
from railcast.plans.stations import ensure_station_file
from railcast.session import state_path, use_utc
from railcast.sources import sinks
from railcast.sources.tables import read_quake_history, read_table, read_weather_history, table_path

RUN_ID_FORMAT = "yyyyMMdd-HHmmss"
#: Hour of the day, in UTC, at which the daily run starts.
RUN_HOUR = 2
#: Names the folder of a NULL partition value.
NO_RUN = "__HIVE_DEFAULT_PARTITION__"


def run_stamp(clock) -> F.Column:
    """Run identifier of an instant: ``yyyyMMdd-HHmmss`` in UTC, fractions
    of a second dropped."""
    c = F.col(clock) if isinstance(clock, str) else clock
    return F.date_format(c, RUN_ID_FORMAT)


def run_id_of(run_ts: dt.datetime) -> str:
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%d-%H%M%S")


# ------------------------------------------------------------ history

def weather_history(spark: SparkSession, root: str) -> DataFrame:
    """All weather snapshot rows under the fixed twelve-column schema."""
    use_utc(spark)
    return read_weather_history(spark, table_path(root, "weather_snapshots"))


def snapshot_sink(df: DataFrame, target: str) -> DataFrame:
    """Write snapshot rows into ``target`` partitioned by run; each write
    replaces only the runs it carries.  Returns the folder read back."""
    sinks.write_run_partitions(df, target)
    return read_weather_history(df.sparkSession, target)


def snapshot_sink_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the snapshot table into a run-partitioned folder twice (the
    second write is a rerun) and read the folder back."""
    use_utc(spark)
    folder = target or state_path(spark, f"weather_history/{_digest(root)}")
    rows = weather_history(spark, root)
    sinks.write_run_partitions(rows, folder)
    return snapshot_sink(rows, folder)


def _digest(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def external_snapshot_table(
    spark: SparkSession, root: str, namespace: str = "railcast_snapshots", name: str = "weather"
) -> DataFrame:
    """Register the snapshot files as ``namespace.name`` and select from it.

    The table points at the files in place (no copy).  Registering again
    with the same files is a no-op; pointing the name at other files
    replaces only the table entry, never the files.
    """
    use_utc(spark)
    location = table_path(root, "weather_snapshots")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.WEATHER_SNAPSHOT.fields)
    sinks.ensure_database(spark, namespace)
    qualified = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        current = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
            .where(F.col("col_name") == "Location")
            .select("data_type")
            .collect()
        )
        if not current or current[0][0].rstrip("/").removeprefix("file:") != location.rstrip("/"):
            spark.sql(f"DROP TABLE {qualified}")
    return sinks.register_external_table(spark, namespace, name, location, ddl)


def latest_station_weather(history: DataFrame) -> DataFrame:
    """Each position's row from its latest run; among differing rows of that
    run, the one with the smallest name (binary order)."""
    values = ["run_id", "name", "cluster", "temperature_2m", "is_day", "precipitation", "timestamp"]
    per_run = history.groupBy("latitude", "longitude", "run_id").agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.col("name")).alias("_r")
    )
    flat = per_run.select("latitude", "longitude", *[F.col(f"_r.{v}").alias(v) for v in values])
    return latest_by(flat, ["latitude", "longitude"], ["run_id"], values).select(
        "latitude", "longitude", *values
    )


def _clean(c: str) -> F.Column:
    return F.when(~F.isnan(c), F.col(c))


def summary_by_run(history: DataFrame) -> DataFrame:
    """Per run: distinct stations and clusters, mean temperature, day share,
    largest wind speed (NULL and NaN ignored) and rows missing a measure.
    Exact repeated rows count once."""
    rows = history.distinct()
    missing = F.lit(False)
    for m in schemas.MEASURES:
        missing = missing | F.col(m).isNull() | F.isnan(m)
    return rows.groupBy("run_id").agg(
        F.count_distinct("latitude", "longitude").alias("stations"),
        F.count_distinct("cluster").alias("clusters"),
        F.avg(_clean("temperature_2m")).alias("mean_temperature"),
        F.avg(_clean("is_day")).alias("day_share"),
        F.max(_clean("wind_speed_10m")).alias("max_wind_speed"),
        F.count(F.when(missing, 1)).alias("missing_rows"),
    )


def lookup_savings(history: DataFrame) -> DataFrame:
    """Per run: stations (distinct positions), provider lookups (one for each
    cluster) and how many lookups clustering saved."""
    counts = history.groupBy("run_id").agg(
        F.count_distinct("latitude", "longitude").alias("stations"),
        F.count_distinct("cluster").alias("lookups"),
    )
    return counts.withColumn("saved", F.col("stations") - F.col("lookups"))


def monthly_station_trend(history: DataFrame) -> DataFrame:
    """Per station position and calendar month (UTC) of the reading time:
    readings (exact repeated rows once), mean temperature and share of
    daytime readings, NULL and NaN ignored — the data behind a temperature
    map over the year."""
    rows = history.distinct()
    return rows.groupBy(
        "latitude", "longitude", F.date_format("timestamp", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_clean("temperature_2m")).alias("mean_temperature"),
        F.avg(_clean("is_day")).alias("day_share"),
    )


# ------------------------------------------------------------ one run

def default_run_ts(spark: SparkSession, root: str) -> dt.datetime:
    """The replay clock: the latest landing time of the weather responses."""
    latest = F.unix_micros(F.max("landed_at"))
    micros = read_table(spark, root, "weather_responses").agg(latest).first()[0]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def snapshot_run(
    spark: SparkSession,
    root: str,
    run_ts: dt.datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """One scheduled run under one shared run stamp.

    Uses the stored station list, or builds and stores one where there is none,
    clusters it, reads one reading per cluster
    as of ``run_ts``, and writes the per-station weather snapshot and the raw
    reports fetched by ``run_ts`` into ``target/weather`` and
    ``target/reports``, both partitioned by ``run_id``.  A rerun of the same
    run replaces its own partitions.  Returns the weather snapshot written.
    """
    use_utc(spark)
    clock = run_ts or default_run_ts(spark, root)
    run_id = run_id_of(clock)
    folder = target or state_path(spark, f"runs/{_digest(root)}")
    clustered = wp.clustered_stations(spark, root, station_file=ensure_station_file(spark, root))
    responses = read_table(spark, root, "weather_responses")
    readings = wp.cluster_readings(clustered, responses, clock)
    snap = clustered.join(readings, "cluster", "left").select(
        F.lit(run_id).alias("run_id"),
        "station_id",
        "name",
        F.col("lat_dec").alias("latitude"),
        F.col("lon_dec").alias("longitude"),
        "geography",
        "cluster",
        *schemas.MEASURES,
        "timestamp",
    )
    sinks.write_run_partitions(snap, f"{folder}/weather")
    reports = read_table(spark, root, "quake_reports").where(
        F.col("fetched_at") <= wp.instant(clock)
    )
    raw = qk.drop_unstable_columns(qk.raw_report_table(qk.accepted_reports(reports)))
    sinks.write_run_partitions(raw.withColumn("run_id", F.lit(run_id)), f"{folder}/reports")
    written = spark.read.parquet(f"{folder}/weather").where(F.col("run_id") == run_id)
    return written.select(
        "run_id", "station_id", "name", "latitude", "longitude", "geography", "cluster",
        *schemas.MEASURES, "timestamp",
    )


def scheduled_runs(responses: DataFrame, hour: int = RUN_HOUR) -> list[dt.datetime]:
    """First and last daily run at ``hour`` (UTC) within the time over which
    ``responses`` landed; empty where none falls into it."""
    day, start = F.expr("INTERVAL 1 DAY"), F.expr(f"INTERVAL {int(hour)} HOURS")
    bounds = responses.agg(F.min("landed_at").alias("low"), F.max("landed_at").alias("high"))
    first, last = (F.date_trunc("day", bound) + start for bound in ("low", "high"))
    first = F.when(first < F.col("low"), first + day).otherwise(first)
    last = F.when(last > F.col("high"), last - day).otherwise(last)
    runs = bounds.select(first.alias("first"), last.alias("last")).where("first <= last")
    return [dt.datetime.fromisoformat(text) for row in runs.select(F.col("first").cast("string"), F.col("last").cast("string")).collect() for text in row]


def backfill_weather(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the weather history of all scheduled runs from landed responses.

    Each daily run records what it would have seen at its instant: for every
    station the latest reading of its cluster that had been fetched and had
    landed by then.  The runs are written into the history at ``target``; a rerun
    replaces its own runs and leaves others as they are.  Returns the history.
    """
    use_utc(spark)
    folder = target or state_path(spark, f"weather_backfill/{_digest(root)}")
    responses = read_table(spark, root, "weather_responses")
    clustered = wp.clustered_stations(spark, root)
    reps = representatives(clustered, ["lat_dec", "lon_dec"])
    readings = sinks.materialize_table(wp.position_readings(responses, reps), "representative_readings")
    runs = scheduled_runs(responses)
    every = F.explode(F.sequence(*(wp.instant(run) for run in runs), F.expr("INTERVAL 1 DAY")) if runs else F.array().cast("array<timestamp>"))
    seen = latest_before(
        reps.select("*", every.alias("run_at")), readings, ["lat_dec", "lon_dec"], "run_at",
        F.greatest("fetched_at", "landed_at"), ["fetched_at", "response_id"], ["fetched_at", *schemas.MEASURES],
    ).drop("lat_dec", "lon_dec")
    rows = clustered.select("*", every.alias("run_at")).join(seen, ["cluster", "run_at"], "left")
    history = rows.select(
        run_stamp("run_at").alias("run_id"), "station_id", "name", F.col("lat_dec").alias("latitude"),
        F.col("lon_dec").alias("longitude"), "geography", "cluster", *schemas.MEASURES,
        wp.ingest_timestamp("fetched_at").alias("timestamp"),
    )
    sinks.write_run_partitions(history, folder)
    names = [field.name for field in history.schema]
    # A schema of its own keeps run stamps text and lets an empty history be read.
    return spark.read.schema(history.schema).parquet(folder).select(*names)


def snapshot_reports_by_quarter(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the accepted reports as one raw snapshot run per calendar
    quarter of fetching, each run with the leaf columns its own reports
    carry (as a run of the daily job would), then read the history back
    with the schemas merged.  A run is named after the start of its quarter,
    so a rerun replaces it, also when more reports have landed.  Reports
    without a fetch time are a run of their own, whose name is NULL.  Only the
    list of quarters and each run's column names reach the driver."""
    use_utc(spark)
    values = qk.report_values(qk.accepted_reports(read_table(spark, root, "quake_reports")))
    values = sinks.materialize_table(values.withColumn("quarter", run_stamp(F.date_trunc("quarter", "fetched_at"))), "report_quarters")
    named = values.select("quarter", F.explode_outer(F.map_keys("leaves")).alias("name"))
    for period, names in named.groupBy("quarter").agg(F.array_sort(F.collect_set("name"))).collect():
        wide = qk.drop_unstable_columns(qk.wide_reports(values.where(F.col("quarter").eqNullSafe(period)).drop("quarter"), names))
        wide.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/run_id={period or NO_RUN}")
    return quake_history(spark, folder)


def quake_history(spark: SparkSession, path: str) -> DataFrame:
    """Raw report snapshots of all runs; columns are the union of the runs'."""
    use_utc(spark)
    return read_quake_history(spark, path)
