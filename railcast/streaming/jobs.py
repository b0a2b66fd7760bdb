"""Incremental variants of the snapshot, report and reading jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast import schemas
from railcast.plans import quakes as qk
from railcast.functions import weather as wx
from railcast.plans import weather as wp
from railcast.session import use_utc
from railcast.sources import sinks
from railcast.sources.tables import read_weather_history

QUAKE_REPORTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("req_latitude", schemas.LAT_DECIMAL),
        T.StructField("req_longitude", schemas.LON_DECIMAL),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Parts of a table of readings.  A batch rewrites only those that it changes.
READING_BUCKETS = 64

READING_COLUMNS = [
    "req_latitude",
    "req_longitude",
    "response_id",
    "fetched_at",
    *schemas.MEASURES,
]


def _run(writer, trigger_once: bool = True):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _landed(spark: SparkSession, source: str, schema) -> DataFrame:
    """Stream of landed files, however late they arrive.

    By default the file source ignores files much older than the newest one
    it has seen; here a file may be up to a century older.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(source)


def ingest_snapshots(spark: SparkSession, source: str, history: str, checkpoint: str) -> DataFrame:
    """Append every newly landed weather snapshot file to the run-partitioned
    ``history`` folder exactly once and return the history table.

    ``source`` is a folder or glob of landed snapshot Parquet files.  The
    file sink's commit log and the checkpoint make the append exactly-once
    across stops and restarts; repeated rows in the input stay repeated.
    """
    use_utc(spark)
    stream = _landed(spark, source, schemas.WEATHER_SNAPSHOT)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("run_id")
        .outputMode("append")
    )
    _run(writer.option("path", history))
    return read_weather_history(spark, history)


def silver_reports_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Typed hypocentres appended incrementally as report fetches land.

    Each landed row with status 200, a JSON object body and a coordinate
    string gives one silver row whenever it arrives (late and repeated rows
    included).  Returns the silver folder.
    """
    use_utc(spark)
    stream = _landed(spark, source, QUAKE_REPORTS)
    silver = qk.silver(qk.accepted_reports(stream))
    writer = (
        silver.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", target)
    )
    _run(writer)
    return spark.read.schema(schemas.EARTHQUAKE_SILVER).parquet(target)


def upsert_readings_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Keep ``target`` holding the latest successful reading per requested
    position as responses land, late ones included.

    The latest row per position (greatest fetch time, then response id) is
    kept in the streaming aggregation state, so a late older row never
    replaces a newer one.  Positions are dealt over buckets, and a micro-batch
    writes only the buckets of the positions it touches.  It becomes visible in one
    step, by a list of all buckets' folders.  A batch that is replayed after a
    restart finds its list and does nothing.
    """
    use_utc(spark)
    stream = _landed(spark, source, WEATHER_RESPONSES)
    ok = wp.accepted_responses(stream).select(
        "req_latitude",
        "req_longitude",
        "response_id",
        "fetched_at",
        *wx.current_measures(F.col("doc")),
    )
    merged = ok.groupBy("req_latitude", "req_longitude").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in READING_COLUMNS[2:]]),
            F.struct("fetched_at", "response_id"),
        ).alias("_r")
    )
    flat = merged.select("req_latitude", "req_longitude", *[F.col(f"_r.{c}").alias(c) for c in READING_COLUMNS[2:]])

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_readings(batch, target, batch_id)

    writer = (
        flat.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    _run(writer)
    return latest_readings(spark, target)


def _versions(target: str) -> str:
    return f"{target.rstrip('/')}/versions"


def _bucket_folders(spark: SparkSession, target: str) -> dict[int, str]:
    """Folder of each bucket in the newest complete version."""
    names = sinks.folder_names(spark, _versions(target))
    complete = [name for name in names if name.isdigit()]
    if not complete:
        return {}
    rows = spark.read.parquet(f"{_versions(target)}/{max(complete)}").collect()
    return {row.bucket: row.folder for row in rows}


def merge_readings(changed: DataFrame, target: str, batch_id: int) -> None:
    """Put the rows of ``changed`` in the place of those at the same positions in
    ``target``, as version ``batch_id``; nothing happens where that exists."""
    spark = changed.sparkSession
    version = f"{_versions(target)}/{batch_id:012d}"
    if sinks.path_exists(spark, version):
        return
    keys = READING_COLUMNS[:2]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(READING_BUCKETS)).cast("int")
    changed = changed.select(*READING_COLUMNS, bucket.alias("bucket")).persist()
    touched = [row.bucket for row in changed.select("bucket").distinct().collect()]
    folders = _bucket_folders(spark, target)
    rows = changed
    before = [folders[b] for b in touched if b in folders]
    if before:
        old = spark.read.schema(changed.drop("bucket").schema).parquet(*before).withColumn("bucket", bucket)
        same = [old[key].eqNullSafe(changed[key]) for key in keys]
        rows = old.join(changed, same, "left_anti").unionByName(changed)
    written = f"{target.rstrip('/')}/buckets/{batch_id:012d}-{uuid.uuid4().hex}"
    rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(written)
    changed.unpersist()
    folders |= {b: f"{written}/bucket={b}" for b in touched}
    sinks.store_once(spark, version, lambda: spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1))


def latest_readings(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version written by :func:`upsert_readings_stream`."""
    folders = _bucket_folders(spark, target).values()
    fields = [WEATHER_RESPONSES[name] for name in READING_COLUMNS[:4]]
    schema = T.StructType(fields + [T.StructField(measure, T.DoubleType()) for measure in schemas.MEASURES])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
