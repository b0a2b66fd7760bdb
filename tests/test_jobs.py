"""Jobs without a SQL statement: brute force over the landed tables, exact
round trips, and restart behaviour of the streaming jobs."""

import json
import os
import shutil
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from railcast import schemas
from railcast.plans import jobs
from railcast.plans import quakes as qk
from railcast.plans import snapshots as sn
from railcast.sources.tables import read_weather_history
from railcast.streaming import jobs as stream_jobs

from .conftest import as_bag, data_root, duck_views


def accepted_bodies(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT fetch_id, status, body FROM read_parquet('{root}/quake_reports.parquet')").fetchall()
    out = []
    for fetch_id, status, body in rows:
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((fetch_id, doc))
    return out


def brute_leaves(doc, prefix=""):
    for k, v in doc.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield path, "object", None
            yield from brute_leaves(v, path)
        elif isinstance(v, list):
            yield path, "array", v
        else:
            yield path, "scalar", v


def canonical(value):
    if value is None:
        return None
    if isinstance(value, str):
        try:
            parsed = json.loads(value)
        except ValueError:
            return value
        return json.dumps(parsed, sort_keys=True) if isinstance(parsed, list) else value
    if isinstance(value, list):
        return json.dumps(value, sort_keys=True)
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_reports_brute_force(spark, scale):
    root = data_root(scale)
    want = Counter()
    for fetch_id, doc in accepted_bodies(root):
        for path, kind, value in brute_leaves(doc):
            if kind != "object":
                want[(fetch_id, path, canonical(value))] += 1
    got = Counter((r.fetch_id, r.path, canonical(r.value)) for r in jobs.flatten_reports(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_leaf_paths_brute_force(spark, scale):
    root = data_root(scale)
    leaf, array, obj = Counter(), Counter(), Counter()
    for _, doc in accepted_bodies(root):
        for path, kind, _ in brute_leaves(doc):
            if kind == "object":
                obj[path] += 1
            else:
                leaf[path] += 1
                if kind == "array":
                    array[path] += 1
    want = {p: (leaf[p], array[p], obj[p]) for p in leaf}
    got = {r.path: (r.leaf_reports, r.array_reports, r.object_reports) for r in jobs.report_leaf_paths(spark, root).collect()}
    assert got == want


def test_wide_reports_drop_unstable_columns(spark):
    df = jobs.drop_unstable_columns(spark, data_root("sf0.01"))
    assert "Head.Headline.Information" not in df.columns
    assert "Head.Headline.Information.Item" not in df.columns
    assert "Head.Headline.Information.Item.Areas.Area" in df.columns
    assert df.count() == jobs.rename_quake_columns(spark, data_root("sf0.01")).count()


def test_union_reports_keeps_every_report(spark):
    root = data_root("odd")
    union = jobs.union_reports(spark, root)
    assert union.count() == jobs.rename_quake_columns(spark, root).count()
    a = spark.createDataFrame([(1, "x")], "fetch_id long, `Head.Title` string")
    b = spark.createDataFrame([(2, "y")], "fetch_id long, `Head.Serial` string")
    rows = {r.fetch_id: tuple(r) for r in qk.union_reports([a, b]).collect()}
    assert rows == {1: (1, "x", None), 2: (2, None, "y")}


def test_quake_layers_writes_tables(spark):
    root = data_root("sf0.01")
    gold = jobs.quake_layers(spark, root)
    for t in ["earthquakes", "earthquake_silver", "earthquake_gold", "quake_report_rejects", "quake_missing_files"]:
        assert spark.catalog.tableExists(f"railcast.{t}")
    raw = spark.table("railcast.earthquakes")
    assert "Head.Headline.Information" not in raw.columns
    assert gold.count() <= spark.table("railcast.earthquake_silver").count() <= raw.count()
    missing = {r.file for r in spark.table("railcast.quake_missing_files").collect()}
    landed = {r.file for r in spark.read.parquet(f"{root}/quake_reports.parquet").select(qk.landed_file("url").alias("file")).collect()}
    assert not (missing & landed)


def test_index_without_success_fails(spark):
    bad = spark.createDataFrame([(1, 503, "")], "index_id long, status int, body string")
    with pytest.raises(RuntimeError, match="no report index fetch succeeded"):
        qk.require_index(bad)


def test_weather_layers_rerun_replaces_tables(spark):
    root = data_root("sf0.01")
    first = as_bag(jobs.weather_layers(spark, root).collect())
    second = as_bag(jobs.weather_layers(spark, root).collect())
    assert first == second
    assert spark.table("railcast.weather").count() == spark.read.parquet(f"{root}/station_file.parquet").count()


# ------------------------------------------------------------ stations

OSM_STATION_LIST_SQL = """
WITH elements AS (
  SELECT r.response_id, r.requested_at, unnest(CAST(json_extract(r.body, '$.elements') AS JSON[])) AS e
  FROM osm_responses r
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.elements') = 'ARRAY' ELSE false END
), nodes AS (
  SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS node_id, requested_at, response_id,
         CAST(json_extract(e, '$.lat') AS DECIMAL(9,7)) AS latitude, CAST(json_extract(e, '$.lon') AS DECIMAL(10,7)) AS longitude,
         CAST(json_extract(e, '$.lat') AS DOUBLE) AS lat, CAST(json_extract(e, '$.lon') AS DOUBLE) AS lon,
         json_extract_string(e, '$.tags.railway') AS railway, json_extract_string(e, '$.tags.public_transport') AS pt,
         json_extract_string(e, '$.tags.name') AS name
  FROM elements WHERE json_extract_string(e, '$.type') = 'node'
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY requested_at DESC, response_id DESC) AS rn FROM nodes)
  WHERE rn = 1 AND railway = 'station' AND pt = 'station' AND name IS NOT NULL AND name <> ''
), area_rings AS (
  SELECT unnest(rings) AS ring FROM boundaries WHERE tags['admin_level'] = '2' AND tags['ISO3166-1'] = 'JP'
), edges AS (
  SELECT ring.points[i].lat AS y1, ring.points[i].lon AS x1, ring.points[i + 1].lat AS y2, ring.points[i + 1].lon AS x2
  FROM area_rings, range(1, len(ring.points)) t(i)
), inside AS (
  SELECT l.node_id FROM latest l, edges e
  WHERE (e.y1 > l.lat) <> (e.y2 > l.lat) AND l.lon < e.x1 + (l.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
  GROUP BY l.node_id HAVING count(*) % 2 = 1
)
SELECT node_id, name, latitude, longitude,
       'POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS geography
FROM latest JOIN inside USING (node_id)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_osm_station_list(spark, scale):
    root = data_root(scale)
    want = duck_views(root).execute(OSM_STATION_LIST_SQL).fetchall()
    got = jobs.osm_station_list(spark, root).collect()
    assert as_bag(got) == as_bag(want)


def test_station_list_load_or_build_never_refreshes(spark, scratch_dir):
    target = os.path.join(scratch_dir, "stations")
    first = as_bag(jobs.station_list_load_or_build(spark, data_root("sf0.01"), target).collect())
    assert first == as_bag(jobs.osm_station_list(spark, data_root("sf0.01")).collect())
    # Other responses now, but the stored list is returned unchanged.
    again = as_bag(jobs.station_list_load_or_build(spark, data_root("sf0.1"), target).collect())
    assert again == first


def test_osm_nodes_keep_tags_and_repeats(spark):
    root = data_root("sf0.01")
    nodes = jobs.osm_nodes(spark, root)
    n_elements = duck_views(root).execute(
        "SELECT sum(json_array_length(body, '$.elements')) FROM osm_responses "
        "WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.elements') = 'ARRAY' ELSE false END"
    ).fetchall()[0][0]
    assert nodes.count() == n_elements
    assert nodes.where(F.col("tags").isNull()).count() == 0


# ------------------------------------------------------------ snapshots

def test_snapshot_sink_round_trip_and_rerun(spark, scratch_dir):
    root = data_root("odd")
    target = os.path.join(scratch_dir, "history")
    rows = sn.weather_history(spark, root)
    back = jobs.snapshot_sink(spark, root, target)
    assert as_bag(back.collect()) == as_bag(rows.collect())
    runs = {d for d in os.listdir(target) if d.startswith("run_id=")}
    assert len(runs) == rows.select("run_id").distinct().count()
    one = rows.select("run_id").orderBy("run_id").first()[0]
    sn.snapshot_sink(rows.where(F.col("run_id") == one), target)
    assert as_bag(read_weather_history(spark, target).collect()) == as_bag(rows.collect())
    plan = read_weather_history(spark, target).where(F.col("run_id") == one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan


def test_external_table_registers_twice(spark):
    root = data_root("sf0.01")
    a = jobs.external_snapshot_table(spark, root, "railcast_ext_test", "weather")
    b = jobs.external_snapshot_table(spark, root, "railcast_ext_test", "weather")
    assert a.count() == b.count() == spark.read.parquet(f"{root}/weather_snapshots.parquet").count()
    assert spark.sql("SELECT count(*) FROM railcast_ext_test.weather").collect()[0][0] == a.count()


def test_snapshot_run_writes_both_snapshots(spark, scratch_dir):
    root = data_root("sf0.01")
    out = jobs.snapshot_run(spark, root, None, scratch_dir).collect()
    run_id = out[0].run_id
    assert len(out) == spark.read.parquet(f"{root}/station_file.parquet").count()
    assert os.path.isdir(os.path.join(scratch_dir, "weather", f"run_id={run_id}"))
    assert os.path.isdir(os.path.join(scratch_dir, "reports", f"run_id={run_id}"))
    again = jobs.snapshot_run(spark, root, None, scratch_dir).collect()
    assert as_bag(again) == as_bag(out)
    assert spark.read.parquet(os.path.join(scratch_dir, "weather")).count() == len(out)


def land_in_parts(spark, source_table, folder, prefix, column, parts):
    """Split a landed table into several files, as if they arrived over time."""
    df = spark.read.parquet(source_table)
    if dict(df.dtypes)[column] == "string":
        ranked = df.withColumn("_part", F.abs(F.hash(column)) % parts)
        edges = None
    else:
        bounds = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)])).first()[0]
        edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        if edges is None:
            part = ranked.where(F.col("_part") == i).drop("_part")
        else:
            part = df
            if edges[i] is not None:
                part = part.where(F.col(column) > edges[i])
            if edges[i + 1] is not None:
                part = part.where(F.col(column) <= edges[i + 1])
        staging = os.path.join(folder, f"_staging{i}")
        part.coalesce(1).write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        path = os.path.join(folder, f"{prefix}-{i}.parquet")
        shutil.move(os.path.join(staging, name), path)
        paths.append(path)
    return paths


def test_snapshot_stream_ingest_exactly_once(spark, scratch_dir):
    root = data_root("odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = land_in_parts(spark, f"{root}/weather_snapshots.parquet", scratch_dir, "weather_snapshots", "run_id", 3)
    source = os.path.join(landing, "weather_snapshots*.parquet")
    history, checkpoint = os.path.join(scratch_dir, "hist"), os.path.join(scratch_dir, "ck")
    shutil.move(paths[0], landing)
    stream_jobs.ingest_snapshots(spark, source, history, checkpoint)
    stream_jobs.ingest_snapshots(spark, source, history, checkpoint)  # restart, nothing new
    for p in paths[1:]:
        shutil.move(p, landing)
    got = stream_jobs.ingest_snapshots(spark, source, history, checkpoint)
    want = sn.weather_history(spark, root)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_quake_silver_stream_equals_batch(spark, scratch_dir):
    root = data_root("odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = land_in_parts(spark, f"{root}/quake_reports.parquet", scratch_dir, "quake_reports", "fetch_id", 2)
    source = os.path.join(landing, "quake_reports*.parquet")
    target, checkpoint = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck")
    shutil.move(paths[0], landing)
    stream_jobs.silver_reports_stream(spark, source, target, checkpoint)
    shutil.move(paths[1], landing)
    got = stream_jobs.silver_reports_stream(spark, source, target, checkpoint)
    want = qk.silver(qk.accepted_reports(spark.read.parquet(f"{root}/quake_reports.parquet")))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_reading_upsert_keeps_latest_even_when_late(spark, scratch_dir):
    root = data_root("odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Newest landings arrive first, older (late) ones afterwards.
    paths = land_in_parts(spark, f"{root}/weather_responses.parquet", scratch_dir, "weather_responses", "landed_at", 2)
    source = os.path.join(landing, "weather_responses*.parquet")
    target, checkpoint = os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "ck")
    shutil.move(paths[1], landing)
    stream_jobs.upsert_readings_stream(spark, source, target, checkpoint)
    shutil.move(paths[0], landing)
    got = stream_jobs.upsert_readings_stream(spark, source, target, checkpoint)
    got = stream_jobs.upsert_readings_stream(spark, source, target, checkpoint)  # restart
    from railcast.plans import weather as wp

    want = wp.latest_position_readings(spark.read.parquet(f"{root}/weather_responses.parquet"))
    cols = ["req_latitude", "req_longitude", "response_id", "fetched_at", *schemas.MEASURES]
    assert as_bag(got.select(*cols).collect()) == as_bag(want.select(*cols).collect())


def test_small_batch_of_readings_rewrites_few_buckets(spark, scratch_dir):
    def readings(ids, response):
        return spark.createDataFrame([(i,) for i in ids], "i int").selectExpr(
            "CAST(i / 10 AS DECIMAL(9,7)) AS req_latitude", "CAST(139 AS DECIMAL(10,7)) AS req_longitude", f"CAST({response} AS BIGINT) AS response_id",
            "timestamp '2024-01-01' AS fetched_at", *(f"CAST(i AS DOUBLE) AS {m}" for m in schemas.MEASURES),
        )

    target = os.path.join(scratch_dir, "readings")
    assert stream_jobs.latest_readings(spark, target).count() == 0
    stream_jobs.merge_readings(readings(range(300), 1), target, 0)
    first = stream_jobs.latest_readings(spark, target)
    stream_jobs.merge_readings(readings([7, 300], 2), target, 1)
    stream_jobs.merge_readings(readings([9], 3), target, 1)  # a replayed batch changes nothing
    newest = {int(r.temperature_2m): r.response_id for r in stream_jobs.latest_readings(spark, target).collect()}
    assert newest == dict.fromkeys(range(300), 1) | {7: 2, 300: 2}
    folders = sorted(os.listdir(os.path.join(target, "buckets")))
    assert len(folders) == 2
    rewritten = [name for name in os.listdir(os.path.join(target, "buckets", folders[1])) if name.startswith("bucket=")]
    assert len(rewritten) <= 2
    # Who reads the version before still finds it whole.
    assert {r.response_id for r in first.collect()} == {1} and first.count() == 300


def test_weather_fetch_replay_one_request_per_cluster(spark):
    root = data_root("sf0.01")
    out = jobs.weather_fetch_with_retry(spark, root)
    clusters = jobs.cluster_representatives(spark, root).count()
    assert out.count() == clusters
    assert out.where(F.col("attempts") > 11).count() == 0


def test_quake_history_merges_run_schemas(spark, scratch_dir):
    root = data_root("odd")
    history = jobs.quake_history_table(spark, root, scratch_dir)
    accepted = jobs.rename_quake_columns(spark, root)
    assert history.count() == accepted.count()
    assert {"fetch_id", "run_id", "Body.Earthquake.Hypocenter.Area.Coordinate"} <= set(history.columns)
    runs = [d for d in os.listdir(scratch_dir) if d.startswith("run_id=")]
    widths = {d: len(spark.read.parquet(os.path.join(scratch_dir, d)).columns) for d in runs}
    assert len(history.columns) == len(set().union(*[set(spark.read.parquet(os.path.join(scratch_dir, d)).columns) for d in runs])) + 1
    assert all(w <= len(history.columns) for w in widths.values())


def test_conform_binds_by_name(spark):
    from pyspark.sql import types as T

    from railcast.sources.tables import conform

    df = spark.createDataFrame([(1, "x", 2.5)], "b long, extra string, a double")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.LongType()), T.StructField("c", T.StringType())])
    row = conform(df, schema).collect()[0]
    assert tuple(row) == (2.5, 1, None)


def test_stored_cluster_labels_follow_the_station_file(spark, scratch_dir):
    from railcast.plans import weather as wp

    root = os.path.join(scratch_dir, "landed")
    schema = "station_id long, name string, latitude decimal(9,7), longitude decimal(10,7), geography string"
    from decimal import Decimal as D

    near = [(1, "a", D("35.0000000"), D("139.0000000"), None), (2, "b", D("35.0100000"), D("139.0000000"), None)]
    spark.createDataFrame(near, schema).coalesce(1).write.parquet(f"{root}/station_file.parquet")
    first = {r.station_id: r.cluster for r in wp.clustered_stations(spark, root).collect()}
    assert first == {1: 0, 2: 0}
    again = {r.station_id: r.cluster for r in wp.clustered_stations(spark, root).collect()}
    assert again == first
    far = near[:1] + [(2, "b", D("36.0000000"), D("139.0000000"), None)]
    spark.createDataFrame(far, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/station_file.parquet")
    changed = {r.station_id: r.cluster for r in wp.clustered_stations(spark, root).collect()}
    assert changed == {1: 0, 2: 1}
