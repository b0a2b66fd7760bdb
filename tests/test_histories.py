"""Stored state, strict JSON, and jobs that follow stations, readings and
felt intensities."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railcast.functions import json as js
from railcast.plans import jobs, quakes, stations
from railcast.session import state_path, use_utc
from railcast.sources.tables import read_table

from .conftest import as_bag, data_root, duck_views

LOOKUP_SAVINGS_SQL = """
SELECT run_id, count(DISTINCT (latitude, longitude)) AS stations, count(DISTINCT cluster) AS lookups,
       count(DISTINCT (latitude, longitude)) - count(DISTINCT cluster) AS saved
FROM weather_snapshots GROUP BY run_id
"""

APPENDED_READINGS_SQL = """
SELECT response_id, req_latitude, req_longitude, date_trunc('millisecond', fetched_at) AT TIME ZONE 'UTC' FROM weather_responses
WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.current') = 'OBJECT' ELSE false END
"""


def test_state_outlives_the_session_folder(spark):
    shared = "/shared/state"
    spark.conf.set("spark.railcast.state.dir", shared)
    try:
        assert state_path(spark, "runs") == f"{shared}/railcast/runs"
    finally:
        spark.conf.unset("spark.railcast.state.dir")


def test_only_whole_json_objects_are_accepted(spark):
    use_utc(spark)
    # Broken documents made up for the test.
    cases = {
        '{"a":1}': True,
        ' {"a":{"b":[1,"}"]}}\n': True,
        '{"a":1,"a":2}': True,
        "{}": True,
        '{"a":1} x': False,
        '{"a":1}}': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1': False,
        "[1]": False,
        "": False,
    }
    frame = spark.createDataFrame([(text,) for text in cases], "body string")
    doc = frame.withColumn("doc", js.parse_json_object("body"))
    assert {r.body: r.ok for r in doc.select("body", F.col("doc").isNotNull().alias("ok")).collect()} == cases
    repeated = doc.where(F.col("body") == '{"a":1,"a":2}').select(js.leaf_text("doc", "a")).first()[0]
    assert repeated == "2"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_savings(spark, scale):
    root = data_root(scale)
    want = duck_views(root).execute(LOOKUP_SAVINGS_SQL).fetchall()
    assert as_bag(jobs.cluster_lookup_savings(spark, root).collect()) == as_bag(want)


def test_batches_are_appended_once(spark, scratch_dir):
    root = data_root("odd")
    want = as_bag(duck_views(root).execute(APPENDED_READINGS_SQL).fetchall())
    for _ in range(2):
        got = jobs.append_readings(spark, root, f"{scratch_dir}/readings")
        assert as_bag(got.select("response_id", "latitude", "longitude", "timestamp").collect()) == want


def test_strongest_intensity_of_each_area(spark):
    # Reports made up for the test.
    def report(event, prefectures):
        return json.dumps({"Head": {"EventID": event}, "Body": {"Intensity": {"Observation": {"Pref": prefectures}}}})

    bodies = [
        report("e", [{"Area": [{"Code": "1", "Name": "A", "MaxInt": "5-"}, {"Code": "2", "Name": "B", "MaxInt": "?"}]}]),
        report("e", {"Area": {"Code": "1", "Name": "A", "MaxInt": "5"}}),
        report("e", {"Area": {"Name": "no code", "MaxInt": "7"}}),
        report("f", [{"Area": {"Code": "1", "Name": "A", "MaxInt": "6-"}}, {"Area": {"Code": "1", "MaxInt": "5+"}}]),
        '{"Head": {"EventID": "g"}}',
    ]
    reports = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, status int, body string")
    got = quakes.felt_intensity(quakes.accepted_reports(reports)).collect()
    assert {(r.event_id, r.area_code): (r.area_name, r.max_intensity) for r in got} == {
        ("e", "1"): ("A", "5"),
        ("e", "2"): ("B", None),
        ("f", "1"): ("A", "6-"),
    }


def test_station_versions_follow_every_change(spark):
    root = data_root("sf0.1")
    inside = stations.inside_country(
        stations.named(stations.station_tagged(stations.elements(read_table(spark, root, "osm_responses")))),
        read_table(spark, root, "boundaries"),
    )
    sightings = defaultdict(list)
    for r in inside.collect():
        sightings[r.element_id].append((r.requested_at, r.response_id, r.place, (r.tags["name"], r.lat_dec, r.lon_dec)))
    want = []
    for node, seen in sightings.items():
        versions = []
        for at, _, _, state in sorted(seen):
            if not versions or versions[-1][0] != state:
                versions.append((state, at))
        ends = [at for _, at in versions[1:]] + [None]
        want += [(node, n, *state, at, end) for n, ((state, at), end) in enumerate(zip(versions, ends), 1)]
    got = jobs.station_history(spark, root).collect()
    assert as_bag(got) == as_bag(want)
    assert any(row[1] > 1 for row in want)


def test_run_builds_a_missing_station_list(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    os.mkdir(root)
    for name in ("osm_responses", "boundaries", "weather_responses", "quake_reports"):
        os.symlink(f"{data_root('sf0.01')}/{name}.parquet", f"{root}/{name}.parquet")
    run = jobs.snapshot_run(spark, root, target=f"{scratch_dir}/runs")
    built = jobs.osm_station_list(spark, root)
    assert {r.station_id for r in run.collect()} == {r.node_id for r in built.collect()}
