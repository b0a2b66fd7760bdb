"""Late files, reruns with more input, and cutoffs."""

import datetime as dt
import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from railcast.functions.quake import cast_instant
from railcast.plans import jobs, snapshots
from railcast.plans import weather as wp
from railcast.sources import sinks
from railcast.sources.tables import read_table
from railcast.streaming import jobs as stream_jobs
from tests.conftest import data_root


def test_stream_takes_a_file_dated_ten_days_early(spark, scratch_dir):
    rows = read_table(spark, data_root("sf0.001"), "weather_snapshots")
    landed = f"{scratch_dir}/landed"
    os.mkdir(landed)
    for name, age in (("new", 0), ("old", 10 * 86400)):
        rows.limit(3).coalesce(1).write.parquet(f"{scratch_dir}/{name}")
        file = shutil.copy(glob.glob(f"{scratch_dir}/{name}/part-*")[0], f"{landed}/{name}.parquet")
        os.utime(file, (time.time() - age,) * 2)
        got = stream_jobs.ingest_snapshots(spark, landed, f"{scratch_dir}/history", f"{scratch_dir}/checkpoint")
    assert got.count() == 6


def test_report_history_rerun_with_more_reports(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    reports = read_table(spark, data_root("sf0.001"), "quake_reports")
    expected = snapshots.qk.accepted_reports(reports).count()
    for most in (reports.count() // 2, reports.count()):
        reports.orderBy("fetched_at").limit(most).write.mode("overwrite").parquet(f"{root}/quake_reports.parquet")
        got = snapshots.snapshot_reports_by_quarter(spark, root, f"{scratch_dir}/history").count()
    assert got == expected


def test_reports_without_a_fetch_time_are_kept(spark, scratch_dir):
    reports = read_table(spark, data_root("sf0.001"), "quake_reports")
    expected = snapshots.qk.accepted_reports(reports).count()
    # Every third report loses its fetch time for this test.
    fetched = F.when(F.crc32(F.col("fetch_id").cast("string")) % 3 > 0, F.col("fetched_at"))
    reports.withColumn("fetched_at", fetched).write.parquet(f"{scratch_dir}/quake_reports.parquet")
    history = jobs.quake_history_table(spark, scratch_dir, f"{scratch_dir}/history")
    assert history.count() == expected
    assert 0 < history.where("run_id IS NULL").count() < expected
    assert jobs.union_reports(spark, scratch_dir).count() == expected


def test_instants_need_a_full_date(spark):
    texts = ["12:30", "2024-03-01T12:30:00+09:00", "2024-03-01", "2024", "", None, "T12:30"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    got = [row[0] for row in frame.select(cast_instant("text").isNotNull()).collect()]
    assert got == [False, True, True, False, False, False, False]


def test_quarantine_keeps_to_the_cutoff(spark):
    layers = wp.weather_layers(spark, data_root("sf0.01"), as_of=dt.datetime(2024, 3, 1), database=None)
    assert layers["rejects"].where(F.col("fetched_at") > "2024-03-01").count() == 0


def test_run_stamp_is_utc_in_any_time_zone(spark, monkeypatch):
    root = data_root("sf0.001")
    latest = read_table(spark, root, "weather_responses").agg(F.max("landed_at").cast("string")).first()[0]
    for zone in ("Asia/Tokyo", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        stamp = snapshots.run_id_of(snapshots.default_run_ts(spark, root))
        assert stamp == latest[:19].replace("-", "").replace(":", "").replace(" ", "-")
    monkeypatch.undo()
    time.tzset()


def test_existing_single_file_is_not_rebuilt(spark, scratch_dir):
    spark.range(3).coalesce(1).write.parquet(f"{scratch_dir}/once")
    file = shutil.copy(glob.glob(f"{scratch_dir}/once/part-*")[0], f"{scratch_dir}/list.parquet")
    assert sinks.store_once(spark, file, lambda: spark.range(9)).count() == 3
