"""Physical plans: joins stay equi-joins, JSON work stays in the JVM,
filters and column pruning reach the Parquet scan."""

from railcast.plans import jobs
from railcast.plans import quakes as qk

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark):
    plan = plan_of(jobs.radius_pairs(spark, data_root("sf0.01")))
    assert not any(node in plan for node in LOOP_JOINS)
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_quakes_near_stations_is_an_equi_join(spark):
    plan = plan_of(jobs.quakes_near_stations(spark, data_root("sf0.01")))
    assert not any(node in plan for node in LOOP_JOINS)


def test_point_in_area_is_a_band_join(spark):
    plan = plan_of(jobs.nodes_in_area(spark, data_root("sf0.01")))
    assert not any(node in plan for node in LOOP_JOINS)


def test_silver_and_gold_stay_in_the_jvm(spark):
    root = data_root("sf0.01")
    accepted = qk.accepted_reports(spark.read.parquet(f"{root}/quake_reports.parquet"))
    for df in (qk.silver(accepted), qk.gold(qk.silver(accepted)), jobs.decode_readings(spark, root)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns_and_pushes_status(spark):
    plan = plan_of(jobs.event_report_counts(spark, data_root("sf0.01")))
    assert "PushedFilters: [EqualNullSafe(status,200)]" in plan
    assert "ReadSchema: struct<status:int,body:string>" in plan


def test_body_is_parsed_once_per_row(spark):
    root = data_root("sf0.01")
    plan = plan_of(qk.epicentres(qk.accepted_reports(spark.read.parquet(f"{root}/quake_reports.parquet"))))
    assert plan.count("parseJson") == 1
