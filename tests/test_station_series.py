import datetime as dt
import math

from pyspark.sql import functions as F

from railcast import schemas
from railcast.plans import seismicity, station_series

from .conftest import as_bag
from .test_operators import haversine, union_find


def history(spark, rows):
    """Snapshots made up for the test: run, name, place, cluster, temperature, precipitation, day."""
    made = spark.createDataFrame(rows, "run_id string, name string, lat double, lon double, cluster long, temperature_2m double, precipitation double, day string")
    known = made.select(
        "run_id", "name", F.col("lat").cast("decimal(9,7)").alias("latitude"), F.col("lon").cast("decimal(10,7)").alias("longitude"),
        "cluster", "temperature_2m", "precipitation", F.col("day").cast("timestamp").alias("timestamp"),
    )
    return known.select(*(F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.WEATHER_SNAPSHOT))


def test_lost_measures_come_from_the_cluster_and_run_only(spark):
    nan = math.nan
    rows = [
        ("r1", "a", 1.0, 1.0, 0, nan, None, "2024-01-01"),
        ("r1", "b", 2.0, 1.0, 0, 5.0, None, "2024-01-01"),
        ("r1", "b", 2.0, 1.0, 0, 5.0, None, "2024-01-01"),
        ("r1", "c", 3.0, 1.0, 1, nan, 2.0, "2024-01-01"),
        ("r2", "a", 1.0, 1.0, 0, None, 7.0, "2024-01-06"),
    ]
    repaired = station_series.repaired_history(history(spark, rows))
    got = {(r.run_id, r.name): (r.temperature_2m, r.precipitation) for r in repaired.collect()}
    assert got == {("r1", "a"): (5, None), ("r1", "b"): (5, None), ("r1", "c"): (None, 2), ("r2", "a"): (None, 7)}
    again = station_series.repaired_history(repaired.withColumn("geography", F.lit(None).cast("string")))
    assert as_bag(again.collect()) == as_bag(repaired.collect())


def test_days_between_runs_lie_on_a_line(spark):
    rows = [("r", "a", 1.0, 1.0, 0, t, 0.0, day) for t, day in [(1.0, "2024-02-27 02:00"), (3.0, "2024-02-27 05:00"), (8.0, "2024-03-01"), (math.inf, "2024-03-02")]]
    got = station_series.daily_temperature(history(spark, rows)).orderBy("day").collect()
    assert [(r.day.day, r.measured, round(r.temperature, 9)) for r in got] == [(27, True, 2), (28, False, 4), (29, False, 6), (1, True, 8)]


def test_map_holds_at_the_pole_and_the_date_line(spark):
    places = [(89.9, 10.0), (0.02, 179.97), (35.0, 139.0), (35.2, 139.1), (-90.0, 0.0)]
    rows = [("r", "a", lat, lon, 0, float(t), 0.0, "2024-01-01") for t, (lat, lon) in enumerate(places)]
    want = {}
    for row in [*range(-900, -893), *range(-6, 7), *range(343, 360), *range(893, 901)]:
        for col in range(-1800, 1800):
            near = [(haversine(lat, lon, row / 10, col / 10), t) for t, (lat, lon) in enumerate(places) if abs(lat - row / 10) < 0.6]
            near = [(km, t) for km, t in near if km <= 50]
            if near:
                here = [t for km, t in near if km <= 0.001]
                weights = [(1, t) for t in here] or [(km**-2, t) for km, t in near]
                want[row, col] = len(near), round(sum(w * t for w, t in weights) / sum(w for w, _ in weights), 6)
    got = station_series.temperature_map(history(spark, rows), 50.0).collect()
    assert {(r.grid_row, r.grid_col): (r.readings, round(r.temperature, 6)) for r in got} == want and len(got) == len(want)


def test_sequences_match_brute_force(spark):
    import random

    draw = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    events = [
        (f"e{i:03}", 35 + draw.uniform(0, 1.5), 139 + draw.uniform(0, 1.5), start + dt.timedelta(hours=draw.randrange(24 * 60)), draw.choice([None, math.nan, 4.0, 5.5, 6.0]))
        for i in range(250)
    ]
    # Exactly seven days apart is linked, a second more is not.
    events += [(f"x{n}", -10.0, 10.0, start + dt.timedelta(days=7 * n, seconds=n == 2), 3.0) for n in range(3)]
    links = [(a[0], b[0]) for a in events for b in events if a < b and abs(a[3] - b[3]) <= dt.timedelta(days=7) and haversine(*a[1:3], *b[1:3]) <= 30]
    root = union_find([e[0] for e in events], links)
    want = {}
    for e in events:
        group = [o for o in events if root[o[0]] == root[e[0]]]
        value = lambda o: -o[4] if o[4] is not None and not math.isnan(o[4]) else math.inf
        want[e[0]] = len(group), min(group, key=lambda o: (value(o), o[3], o[0]))[0]
    rows = spark.createDataFrame(events, "event_id string, latitude double, longitude double, originTime timestamp, magnitude double")
    got = seismicity.aftershock_sequences(rows, 30.0, 7).collect()
    assert {r.event_id: (r.events, r.main_event_id) for r in got} == want and len(got) == len(want)


def test_sequences_take_no_broadcasts_by_cube(spark):
    # Earthquakes made up for the test: two close ones and one far away.
    rows = spark.createDataFrame(
        [("a", 35.0, 139.0, 4.0), ("b", 35.1, 139.1, 5.0), ("c", 40.0, 141.0, 3.0)],
        "event_id string, latitude double, longitude double, magnitude double",
    ).withColumn("originTime", F.lit("2024-01-01").cast("timestamp"))
    found = seismicity.aftershock_sequences(rows, 30.0, 7)
    assert {r.event_id: (r.events, r.main_event_id) for r in found.collect()} == {"a": (2, "b"), "b": (2, "b"), "c": (1, "c")}
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
