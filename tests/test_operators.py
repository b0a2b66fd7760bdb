"""Operators against brute force on small inputs built here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from railcast.functions import geo
from railcast.functions import quake as qf
from railcast.operators import components, numbering, point_in_polygon, radius_components, radius_join
from railcast.operators.clustering import cluster_stations
from railcast.operators.flatten import walk, parse_document
from railcast.operators.latest import latest_by
from railcast.operators.response_cache import cached_lookup


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in ids if find(j) == find(i)) for i in ids}


# ------------------------------------------------------------ clustering

EDGE_STATIONS = [
    (0, 35.00, 139.00),
    (1, 35.05, 139.00),
    (2, 35.10, 139.00),
    (3, 35.16, 139.00),
    (4, 35.00, 139.00),
    (5, 0.00, 179.99),
    (6, 0.00, -179.99),
    (7, 89.99, 0.00),
    (8, 89.99, 180.00),
    (9, None, 139.0),
]


def test_cluster_edge_cases(spark):
    df = spark.createDataFrame(EDGE_STATIONS, "station_id long, latitude double, longitude double")
    got = {r.station_id: r.cluster for r in cluster_stations(df).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 2, 6: 2, 7: 3, 8: 3, 9: None}


@pytest.mark.parametrize("comparisons", [0, 32])
def test_clusters_match_brute_force(spark, monkeypatch, comparisons):
    monkeypatch.setattr(radius_components, "COMPARISONS_PER_POINT", comparisons)
    rng = random.Random(13)
    centres = [(35.0, 139.0), (0.0, 179.98), (89.97, 0.0), (-33.0, -70.0)]
    pts = []
    for i in range(500):
        lat, lon = centres[i % 4]
        pts.append((i, min(90.0, lat + rng.uniform(-0.3, 0.3)), (lon + rng.uniform(-0.4, 0.4) + 180) % 360 - 180))
    # Two rows of stations whose ends are just within, or just beyond, the radius.
    for n, gap in enumerate((5.9999, 6.0001)):
        for i in range(20):
            pts.append((1000 + 100 * n + i, 10.0 * n, 0.001 * i))
            pts.append((1050 + 100 * n + i, 10.0 * n + math.degrees(gap / 6371.0088), 0.001 * i))
    edges = [(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and haversine(*a[1:], *b[1:]) <= 6.0]
    roots = union_find([p[0] for p in pts], edges)
    number = {root: n for n, root in enumerate(sorted(set(roots.values())))}
    df = spark.createDataFrame(pts, "station_id long, latitude double, longitude double")
    got = {r.station_id: r.cluster for r in cluster_stations(df).collect()}
    assert got == {i: number[root] for i, root in roots.items()}


def test_dense_city_is_clustered_without_its_pairs(spark):
    # 100,000 stations within 0.3 degrees, and as many beyond a gap of 6.7 km:
    # about a billion pairs are within the radius.
    place = F.when(F.col("id") % 2 == 0, F.rand(1) * 0.3).otherwise(0.36 + F.rand(2) * 0.3)
    df = spark.range(200_000).select(
        F.col("id").alias("station_id"), (F.lit(35) + place).alias("latitude"), (F.lit(139) + F.rand(3) * 0.3).alias("longitude")
    )
    sides = cluster_stations(df).groupBy("cluster").agg(F.count("*").alias("n"), F.countDistinct(F.col("station_id") % 2).alias("s"))
    assert sorted(map(tuple, sides.collect())) == [(0, 100_000, 1), (1, 100_000, 1)]


def test_radius_pairs_brute_force(spark):
    rng = random.Random(7)
    pts = []
    for i in range(400):
        base = rng.choice([(35.0, 139.0), (0.0, 179.98), (89.97, 0.0), (-33.0, -70.0)])
        pts.append((i, base[0] + rng.uniform(-0.08, 0.08), ((base[1] + rng.uniform(-0.1, 0.1) + 180) % 360) - 180))
    pts = [(i, max(-90.0, min(90.0, la)), lo) for i, la, lo in pts]
    pts.append((1000, 35.0, 139.0))
    pts.append((1001, 35.0, 139.0))
    df = spark.createDataFrame(pts, "station_id long, latitude double, longitude double")
    got = {(r.src, r.dst): r.km for r in radius_join.radius_pairs(df, 6.0).collect()}
    want = {}
    for a in pts:
        for b in pts:
            if a[0] < b[0]:
                d = haversine(a[1], a[2], b[1], b[2])
                if d <= 6.0:
                    want[(a[0], b[0])] = d
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert got[(1000, 1001)] == 0.0


def test_components_match_union_find(spark):
    rng = random.Random(11)
    ids = list(range(0, 600, 3))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(150)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in components.connected_components(v, e).collect()}
    assert got == union_find(ids, edges)


def test_components_long_chain(spark):
    n = 1000
    order = list(range(n))
    random.Random(3).shuffle(order)
    v = spark.createDataFrame([(i,) for i in order], "id long")
    e = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src long, dst long")
    got = components.connected_components(v, e)
    assert got.select("component").distinct().collect()[0][0] == 0
    assert got.count() == n


def test_components_fail_clearly(spark):
    v = spark.createDataFrame([(i,) for i in range(64)], "id long")
    e = spark.createDataFrame([(i, i + 1) for i in range(63)], "src long, dst long")
    with pytest.raises(components.ComponentsDidNotConverge):
        components.connected_components(v, e, max_rounds=1)


def test_dense_number_matches_rank(spark):
    keys = [random.Random(5).randrange(10**12) for _ in range(300)] + [None, 17, 17]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in numbering.dense_number(df.repartition(7), "k", "n").collect()}
    distinct = sorted({k for k in keys if k is not None})
    assert got == {k: i for i, k in enumerate(distinct)}


def test_latest_by_breaks_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 5, "y"), ("a", 2, 7, "z"), ("b", None, 1, "n"), ("b", 0, 0, "m")],
        "k string, t int, id int, v string",
    )
    got = {r.k: r.v for r in latest_by(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {"a": "z", "b": "m"}


# ------------------------------------------------------------ polygons

def inside_brute(x, y, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def test_points_inside_concave_area_with_hole(spark):
    outer = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (5.0, 4.00007), (0.0, 10.0), (0.0, 0.0)]
    hole = [(2.0, 1.0), (4.0, 1.0), (4.0, 3.0), (2.0, 3.0), (2.0, 1.0)]
    rings = [outer, hole]
    area = spark.createDataFrame(
        [(1, [("outer", [(x, y) for x, y in outer]), ("inner", [(x, y) for x, y in hole])])],
        "area_id long, rings array<struct<role string, points array<struct<lon double, lat double>>>>",
    )
    rng = random.Random(2)
    pts = [(rng.uniform(-1, 11), rng.uniform(-1, 11)) for _ in range(500)]
    df = spark.createDataFrame([(y, x) for x, y in pts], "lat double, lon double")
    got = {(r.lon, r.lat) for r in point_in_polygon.points_inside(df, point_in_polygon.area_edges(area)).collect()}
    want = {(x, y) for x, y in pts if inside_brute(x, y, rings)}
    assert got == want


# ------------------------------------------------------------ text fields

COORDINATES = [
    ("+32.3+130.4-10000/", 32.3, 130.4, -10000.0),
    ("-20.5-175.4+0/", -20.5, -175.4, 0.0),
    ("+32.3+130.4/", 32.3, 130.4, None),
    ("32.3+130.4-10000/", 130.4, -10000.0, None),
    ("+3729.7+13716.2-16000/", 3729.7, 13716.2, -16000.0),
    ("", None, None, None),
    (None, None, None, None),
]


def test_parse_coordinate(spark):
    df = spark.createDataFrame([(c,) for c, *_ in COORDINATES], "c string")
    got = [tuple(r) for r in df.select("c", *qf.parse_coordinate("c")).collect()]
    assert sorted(got, key=repr) == sorted(COORDINATES, key=repr)


def test_cast_magnitude_and_time(spark):
    df = spark.createDataFrame(
        [("4.5", "2024-01-01T16:10:00+09:00"), ("NaN", "2024-01-01T00:00:00"), ("unknown", "not a time"), (" 3 ", None)],
        "m string, t string",
    )
    rows = df.select(qf.cast_magnitude("m").alias("m"), qf.cast_instant("t").alias("t")).collect()
    assert rows[0].m == 4.5 and str(rows[0].t) == "2024-01-01 07:10:00"
    assert math.isnan(rows[1].m) and str(rows[1].t) == "2024-01-01 00:00:00"
    assert rows[2].m is None and rows[2].t is None
    assert rows[3].m == 3.0


def test_geometry_examples(spark):
    df = spark.createDataFrame([(35.675163966, 139.766830266)], "lat double, lon double")
    r = df.select(
        geo.web_mercator_x("lon").alias("x"),
        geo.web_mercator_y("lat").alias("y"),
        geo.haversine_km("lat", "lon", F.lit(34.98561), F.lit(135.758915)).alias("km"),
        geo.wkt_point(F.lit(-0.5), F.lit(1.25)).alias("wkt"),
    ).collect()[0]
    assert round(r.x, 3) == 15558772.375
    assert round(r.y, 0) == 4256016.0
    assert round(r.km, 3) == 371.551
    assert r.wkt == "POINT(-0.5000000 1.2500000)"


# ------------------------------------------------------------ documents

def test_walk_document():
    doc = parse_document(
        '{"a": {"b": 1.50, "c": [1, {"d": 2}], "e": {}, "f": null, "g": true, "h": "x"}, "i": 7}'
    )
    got = sorted(walk(doc))
    assert got == sorted(
        [
            ("a", "object", None),
            ("a.b", "scalar", "1.50"),
            ("a.c", "array", '[1,{"d":2}]'),
            ("a.e", "object", None),
            ("a.f", "scalar", None),
            ("a.g", "scalar", "true"),
            ("a.h", "scalar", "x"),
            ("i", "scalar", "7"),
        ]
    )
    assert parse_document('{"a": 1') is None


# ------------------------------------------------------------ landed responses

def test_cached_lookup_ttl(spark):
    reqs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "latitude double, longitude double")
    resp = spark.createDataFrame(
        [
            (10, 1.0, 1.0, "2024-01-01 11:30:00", "2024-01-01 11:31:00"),
            (11, 1.0, 1.0, "2024-01-01 11:30:00", "2024-01-01 11:32:00"),
            (12, 2.0, 2.0, "2024-01-01 10:59:59", "2024-01-01 11:00:00"),
            (13, 3.0, 3.0, "2024-01-01 11:59:00", "2024-01-01 12:30:00"),
        ],
        "response_id long, req_latitude double, req_longitude double, fetched_at string, landed_at string",
    ).select("response_id", "req_latitude", "req_longitude", F.col("fetched_at").cast("timestamp"), F.col("landed_at").cast("timestamp"))
    now = F.lit("2024-01-01 12:00:00").cast("timestamp")
    got = {(r.latitude): (r.hit, r.response_id) for r in cached_lookup(reqs, resp, now).collect()}
    assert got == {1.0: (True, 11), 2.0: (False, None), 3.0: (False, None)}
