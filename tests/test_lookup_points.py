import random

import pytest

from railcast.operators import lookup_points

from .test_operators import haversine


def plan(points, radius_km=6.0):
    """Each point's lookup point, every choice made one after the other."""
    chosen, result = [], {}
    for i, lat, lon in sorted(points):
        if all(haversine(lat, lon, *place) > radius_km for _, *place in chosen):
            chosen.append((i, lat, lon))
    for i, lat, lon in points:
        km = {j: haversine(lat, lon, *place) for j, *place in chosen}
        best = min(j for j in km if km[j] <= min(km.values()) + 1e-9)
        result[i] = best, round(km[best], 6)
    return result


def scattered():
    draw = random.Random(3)
    centres = [(35.0, 139.0), (0.0, 179.98), (89.97, 0.0), (-33.0, -70.0)]
    ids = draw.sample(range(10_000), 700)
    points = [(i, min(90.0, lat + draw.uniform(-0.3, 0.3)), (lon + draw.uniform(-0.4, 0.4) + 180) % 360 - 180) for i, (lat, lon) in zip(ids, centres * 175)]
    return points + [(20_000 + n, *points[n][1:]) for n in range(20)]  # several at one place


def chain():
    """Each choice hangs on the one before, over 550 km."""
    return [(i, 30.0 + 0.02 * i, 139.0) for i in range(250)]


@pytest.mark.parametrize("points", [scattered(), chain()], ids=["scattered", "chain"])
def test_equals_choices_made_in_order(spark, points):
    rows = spark.createDataFrame([*points, (-1, None, 1.0), (-2, 1.0, None)], "id long, latitude double, longitude double")
    got = lookup_points.lookup_plan(rows, 6.0).collect()
    assert {r.id: (r.lookup_id, round(r.km, 6)) for r in got} == plan(points) and len(got) == len(points)


def test_no_points(spark):
    none = spark.createDataFrame([], "id long, latitude double, longitude double")
    assert lookup_points.lookup_plan(none, 6.0).collect() == []
