import random

from railcast.operators.asof import latest_before


def test_equals_brute_force(spark):
    draw = random.Random(5)
    hours = lambda: draw.randrange(24 * 12)
    history = [(draw.choice("aab"), t := hours(), t + draw.choice([0, 0, 30]), i) for i in range(300)] + [(None, 1, 1, 900), ("a", 1, None, 901)]
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.choice([hours(), None, 24])) for i in range(200)]
    instant = "timestamp '2024-03-01' + make_interval(0, 0, 0, 0, {})"
    known = spark.createDataFrame(history, "key string, t int, u int, id int").selectExpr(
        "key", f"{instant.format('t')} AS fetched", f"{instant.format('u')} AS landed", "id AS found"
    )
    asked = spark.createDataFrame(rows, "id int, key string, t int").selectExpr("id", "key", f"{instant.format('t')} AS at")
    got = latest_before(asked, known, ["key"], "at", "landed", ["fetched", "found"], ["found"])
    assert got.columns == ["id", "key", "at", "found"]

    def best(key, at):
        known = [(t, i) for k, t, u, i in history if at is not None and key and k == key and u is not None and u <= at]
        return max(known)[1] if known else None

    assert sorted((r.id, r.found or -1) for r in got.collect()) == [(i, best(k, t) or -1) for i, k, t in rows]
    assert latest_before(asked.limit(0), known, ["key"], "at", "landed", ["fetched"], ["found"]).count() == 0
    nothing = latest_before(asked, known.limit(0), ["key"], "at", "landed", ["fetched"], ["found"])
    assert {r.found for r in nothing.collect()} == {None}


def test_a_busy_key_is_split_by_day(spark):
    frame = spark.range(10).selectExpr("1 AS key", "timestamp_seconds(id) AS at", "id AS found")
    plan = latest_before(frame.drop("found"), frame, ["key"], "at", "at", ["at"], ["found"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k0#" in plan and ", day#" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan
