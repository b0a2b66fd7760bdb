"""Connected components of the radius graph, without listing its edges.

A dense area has far more pairs within the radius than points.  Here the
vertices are cubes instead, small enough that all points of one lie within the
radius of each other.  Whether two cubes near each other are linked is decided
from what is known of each:

* the outermost points along each axis: if two of them are within the radius,
  the cubes are linked;
* the box around all points: if two boxes are further apart than the radius,
  the cubes are not.

Points are compared only for the few pairs that this leaves open.  Where even
those would be many comparisons, pairs that other links already connect are
left out, and the others are split into pairs of smaller cubes and decided again.

Positions may have a time as well.  Cubes then are also slabs of time, and links
must be within a span of time besides the radius.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.geo import chord_for_km, haversine_km, unit_vector
from railcast.operators.components import connected_components
from railcast.operators.keyed_values import unbroadcast
from railcast.session import checkpoint_dir

#: Open pairs of cubes are split while they would need more comparisons of
#: points than this for each point.
COMPARISONS_PER_POINT = 32
#: Cubes are halved at most this often; what is open then is compared.
DEEPEST_LEVEL = 16

#: Relative margin for rounding errors of the unit vectors.
_SLACK = 1e-6
_AXES = ("x", "y", "z")
#: Cubes up to this many steps away can hold points within the radius.
REACH = 2


def cube(lat: str, lon: str, radius_km: float, time: str | None = None, hours: float | None = None) -> Column:
    """The cube of a position; points in the same cube are within the radius and,
    where they have a ``time``, within ``hours`` of each other."""
    return _cube(_place(lat, lon, time), _sides(radius_km, hours))


def _place(lat: str, lon: str, time: str | None) -> dict[str, Column]:
    """Coordinates on each axis; times are microseconds, which a double holds exactly."""
    at = dict(zip(_AXES, unit_vector(lat, lon)))
    return at if time is None else at | {"t": F.unix_micros(time).cast("double")}


def _sides(radius_km: float, hours: float | None) -> dict[str, float]:
    """Length of a cube along each axis."""
    side = chord_for_km(radius_km) / math.sqrt(3) * (1 - _SLACK)
    return dict.fromkeys(_AXES, side) | ({} if hours is None else {"t": hours * 3.6e9})


def _cube(at: dict[str, Column], sides: dict[str, float], level: int = 0) -> Column:
    return F.struct(*[F.floor(at[a] / side * 2**level).alias(a) for a, side in sides.items()])


def _boxes(points: DataFrame, sides: dict[str, float], level: int) -> DataFrame:
    """What is known of each cube of a level: ``box``, and ``above``, the cube of
    the level before that holds it."""
    at = {a: F.col(a) for a in sides}
    spot = F.struct(*sides)
    return (
        points.groupBy("home", _cube(at, sides, max(level - 1, 0)).alias("above"), _cube(at, sides, level).alias("cube"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.struct(*[F.min(a).alias(a) for a in sides]).alias("low"),
            F.struct(*[F.max(a).alias(a) for a in sides]).alias("high"),
            F.array(*[pick(spot, F.col(a)) for a in sides for pick in (F.min_by, F.max_by)]).alias("outer"),
        )
        .select("above", F.struct("home", "cube", "points", "low", "high", "outer").alias("box"))
    )


def _decided(pairs: DataFrame, chord: float, sides: dict[str, float]) -> DataFrame:
    """Pairs of boxes ``a`` and ``b`` that may be linked, with ``linked`` where they are."""

    def gap(x: str) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"a.low.{x}") - F.col(f"b.high.{x}"), F.col(f"b.low.{x}") - F.col(f"a.high.{x}"))

    def close(p: Column, q: Column) -> Column:
        near = sum((p[x] - q[x]) * (p[x] - q[x]) for x in _AXES) <= chord**2 * (1 - _SLACK)
        return near & (F.abs(p["t"] - q["t"]) <= sides["t"]) if "t" in sides else near

    possible = sum(F.pow(gap(x), F.lit(2)) for x in _AXES) <= chord**2 * (1 + _SLACK)
    if "t" in sides:
        possible &= gap("t") <= sides["t"]
    linked = F.exists("a.outer", lambda p: F.exists("b.outer", lambda q: close(p, q)))
    return pairs.where(possible).select("a", "b", linked.alias("linked"))


def _neighbours(boxes: DataFrame, sides: dict[str, float]) -> DataFrame:
    """Pairs of boxes that are near each other, each met from one side only."""
    reach = [1 if a == "t" else REACH for a in sides]
    later = [step for step in itertools.product(*(range(-r, r + 1) for r in reach)) if step > (0,) * len(reach)]
    # One expression in SQL is built much faster than hundreds of columns.
    named = ("named_struct(" + ", ".join(f"'{a}', {s}" for s, a in zip(step, sides)) + ")" for step in later)
    steps = F.expr(f"array({', '.join(named)})")
    first = boxes.select(F.col("box").alias("a"), F.explode(steps).alias("step")).select(
        "a", F.struct(*[(F.col(f"a.cube.{x}") + F.col(f"step.{x}")).alias(x) for x in sides]).alias("cube")
    )
    second = boxes.select(F.col("box").alias("b"), F.col("box.cube").alias("cube"))
    return first.join(unbroadcast(second, "cube"), "cube")


def _split(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each pair as the pairs of the smaller boxes within it."""
    cubes = pairs.select(F.col("a.cube").alias("in_a"), F.col("b.cube").alias("in_b"))
    for end in ("a", "b"):
        smaller = boxes.select(F.col("above").alias(f"in_{end}"), F.col("box").alias(end))
        cubes = cubes.join(unbroadcast(smaller, f"in_{end}"), f"in_{end}")
    return cubes


def _compared(pairs: DataFrame, points: DataFrame, sides: dict[str, float], level: int, radius_km: float) -> DataFrame:
    """Links between the points of the given pairs of boxes."""
    at = _cube({a: F.col(a) for a in sides}, sides, level)
    known = ["lat", "lon", *(["t"] if "t" in sides else [])]
    left, right = (
        points.select(at.alias(f"in_{s}"), F.col("home").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in known))
        for s in ("src", "dst")
    )
    cubes = pairs.select(F.col("a.cube").alias("in_src"), F.col("b.cube").alias("in_dst"))
    near = haversine_km("lat_src", "lon_src", "lat_dst", "lon_dst") <= float(radius_km)
    if "t" in sides:
        near &= F.abs(F.col("t_src") - F.col("t_dst")) <= sides["t"]
    return cubes.join(unbroadcast(left, "in_src"), "in_src").join(unbroadcast(right, "in_dst"), "in_dst").where(near).select("src", "dst").distinct()


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("linked").select(F.col("a.home").alias("src"), F.col("b.home").alias("dst"))


def _still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose cubes no link connects yet."""
    ends = [labels.select(F.col("id").alias(f"home_{s}"), F.col("component").alias(f"of_{s}")) for s in ("a", "b")]
    named = pairs.select("*", F.col("a.home").alias("home_a"), F.col("b.home").alias("home_b"))
    for end, key in zip(ends, ("home_a", "home_b")):
        named = named.join(unbroadcast(end, key), key)
    return named.where("of_a != of_b").select(*pairs.columns)


def cube_components(
    positions: DataFrame,
    radius_km: float,
    lat: str = "latitude",
    lon: str = "longitude",
    time: str | None = None,
    hours: float | None = None,
) -> DataFrame:
    """``(id, component)`` for each :func:`cube` that holds one of the ``positions``.

    Two cubes share a component exactly if a chain of positions, each within
    ``radius_km`` (above 0) of the next, leads from one to the other.  With a
    column ``time``, each must also be at most ``hours`` (above 0) before or after
    the next.  Positions have all coordinates; repeats cost comparisons only.
    """
    checkpoint_dir(positions.sparkSession)
    chord, sides = chord_for_km(radius_km), _sides(radius_km, hours)
    place = _place(lat, lon, time)
    points = (
        positions.select(*(at.alias(a) for a, at in place.items()), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
        .select("*", _cube({a: F.col(a) for a in sides}, sides).alias("home"))
        .checkpoint()
    )
    cubes = points.select(F.col("home").alias("id")).distinct()
    allowed = COMPARISONS_PER_POINT * points.count()

    def comparisons(pairs: DataFrame) -> int:
        return pairs.agg(F.sum(F.col("a.points") * F.col("b.points"))).first()[0] or 0

    level = 0
    pairs = _decided(_neighbours(_boxes(points, sides, 0), sides), chord, sides).checkpoint()
    links, undecided = _links(pairs), pairs.where("NOT linked")
    while comparisons(undecided) > allowed and level < DEEPEST_LEVEL:
        labels = connected_components(cubes, links).checkpoint()
        links = labels.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        undecided = _still_apart(undecided, labels).checkpoint()
        if comparisons(undecided) <= allowed:
            break
        level += 1
        pairs = _decided(_split(undecided, _boxes(points, sides, level)), chord, sides).checkpoint()
        links, undecided = links.unionByName(_links(pairs)), pairs.where("NOT linked")
    return connected_components(cubes, links.unionByName(_compared(undecided, points, sides, level, radius_km)))
