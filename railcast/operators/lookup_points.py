"""Choose the places to look up so that each position has one within a radius.

Going by ascending id, a position becomes a lookup point unless one with a smaller
id is within the radius.  So each choice hangs on earlier ones nearby.  The choices
are made in rounds, within tiles of the globe that move from round to round:

* Positions are sorted into cubes whose members are all within the radius of each
  other, so a cube has at most one lookup point, and its first few members are
  enough for a round.  A tile is a fixed number of cubes and stays small, however
  many positions it has.
* A tile's members are visited by id.  One that may depend on what the tile does not
  hold stays open, and so do those near it.
* After a round, all positions near a new lookup point are settled.

A chain of dependent choices is followed through a whole tile in one round.
"""

from __future__ import annotations

import itertools
import math
import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.geo import EARTH_RADIUS_KM, haversine_km
from railcast.operators.keyed_values import with_values
from railcast.operators.radius_components import REACH, cube
from railcast.session import checkpoint_dir

#: Edge of a tile, in cubes.
TILE = 128
#: Members of a cube that a round looks at.  The last one only tells that there are more.
MEMBERS = 5
#: Distances in km that differ by less are equal.
SAME_KM = 1e-9

_AXES = ("x", "y", "z")
_STEPS = list(itertools.product(range(-REACH, REACH + 1), repeat=3))


def _km(p: tuple[float, float], q: tuple[float, float]) -> float:
    (lat, lon), (to_lat, to_lon) = (map(math.radians, place) for place in (p, q))
    half = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, half)))


def _choose(members: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """The members of a tile that are lookup points for certain."""
    chosen: dict[tuple, tuple[float, float]] = {}
    open_cubes: set[tuple] = set()
    rows = []
    for row in members.sort_values("id").itertuples(index=False):
        home, place = (row.x, row.y, row.z), (row.lat, row.lon)
        around = [(row.x + i, row.y + j, row.z + k) for i, j, k in _STEPS]
        if row.more:
            open_cubes.add(home)
        elif any(c in chosen and _km(chosen[c], place) <= radius_km for c in around):
            continue
        elif row.edge or not open_cubes.isdisjoint(around):
            open_cubes.add(home)
        else:
            chosen[home] = place
            rows.append((row.id, *place))
    return pd.DataFrame(rows, columns=["id", "lat", "lon"]).astype({"id": "int64", "lat": "float64", "lon": "float64"})


def _chosen_in_tiles(positions: DataFrame, radius_km: float, turn: int) -> DataFrame:
    by_id = Window.partitionBy("cube").orderBy("id")
    first = positions.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= MEMBERS)
    # Odd steps that differ by axis bring each place away from the edges soon.
    moved = {a: F.col(f"cube.{a}") + turn * step for a, step in zip(_AXES, (23, 29, 37))}
    edge = reduce(Column.__or__, (~F.pmod(at, F.lit(TILE)).between(REACH, TILE - 1 - REACH) for at in moved.values()))
    members = first.select(
        "id", "lat", "lon", "cube.*", (F.col("place") == MEMBERS).alias("more"), edge.alias("edge"),
        *(F.floor(at / TILE).alias(f"tile_{a}") for a, at in moved.items()),
    )

    def choose(tile: pd.DataFrame) -> pd.DataFrame:
        return _choose(tile, radius_km)

    return members.groupBy(*(f"tile_{a}" for a in _AXES)).applyInPandas(choose, "id long, lat double, lon double")


def _with_near(positions: DataFrame, lookups: DataFrame, radius_km: float) -> DataFrame:
    """``positions`` with ``near``: id and distance of the lookup points around
    them.  As those keep the radius from each other, they are few."""
    spread = lookups.select(F.struct("id", "lat", "lon").alias("lookup"), cube("lat", "lon", radius_km).alias("home"))
    for axis in _AXES:
        at = F.col(f"home.{axis}")
        spread = spread.select("*", F.explode(F.sequence(at - REACH, at + REACH)).alias(axis))
    spread = spread.select("lookup", F.struct(*_AXES).alias("cube"))
    around = spread.groupBy("cube").agg(F.collect_list("lookup").alias("around"))
    near = F.transform("around", lambda p: F.struct(p["id"].alias("id"), haversine_km("lat", "lon", p["lat"], p["lon"]).alias("km")))
    joined = with_values(positions, around, "cube", "id")
    return joined.select(*positions.columns, F.filter(near, lambda p: p["km"] <= radius_km).alias("near"))


def lookup_plan(points: DataFrame, radius_km: float, id_col: str = "id", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``id_col``, ``lookup_id`` and ``km`` for each of the ``points``: the nearest
    lookup point (the smaller id of equally near ones) and the distance to it.

    Ids are whole numbers, each once.  Points without both coordinates give no row.
    """
    checkpoint_dir(points.sparkSession)
    located = (
        points.select(F.col(id_col).cast("bigint").alias("id"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
        .where("id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
        .withColumn("cube", cube("lat", "lon", radius_km))
        .checkpoint()
    )
    # Only the first of several points at one place can be a lookup point.
    undecided = located.groupBy("lat", "lon", "cube").agg(F.min("id").alias("id")).checkpoint()
    lookups = undecided.select("id", "lat", "lon").limit(0)
    for turn in itertools.count():
        if undecided.isEmpty():
            break
        chosen = _chosen_in_tiles(undecided, radius_km, turn).checkpoint()
        lookups = lookups.unionByName(chosen)
        rest = _with_near(undecided, chosen, radius_km)
        undecided = rest.where(F.coalesce(F.size("near"), F.lit(0)) <= 0).drop("near").checkpoint()
    nearest = F.array_min(F.transform("near", lambda p: p["km"]))
    equal = F.filter("near", lambda p: p["km"] <= nearest + SAME_KM)
    return _with_near(located, lookups, radius_km).select("id", F.array_min(equal).alias("best")).select(
        F.col("id").alias(id_col), F.col("best.id").alias("lookup_id"), F.col("best.km").alias("km")
    )


# Executors may not have this package installed; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
