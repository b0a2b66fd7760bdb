"""Connected components of an edge table by alternating large-star and
small-star rounds (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii:
"Connected Components in MapReduce and Beyond", SoCC 2014).

Edges are kept as canonical pairs ``(hi, lo)`` with ``hi > lo``.

* large-star: every vertex ``v`` links each larger neighbour to the
  smallest vertex of its closed neighbourhood;
* small-star: every vertex links itself and its smaller neighbours to the
  smallest of them.

Both steps keep the components and shrink the graph towards one star per
component, centred on the component's smallest id, within O(log² n)
rounds; long chains (stations along a railway) need no round per hop.
Each round's edges are checkpointed to the session's reliable checkpoint
folder, which cuts the lineage and lets a lost executor recompute one round
only.  Only a convergence flag reaches the driver.  Neighbourhood minima
are aggregated map-side first; the join that brings a hub's minimum to its
many neighbours is not split, so all edges of one hub meet in one task
unless Spark broadcasts the minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.keyed_values import unbroadcast
from railcast.session import checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the star rounds have not reached a fixed point."""


def _canonical(df: DataFrame, a: str, b: str, distinct: bool = True) -> DataFrame:
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    )
    return pairs.distinct() if distinct else pairs


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("v"), F.col("lo").alias("u")).unionByName(
        edges.select(F.col("lo").alias("v"), F.col("hi").alias("u"))
    )
    mins = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
    larger = both.where(F.col("u") > F.col("v"))
    linked = larger.join(unbroadcast(mins, "v"), "v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    # Repeated edges are harmless to the small-star step, which removes them.
    return _canonical(linked, "a", "b", distinct=False)


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    members = edges.join(unbroadcast(mins, "hi"), "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centres = mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(members.unionByName(centres), "a", "b")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre: no vertex is both a
    leaf and a centre, and each leaf has a single centre.  One aggregate
    over the vertices (map-side combined, so a hub costs one row per task)."""
    roles = edges.select(
        F.col("hi").alias("x"), F.col("lo").alias("up"), F.lit(0).alias("centre")
    ).unionByName(
        edges.select(F.col("lo").alias("x"), F.lit(None).cast(edges.schema["hi"].dataType).alias("up"), F.lit(1).alias("centre"))
    )
    per_vertex = roles.groupBy("x").agg(
        F.min("up").alias("first"), F.max("up").alias("last"), F.max("centre").alias("centre")
    )
    violations = per_vertex.where(
        (F.col("first") != F.col("last")) | (F.col("first").isNotNull() & (F.col("centre") == 1))
    )
    return violations.limit(1).count() == 0


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    id_col: str = "id",
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 100,
) -> DataFrame:
    """``(id, component)`` for every vertex, ``component`` being the smallest
    vertex id of its connected component.

    ``vertices`` holds one column ``id_col`` (duplicates allowed); ``edges``
    are undirected ``(src, dst)`` pairs between vertices.  Raises
    :class:`ComponentsDidNotConverge` after ``max_rounds`` rounds.
    """
    checkpoint_dir(vertices.sparkSession)
    current = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "a", "b")
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise ComponentsDidNotConverge(
            f"connected components did not converge within {max_rounds} rounds"
        )
    ids = vertices.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    centre = current.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return ids.join(unbroadcast(centre, "id"), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "id").alias("component")
    )
