"""As-of joins: to each row, what was known at its own instant.

Rows and history meet in one stream of events for each key, ordered by time, and
a running maximum carries the latest state along.  No row is paired with more
than one state, however long the history is.

A key's events are split by day, so a busy key is spread over as many tasks as it
has days.  What a day inherits from the ones before it comes from one row for each
key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_before(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str | Column,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """``rows`` with ``values`` of one row of ``history`` each, or NULLs.

    That row has the same ``keys`` and, among those whose ``since`` is not after
    the instant ``at``, the greatest ``order`` (left to right).  A row of history
    may thus be known later than the time that orders it.  Rows with a NULL key or
    instant get NULLs; history without a ``since`` is never known.  ``history`` is
    read twice, so pass a stored table or a cheap plan.
    """
    columns = [f"k{i}" for i in range(len(keys))]
    named = [F.col(key).alias(column) for key, column in zip(keys, columns, strict=True)]
    ordering = F.struct(*(F.col(c).alias(f"o{i}") for i, c in enumerate(order)))
    state = F.struct(ordering.alias("order"), F.struct(*values).alias("values"))
    known = history.select(*named, _column(since).alias("at"), state.alias("state")).where("at IS NOT NULL")
    asked = rows.select(*named, F.col(at).alias("at"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    events = known.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    # Events at one instant are peers: history counts for the rows of its own instant.
    within = Window.partitionBy(*columns, "day").orderBy("at")
    answered = events.withColumn("seen", F.max("state").over(within)).where("row IS NOT NULL")
    days = events.groupBy(*columns, "day").agg(F.max("state").alias("state"))
    before = Window.partitionBy(*columns).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    inherited = days.select(*columns, "day", F.max("state").over(before).alias("earlier")).where("earlier IS NOT NULL")
    found = answered.join(inherited, [*columns, "day"], "left").withColumn("latest", F.greatest("seen", "earlier"))
    asked_well = F.col("at").isNotNull()
    for column in columns:
        asked_well &= F.col(column).isNotNull()
    return found.select(
        "row.*", *(F.when(asked_well, F.col(f"latest.values.{value}")).alias(value) for value in values)
    )
