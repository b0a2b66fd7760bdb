"""Distributed global numbering without a single-partition window.

Rows are sorted by range partitions, so a row's position is its place within
its partition plus the number of rows in the partitions before it.  Only that
prefix sum, over one count per partition, runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.session import checkpoint_dir

#: ``monotonically_increasing_id`` keeps the partition above this many bits and
#: the place within it below them.
_PLACE_BITS = 33


def row_positions(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """``df`` plus ``out``: the 0-based position of each row in ``order``.

    Rows that ``order`` does not tell apart share a partition, so it should end
    with a key that is nearly unique.  The sorted rows are checkpointed: counts
    and places have to come from the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint().select(
        *df.columns,
        F.shiftright("_id", _PLACE_BITS).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"),
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    # One row for each partition, however large the table.
    return placed.join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + F.col("_place")).alias(out)
    )


def dense_number(df: DataFrame, key: str, out: str) -> DataFrame:
    """``(key, out)`` for each distinct non-NULL ``key``: ``out`` is the key's
    0-based position in ascending order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return row_positions(keys, [F.col(key).asc()], out)
