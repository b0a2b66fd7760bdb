"""Latest row per key as an aggregate.

``max_by`` over a struct ordering is a hash aggregate with a map-side
partial step, so a key holding a large share of the rows is reduced on
every task before the shuffle, unlike a window with ``row_number`` that
would sort all of that key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest
    ``order`` (compared left to right; NULLs lowest)."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
    )
