"""Left joins that bring one row of values per key to many rows, whatever the
keys' shares of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

#: A key with more rows than this, and more than one in ``HOT_SHARE`` of all
#: rows, is split.  So at most ``HOT_SHARE`` keys are, and their list is small.
HOT_ROWS = 100_000
HOT_SHARE = 1000
#: Parts that the rows of a hot key are split into.
PARTS = 64


def unbroadcast(table: DataFrame, key: str) -> DataFrame:
    """``table``, to be sorted and merged when it is joined by ``key``, unless that is
    a whole number.

    Spark sets aside 64 MB of the driver's memory for each table that it broadcasts
    by any other key, however small.  Jobs of many rounds would add these up.
    """
    return table if isinstance(table.schema[key].dataType, (IntegerType, LongType)) else table.hint("merge")


def with_values(rows: DataFrame, values: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` left-joined with ``values``, which has at most one row per ``key``.

    The values of a hot key are repeated for each of its parts, and its rows are
    spread over them by the column ``spread``.  Rows without a key are spread
    as well.
    """
    total = rows.count()
    if total <= HOT_ROWS:
        return rows.join(unbroadcast(values, key), key, "left")
    hot = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > max(HOT_ROWS, total // HOT_SHARE))
        .select(key, F.lit(True).alias("_hot"))
    )
    split = F.col("_hot").isNotNull() | F.col(key).isNull()
    part = F.when(split, F.pmod(F.xxhash64(spread), F.lit(PARTS))).otherwise(0).alias("_part")
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
    left = rows.join(F.broadcast(hot), key, "left").select(*rows.columns, part)
    right = values.join(F.broadcast(hot), key, "left").select(*values.columns, F.explode(parts).alias("_part"))
    return left.join(right, [key, "_part"], "left").drop("_part")
