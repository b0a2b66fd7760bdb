"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  Target over size gives every
document of the source the same expected number of copies: a whole number
that all get, and a fraction that only some get as one copy more.  Who gets it
is decided pairwise.  Of two undecided documents one passes words of expected
copies to the other, in a random direction, until one of them has a fraction
of 0 or 1; the other meets the next document.  The sum of words never changes,
and no document's chances do.

The pairing runs as a reduction tree: blocks of documents are rounded in
parallel and leave one undecided document each, which meet in the blocks of the
next level.  The last one of a source is drawn by its own chance, so a source
misses its target by less than a document.  Draws come from hashes of ids and
levels, so reruns agree and no draw decides twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.llm.storage import Stored

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
GROWTH = 1.5
MOST_COPIES = 2
#: Documents that one task rounds together.
BLOCK = 8192
EXACT = 1e-9

UNITS = "id {id}, source string, size bigint, chance double, draw double, decided boolean"


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, growth: float = GROWTH) -> DataFrame:
    """``(source, source_size, target)`` for a table of ``source`` and ``size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``growth`` times all words.  A target stops at :data:`MOST_COPIES` times
    the source's size; what it leaves is shared by weight among the others.
    Works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sources.select(
        "*",
        F.get(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight"),
        (F.col("source_size") * float(MOST_COPIES)).alias("limit"),
    )
    # From the source that fills up first on: the rate per weight that is left
    # for it and the later ones.  The rate grows while sources fill up.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * growth - F.sum("limit").over(order) + F.col("limit")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    rates = weighed.withColumn("rate", left / weight_left)
    target = F.least("limit", F.max("rate").over(everything) * F.col("weight"))
    return rates.select("source", "source_size", target.alias("target"))


def _rounded(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the chances of a block; at most one stays undecided."""
    rows = rows.sort_values(["size", "id"], ascending=[False, True], kind="stable", ignore_index=True)
    sizes, draws = rows["size"].tolist(), rows["draw"].tolist()
    chances, decided = rows["chance"].tolist(), [True] * len(rows)
    held = None
    for i, size in enumerate(sizes):
        if held is None:
            held = i
            continue
        # Words that the held document can gain from this one, or lose to it.
        gain = min(sizes[held] * (1 - chances[held]), size * chances[i])
        loss = min(sizes[held] * chances[held], size * (1 - chances[i]))
        moved = gain if draws[i] * (gain + loss) < loss else -loss
        chances[held] += moved / sizes[held]
        chances[i] -= moved / size
        open_ = [k for k in (held, i) if EXACT < chances[k] < 1 - EXACT]
        held = open_[0] if open_ else None
    if held is not None:
        decided[held] = False
    return rows.assign(chance=[c if not d else float(round(c)) for c, d in zip(chances, decided, strict=True)], decided=decided)


def _decide(units: DataFrame, schema: str) -> DataFrame:
    """One more copy or not for every unit, by levels of blocks."""
    done: list[DataFrame] = []
    while True:
        counts = units.groupBy("source").agg(F.count(F.lit(1)).alias("units"))
        most = counts.agg(F.max("units")).first()[0] or 0
        blocks = -(-most // BLOCK)
        block = F.pmod(F.xxhash64("id", F.lit(len(done))), F.lit(max(1, blocks)))
        draw = F.pmod(F.xxhash64(F.lit("mix"), F.lit(len(done)), "id", "source"), F.lit(1 << 52)) / float(1 << 52)
        level = units.withColumns({"block": block, "draw": draw}).groupBy("source", "block")
        rounded = Stored(level.applyInPandas(lambda rows: _rounded(rows.drop(columns="block")), schema), "mix-level").read()
        if blocks <= 1:
            last = F.pmod(F.xxhash64(F.lit("last"), "id", "source"), F.lit(1 << 52)) / float(1 << 52)
            done.append(rounded.withColumn("chance", F.when(F.col("decided"), F.col("chance")).otherwise((last < F.col("chance")).cast("double"))))
            return reduce(DataFrame.unionByName, done)
        done.append(rounded.where("decided"))
        units = rounded.where("NOT decided")


def copies(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    growth: float = GROWTH,
) -> DataFrame:
    """How often the mix takes each document.

    Returns for every row ``id_col``, ``source_col``, ``size`` (words between
    ASCII white space, 0 for NULL), ``source_size``, ``target`` and ``copies``.
    Rows that share id and source are one document and are taken alike, rows
    without an id too; an empty document is taken as often as all others of
    its source are at least.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACES), ""))
    sizes = Stored(
        documents.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.cast("bigint").alias("size")
        ),
        "document-sizes",
    ).read()
    shares = Stored(targets(sizes, weights, growth), "source-targets").read()
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(rate + EXACT)
    plan = shares.select(
        F.col("source").alias("plan_source"), "source_size", "target",
        whole.cast("int").alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("chance"),
    )
    documents_of = sizes.groupBy("id", "source").agg(F.sum("size").alias("size"))
    units = documents_of.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).where(
        (F.col("size") > 0) & (F.col("chance") > EXACT)
    )
    kind = sizes.schema["id"].dataType.simpleString()
    extra = _decide(
        units.select("id", "source", "size", "chance", F.lit(0.0).alias("draw"), F.lit(False).alias("decided")),
        UNITS.format(id=kind),
    )
    chosen = extra.where("chance > 0.5").select(F.col("id").alias("extra_id"), F.col("source").alias("extra_source"))
    same = F.col("id").eqNullSafe(F.col("extra_id")) & F.col("source").eqNullSafe(F.col("extra_source"))
    return (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .join(chosen.withColumn("more", F.lit(1)), same, "left")
        .select(
            F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
            (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies"),
        )
    )


def mix(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as :func:`copies`
    says, with its columns unchanged."""
    taken = copies(documents, id_col, text_col, source_col, **shares).where("copies > 0")
    times = taken.select(F.col(id_col).alias("mix_id"), F.col(source_col).alias("mix_source"), F.col("copies").alias("mix_copies"))
    same = documents[id_col].eqNullSafe(times.mix_id) & documents[source_col].cast("string").eqNullSafe(times.mix_source)
    kept = [documents[f"`{name}`"] for name in documents.columns]
    repeats = F.explode(F.sequence(F.lit(1), times.mix_copies)).alias("mix_repeat")
    return documents.join(times.distinct(), same).select(*kept, repeats).drop("mix_repeat")
