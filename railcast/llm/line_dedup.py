"""Removal of lines that many documents share, with an index of line hashes
kept as levelled sorted runs.

Documents arrive in batches.  A batch reduces its lines to one row per hash,
merge-anti-joins them with the runs written so far, and adds its own run: a
line that no run holds belongs to this batch, any other line only adds to its
count.  Whenever a level has collected ``fanout`` runs they are compacted into
one run of the next level, so a batch meets few runs however many batches came
before it, and each hash is rewritten once per level.

Lines are compared by 128-bit hashes of their normalised text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railcast.llm.storage import Stored

SPACES = b" \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
HASH = ["high", "low"]


def _line_hash(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Hash of the stripped, lower-cased line; None if it is too short."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    digest = xxhash.xxh3_128_intdigest(key)
    return (digest >> 64) - (1 << 63), (digest & ((1 << 64) - 1)) - (1 << 63)


def _line_rows(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, high, low = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = {_line_hash(line, min_chars) for line in (text or b"").split(b"\n")}
                found.discard(None)
                for h, l in found:
                    at.append(i)
                    high.append(h)
                    low.append(l)
            ids = batch.column("id").take(pa.array(at, pa.int64()))
            yield pa.record_batch([ids, pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["id", *HASH])

    return rows


class LineRuns:
    """The index: runs of ``(high, low, documents, holder, held)`` by level.

    Within the rows of one hash, ``documents`` adds up to the number of
    documents with the line, and the one row with ``held`` names the document
    that keeps it: the largest id of the first batch that had the line.
    """

    def __init__(self, fanout: int = 3) -> None:
        self.fanout = fanout
        self.levels: list[list[Stored]] = [[]]

    def _merged(self, runs: list[Stored]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, (run.read() for run in runs))
        return rows.groupBy(*HASH).agg(
            F.sum("documents").alias("documents"),
            F.max_by("holder", "held").alias("holder"),
            F.max("held").alias("held"),
        )

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(Stored(rows.sortWithinPartitions(*HASH), f"line-run-{level}"))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of distinct ``(id, high, low)`` rows."""
        own = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("holder"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = reduce(DataFrame.unionByName, (run.read().where("held").select(*HASH) for run in runs))
            own = own.join(known.withColumn("known", F.lit(True)), HASH, "left").select(
                *HASH, "documents", "holder", F.col("known").isNull().alias("held")
            )
        else:
            own = own.withColumn("held", F.lit(True))
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            for run in full:
                run.drop()
            level += 1

    def merged(self) -> DataFrame:
        """One row for each line hash seen so far."""
        return self._merged([run for level in self.levels for run in level])


def _batch_number(documents: DataFrame, id_col: str, batches: int) -> Column:
    """Number of a row's batch: 0 for the largest ids, the last for the
    smallest and for rows without an id."""
    shares = [i / batches for i in range(1, batches)]
    bounds = documents.agg(F.percentile_approx(id_col, shares, 1000)).first()[0] if shares else None
    below = [F.when(F.col(id_col) < F.lit(bound), 1).otherwise(0) for bound in bounds or []]
    return F.when(F.col(id_col).isNull(), batches - 1).otherwise(sum(below, F.lit(0)))


def _rewritten(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                kept = lines
                if drop:
                    shared = {(pair["high"], pair["low"]) for pair in drop}
                    kept = [line for line in lines if _line_hash(line, min_chars) not in shared]
                # A text is only joined anew when it lost lines.
                texts.append(text if len(kept) == len(lines) else b"\n".join(kept) if kept else b"")
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.record_batch(
                [batch.column("row"), pa.array(texts, pa.binary()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"],
            )

    return rows


def drop_shared_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` share.

    Lines are compared without surrounding ASCII white space and with A-Z in
    lower case; those shorter than ``min_chars`` code points always stay.  A
    shared line stays only in the document with the largest id that holds it,
    with all its repeats there.  The batches are taken from the largest ids
    down, so the first holder the index records is that document.

    Every row comes back with its columns, the text rewritten, and BIGINT
    columns ``n_lines`` (before) and ``n_dropped``, which replace columns of
    the same names.  A NULL or empty text is one empty line and stays as it
    is.  Rows that share an id, and rows without one, count as one document
    and lose the same lines.  ``id_col`` must be numeric.
    """
    found = T.StructType([T.StructField("id", documents.schema[id_col].dataType)])
    for name in HASH:
        found.add(name, T.LongType())
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    hashes = texts.mapInArrow(_line_rows(min_chars), found)
    lines = Stored(
        hashes.withColumn("batch", _batch_number(texts, "id", batches)), "document-lines", partition_by="batch"
    )

    index = LineRuns(fanout)
    for batch in range(batches):
        index.add(lines.read().where(F.col("batch") == batch).select("id", *HASH).distinct())

    shared = Stored(index.merged().where(F.col("documents") >= min_documents).select(*HASH, "holder"), "shared-lines")
    drops = (
        lines.read()
        .join(shared.read(), HASH)
        .where(~F.col("id").eqNullSafe(F.col("holder")))
        .groupBy("id")
        .agg(F.collect_set(F.struct(*HASH)).alias("drop"))
        .withColumnRenamed("id", "drop_id")
    )
    rest = [name for name in documents.columns if name not in (text_col, "n_lines", "n_dropped")]
    rows = documents.select(
        F.struct(*(F.col(f"`{name}`") for name in rest)).alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
    )
    joined = rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")), "left").select("row", "text", "drop")
    schema = T.StructType(
        [
            joined.schema["row"],
            T.StructField("text", T.BinaryType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
        ]
    )
    out = joined.mapInArrow(_rewritten(min_chars), schema)
    columns = [
        F.col("text").cast("string").alias(name) if name == text_col else F.col("row").getField(name).alias(name)
        for name in documents.columns
        if name not in ("n_lines", "n_dropped")
    ]
    return out.select(*columns, "n_lines", "n_dropped")
