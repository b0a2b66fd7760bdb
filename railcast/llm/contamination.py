"""Benchmark passages inside training documents, found by a prefix-filtered
set join.

A benchmark item is cut into windows of 13 consecutive words, and each window
into shingles of three.  A document that contains a window contains all its
shingles, so one necessary shingle, the rarest in the corpus, is enough to
find it.  The join works on those shingles alone:

1. count, over all documents, the shingles that the benchmark uses;
2. order the shingles of each window by rarity and keep the first as its
   prefix, with its offset in the window;
3. find the prefixes in the documents and ship each with the words around it;
4. join on the prefix and compare the words at the window's offset, which
   also rejects windows that would reach over an end of the document.

A bitmap of :data:`SLOTS` bits tells executors which shingles matter.  Its
size is fixed; a larger benchmark only lets more shingles through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.llm.storage import Stored
from railcast.llm.words import ALPHANUMERIC, shingle_hashes, word_hashes

WINDOW = 13
SHINGLE = 3
#: Bits of the shared bitmap (2 MiB) and of each part that Spark aggregates.
SLOTS = 1 << 24
PART = 1 << 15

WINDOWS = "item_id string, words binary, length int, offset int, width int, shingle bigint"
FOUND = "id {id}, text_hash bigint, n_words bigint, near array<struct<at:int,shingle:bigint,context:binary>>"


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each distinct window of the items."""
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = word_hashes(text, ALPHANUMERIC)
            length = min(WINDOW, len(words))
            width = min(SHINGLE, length)
            shingles = shingle_hashes(words, width).view(np.int64).tolist() if length else []
            for start in range(len(words) - length + 1 if length else 0):
                window = words[start : start + length].tobytes()
                rows += [(item, window, length, k, width, shingles[start + k]) for k in range(length - width + 1)]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        names = ["item_id", "words", "length", "offset", "width", "shingle"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """Slots that the shingles occupy, as booleans; gathered as fixed-size parts."""
    slot = F.col("shingle").bitwiseAND(SLOTS - 1)
    parts = (
        shingles.groupBy(F.shiftright(slot, 15).alias("part"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND(PART - 1)).alias("bits"))
        .collect()
    )
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in parts:
        bits[part.part * PART // 8 :][: PART // 8] = np.frombuffer(part.bits, np.uint8)
    return bits


def _slots(shingles: np.ndarray) -> np.ndarray:
    return shingles & np.uint64(SLOTS - 1)


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1


def _counts(shared, widths: list[int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            slots = [np.zeros(0, np.uint64)]
            for text in batch.column("text").to_pylist():
                words = word_hashes(text, ALPHANUMERIC)
                for width in widths:
                    own = _slots(shingle_hashes(words, width))
                    slots.append(own[_marked(bits, own) > 0])
            slot, count = np.unique(np.concatenate(slots), return_counts=True)
            yield pa.record_batch([pa.array(slot.astype(np.int64)), pa.array(count)], names=["slot", "n"])

    return rows


def _near(shared, widths: list[int]):
    """For each document its length and the marked shingles with their context."""
    item = pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("context", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        pad = np.zeros(WINDOW, np.uint64)
        for batch in batches:
            lengths, near = [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text, ALPHANUMERIC)
                padded = np.concatenate([pad, words, pad])
                found = []
                for width in widths:
                    shingles = shingle_hashes(words, width)
                    for at in np.flatnonzero(_marked(bits, _slots(shingles))).tolist():
                        context = padded[at : at + 2 * WINDOW].tobytes()
                        found.append({"at": at, "shingle": int(shingles[at].view(np.int64)), "context": context})
                lengths.append(len(words))
                near.append(found)
            yield pa.record_batch(
                [batch.column("id"), batch.column("text_hash"), pa.array(lengths, pa.int64()), pa.array(near, pa.list_(item))],
                names=["id", "text_hash", "n_words", "near"],
            )

    return rows


def _covered(spans: Column) -> Column:
    """Words inside at least one of the ascending ``(start, stop)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], state["end"]))
        return F.struct(F.greatest(state["end"], span["stop"]).alias("end"), (state["total"] + fresh).alias("total"))

    return F.aggregate(spans, start, add, lambda state: state["total"])


def find_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where documents contain benchmark passages: a row for each document row.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A passage is any window of 13 consecutive words of an item
    (``benchmark`` has ``item_id`` and ``text``), or the whole of a shorter
    item.  Returns ``id_col``, ``text_hash`` (xxhash64 of the text), BIGINT
    ``n_words`` and ``n_hit`` (words inside a passage), ``items`` (sorted ids
    of the items found, as strings) and ``spans`` (word positions).

    A NULL or empty text has no words and no passages; an item without words
    matches nothing; an item without an id marks words but is not listed.
    Repeated rows are each reported; other columns are not looked at.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    windows = Stored(items.mapInArrow(_windows, WINDOWS), "benchmark-windows").read()
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    texts = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )

    used = spark.sparkContext.broadcast(_bitmap(windows).tobytes())
    counts = texts.select("text").mapInArrow(_counts(used, widths), "slot bigint, n bigint")
    rarity = counts.groupBy("slot").agg(F.sum("n").alias("n"))
    first = F.min_by(F.struct("offset", "shingle"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    prefixes = Stored(
        windows.drop("item_id").distinct()
        .withColumn("slot", F.col("shingle").bitwiseAND(SLOTS - 1))
        .join(rarity, "slot", "left")
        .groupBy("words", "length")
        .agg(first.alias("first"))
        .select("words", "length", "first.offset", "first.shingle"),
        "window-prefixes",
    ).read()

    needed = spark.sparkContext.broadcast(_bitmap(prefixes).tobytes())
    kind = documents.schema[id_col].dataType.simpleString()
    found = Stored(texts.mapInArrow(_near(needed, widths), FOUND.format(id=kind)), "passage-candidates").read()
    matches = (
        found.select("id", "text_hash", F.explode("near").alias("near"))
        .select("id", "text_hash", "near.*")
        .distinct()
        .join(prefixes, "shingle")
        .where(F.expr(f"substring(context, ({WINDOW} - offset) * 8 + 1, length * 8) = words"))
        .select("id", "text_hash", "words", (F.col("at") - F.col("offset")).alias("start"), "length")
    )
    matches = Stored(matches, "passages").read()
    span = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
    key = ["id", "text_hash"]
    spans = matches.groupBy(*key).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    names = (
        matches.select(*key, "words").distinct()
        .join(windows.select("words", "item_id").distinct(), "words")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    hits = spans.join(names, _same(spans, names), "left").select(
        spans.id.alias("hit_id"), spans.text_hash.alias("hit_hash"), "spans", "items"
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return found.join(hits, same, "left").select(
        F.col("id").alias(id_col),
        "text_hash",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
    )


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a.id.eqNullSafe(b.id) & (a.text_hash == b.text_hash)


def is_contaminated() -> Column:
    """True when passages cover at least a twentieth of the words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without those of which benchmark passages cover at least
    a twentieth of the words; all other rows stay as they are."""
    found = find_passages(documents, benchmark, id_col, text_col).where(is_contaminated())
    dirty = found.select(F.col(id_col).alias("dirty_id"), F.col("text_hash").alias("dirty_hash")).distinct()
    same = documents[id_col].eqNullSafe(dirty.dirty_id) & (F.xxhash64(documents[text_col]) == dirty.dirty_hash)
    return documents.join(dirty, same, "left_anti")
