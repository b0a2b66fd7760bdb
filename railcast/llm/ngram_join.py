"""Groups of similar documents by an exact join on word shingles, with bitmap
signatures compared in size-banded tiles.

A document is the set of its word shingles.  Two sets of Jaccard similarity 0.8
differ by at most a ninth of their sizes together, which gives three bounds:

* **Prefix.**  In any common order of shingles they share one of the first fifth
  of either.  With rare shingles first, few other sets have those, and the sets
  that share one are a bucket.  A table of fixed size, filled from all documents,
  tells roughly how frequent a shingle is.
* **Size.**  Neither is over a quarter larger than the other.  The sets of a
  bucket are sorted by size, so that only tiles along the diagonal need a look.
* **Bits.**  Each shingle flips one bit of a set's signature, so two signatures
  differ in no more bits than the sets do in shingles.  The count of differing
  bits thus bounds the overlap from above, for a whole tile at once.

What is left is confirmed by intersecting the sorted sets.

Only groups matter, not all pairs.  Equal sets are one class, and buckets of the
same classes are one bucket.  In a few rounds, each class is compared with one of
the largest group in each of its buckets, another one each time, which already
joins large groups of copies.  Tiles then hold only buckets with several groups,
and compare only classes of different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.storage import Stored
from railcast.llm.words import shingle_hashes, word_hashes
from railcast.operators.components import connected_components

WIDTH = 5
SIMILAR = 80
#: Places of the table of frequencies, and of each part that is added up alone.
SLOTS = 1 << 22
PART = 1 << 16
#: Sets of a bucket that one tile holds, at most, and words of 64 bits that are
#: compared at once.
BLOCK = 4096
#: Rounds in which classes are compared with single ones of the largest groups.
ROUNDS = 3
COMPARED = 1 << 21


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes."""
    return np.unique(_shingles(text, width))


def _shingles(text: bytes | None, width: int) -> np.ndarray:
    """Shingle hashes in the order of the text; a shorter text is a single one."""
    words = word_hashes(text)
    return shingle_hashes(words, min(width, len(words))) if len(words) else words


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap of four to eight times as many bits as shingles, each of which
    flips one.  Few shingles of two sets then meet in a bit and hide each other."""
    bits = max(64, 4 << int(len(shingles)).bit_length())
    return np.packbits(np.bincount(shingles & np.uint64(bits - 1), minlength=bits) & 1, bitorder="little").tobytes()


def folded(bitmap: bytes, size: int) -> np.ndarray:
    """A signature as it would be with ``size`` words of 64 bits."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size), axis=0)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)) & np.uint64(SLOTS - 1)


def _counted(width: int) -> Callable:
    """How many shingles fall into each slot, in parts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(SLOTS, np.uint32), [np.zeros(0, np.uint64)], 0

        def add() -> None:
            total[:] += np.bincount(np.concatenate(waiting), minlength=SLOTS).astype(np.uint32)

        for batch in batches:
            for text in batch.column("text"):
                waiting.append(_slots(_shingles(text.as_py(), width)))
                size += len(waiting[-1])
                if size >= SLOTS:
                    add()
                    waiting, size = [np.zeros(0, np.uint64)], 0
        add()
        squeeze = zstandard.ZstdCompressor(level=1)
        parts = [squeeze.compress(part.view(np.uint8).reshape(-1, 4).T.tobytes()) for part in total.reshape(-1, PART)]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    return rows


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part; keep their lengths in bits."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(counts), np.uint8).reshape(4, -1)
            own = np.ascontiguousarray(planes.T).view(np.uint32)[:, 0]
            sums[part] = sums[part] + own if part in sums else own.astype(np.uint64)
    levels = [np.ceil(np.log2(counts + 1.0)).astype(np.uint8).tobytes() for counts in sums.values()]
    yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array(levels, pa.binary())], names=["part", "levels"])


def frequencies(texts: DataFrame, width: int) -> bytes:
    """The table of frequencies: a byte for each of :data:`SLOTS` slots."""
    parts = texts.select("text").mapInArrow(_counted(width), "part int, counts binary").repartition("part")
    found = parts.mapInArrow(_levels, "part int, levels binary").collect()
    return b"".join(row.levels for row in sorted(found)) or bytes(SLOTS)


def _indexed(width: int, shared: Broadcast) -> Callable:
    """Each document's set in short: digest, size, prefix and signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(shared.value, np.uint8)
        names = ["id", "print", "n_shingles", "keys", "bits"]
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                count = len(shingles)
                order = np.argsort(levels[_slots(shingles)], kind="stable")
                prefix = shingles[order[: count - -(-count * SIMILAR // 100) + 1]]
                values = xxhash.xxh3_128_digest(shingles.tobytes()), count, prefix.view(np.int64), signature(shingles)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            made = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("id"), *made], names=names)

    return rows


def _sets(width: int, shared: Broadcast) -> Callable:
    """The sets of the documents that a bitmap of hashed ids marks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            own = batch.filter(pa.array(wanted[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0))
            sets = [shingle_set(text.as_py(), width).tobytes() for text in own.column("text")]
            yield pa.record_batch([own.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return rows


def _wanted(ids: DataFrame) -> bytes:
    """A bitmap of fixed size (half a MiB) of the slots that ids hash to."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    parts = ids.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot % (1 << 15)).alias("bits"))
    found = {row.part: bytes(row.bits) for row in parts.collect()}
    return b"".join(found.get(part, bytes(1 << 12)) for part in range(SLOTS >> 15))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that sizes and signatures allow to be similar."""
    for batch in batches:
        total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        differ = []
        for a, b in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), strict=True):
            words = min(len(a), len(b)) // 8
            differ.append(int(np.bitwise_count(folded(a, words) ^ folded(b, words)).sum()))
        near = (100 + SIMILAR) * np.array(differ, np.int64) <= (100 - SIMILAR) * total
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        same = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(own.as_buffer(), np.uint64) for own in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            same.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def possible_pairs(sizes: np.ndarray, bitmaps: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different groups that sizes and signatures allow to be similar.

    ``sizes`` ascend.  Tiles of neighbouring rows meet only the columns from
    their first row to the last size that is near enough.
    """
    found, start = [np.zeros((0, 2), np.int64)], 0
    while start < len(sizes):
        stop = int(np.searchsorted(sizes, sizes[start] * 100 // SIMILAR, "right"))
        words = len(bitmaps[start]) // 8
        # The rows of a tile have signatures of one length, which larger ones fold to.
        last = int(np.searchsorted(sizes, 16 * words))
        end = min(stop, last, start + max(1, COMPARED // (words * (stop - start))))
        reach = int(np.searchsorted(sizes, sizes[end - 1] * 100 // SIMILAR, "right"))
        tile = np.stack([folded(bitmap, words) for bitmap in bitmaps[start:reach]])
        differ = np.bitwise_count(tile[: end - start, None] ^ tile[None]).sum(axis=2, dtype=np.int64)
        total = sizes[start:end, None] + sizes[None, start:reach]
        near = (100 + SIMILAR) * differ <= (100 - SIMILAR) * total
        near &= groups[start:end, None] != groups[None, start:reach]
        found.append(np.argwhere(np.triu(near, 1)) + start)
        start = end
    return tuple(np.concatenate(found).T)


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible pairs of each tile; its rows come together, by size."""
    rest: pa.Table | None = None

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        groups = np.unique(rows.column("grp").to_numpy(zero_copy_only=False), return_inverse=True)[1]
        a, b = possible_pairs(rows.column("size").to_numpy(), rows.column("bits").to_pylist(), groups)
        members = rows.column("member").combine_chunks()
        return pa.record_batch([members.take(pa.array(a)), members.take(pa.array(b))], names=["a", "b"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        tile = [rows.column(name).to_numpy() for name in ("key", "left", "right")]
        edges = np.flatnonzero(np.logical_or.reduce([column[1:] != column[:-1] for column in tile])) + 1
        for start, stop in zip([0, *edges], edges, strict=False):
            yield pairs(rows.slice(start, stop - start))
        rest = rows.slice(edges[-1] if len(edges) else 0)
    if rest is not None and rest.num_rows:
        yield pairs(rest)


def _stars(buckets: DataFrame, signatures: DataFrame, turn: int) -> DataFrame:
    """Candidate pairs of each class and one of the largest group in its bucket,
    among those of its size."""
    pick = F.min_by("member", F.xxhash64("member", F.when(F.lit(turn > 0), F.col("key")), F.lit(turn)))
    groups = buckets.groupBy("key", "band", "grp").agg(F.count(F.lit(1)).alias("n"), pick.alias("pick"))
    leads = groups.groupBy("key", "band").agg(F.max_by(F.struct("grp", "pick"), F.struct("n", "grp")).alias("lead"), F.count(F.lit(1)).alias("groups"))
    pairs = buckets.join(leads.where("groups > 1"), ["key", "band"]).where("grp != lead.grp")
    # Classes meet in many buckets, so their signatures join the distinct pairs only.
    named = pairs.selectExpr("member AS a", "lead.pick AS b").distinct()
    for side in ("a", "b"):
        named = named.join(signatures.selectExpr(f"member AS {side}", f"size AS size_{side}", f"bits AS bits_{side}"), side)
    kind = buckets.schema["member"].dataType.simpleString()
    return named.mapInArrow(_near, f"a {kind}, b {kind}")


def _tiles(buckets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Candidate pairs of the buckets that hold several groups.

    A bucket of more than :data:`BLOCK` classes is dealt out to blocks, and each
    two blocks make a tile.
    """
    groups = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("grp").alias("low"), F.max("grp").alias("high"))
    several = groups.where("low != high").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    dealt = buckets.join(several, "key").select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = dealt.select(
        "key", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "member", "grp"
    ).join(signatures, "member")
    order = ["key", "left", "right"]
    kind = buckets.schema["member"].dataType.simpleString()
    return tiles.repartition(*order).sortWithinPartitions(*order, "size").mapInArrow(_tiled, f"a {kind}, b {kind}")


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Texts are compared as sets of ``width``-word shingles (words between ASCII
    white space, A-Z in lower case; a shorter text is one shingle); two are linked
    from a Jaccard similarity of 0.8.  Returns for every row ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach.

    A text without words, or NULL, is linked with nothing.  Rows that share an id
    are one document where groups are named after it.  A row without an id gets
    the group of an equal set, if there is one, and NULL otherwise.  Other columns
    are not looked at.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    levels = context.broadcast(frequencies(texts, width))
    schema = f"id {kind}, print binary, n_shingles bigint, keys array<bigint>, bits binary"
    index = Stored(texts.mapInArrow(_indexed(width, levels), schema), "shingle-index").read()
    levels.destroy()
    picked = (F.any_value(name).alias(to) for name, to in (("n_shingles", "size"), ("keys", "keys"), ("bits", "bits")))
    with_words = index.where("id IS NOT NULL AND n_shingles > 0")
    classes = Stored(with_words.groupBy("print").agg(F.min("id").alias("member"), *picked), "equal-sets").read()

    keys = classes.select("member", "size", F.explode("keys").alias("key"))
    in_several = Stored(keys.selectExpr("*", "count(1) OVER (PARTITION BY key) AS n").where("n > 1").drop("n"), "shared-keys")
    shared = in_several.read()
    contents = [F.bit_xor(F.xxhash64("member", F.lit(seed))).alias(f"content_{seed}") for seed in (1, 2)]
    distinct = shared.groupBy("key").agg(*contents).groupBy("content_1", "content_2").agg(F.min("key").alias("key"))
    signatures = classes.select("member", "size", "bits")
    # Sizes within a band differ by less than a quarter.
    band = F.floor(F.log("size") / float(np.log(100 / SIMILAR)))
    buckets = Stored(shared.join(distinct.select("key"), "key").withColumn("band", band), "buckets").read()
    in_several.drop()
    slotted = texts.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(SLOTS))).where("id IS NOT NULL")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the possible pairs ``(a, b)`` that are links."""
        possible = Stored(pairs, "possible-pairs")
        pairs = possible.read()
        wanted = context.broadcast(_wanted(pairs.select(F.col("a").alias("id")).union(pairs.select("b"))))
        sets = Stored(slotted.mapInArrow(_sets(width, wanted), f"id {kind}, shingles binary"), "shingle-sets")
        for side in ("a", "b"):
            pairs = pairs.join(sets.read().select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        similar = Stored(pairs.mapInArrow(_similar, f"a {kind}, b {kind}"), "similar-pairs").read()
        wanted.destroy()
        sets.drop()
        possible.drop()
        return similar

    def grouped(links: DataFrame) -> DataFrame:
        ends = links.select(F.col("a").alias("member")).union(links.select("b"))
        return Stored(connected_components(ends, links, "member", "a", "b"), "similar-groups").read()

    labels: DataFrame | None = None
    rows = buckets.withColumn("grp", F.col("member"))
    for turn in range(ROUNDS + 1):
        pairs = _stars(rows, signatures, turn) if turn < ROUNDS else _tiles(rows, signatures).distinct()
        links = confirmed(pairs)
        if labels is not None:  # the groups so far stand for their links
            links = links.union(labels.where("member != component").select("member", "component"))
        labels = grouped(links)
        rows = buckets.join(labels, "member", "left").withColumn("grp", F.coalesce("component", "member")).drop("component")

    named = classes.select("print", "member").join(labels, "member", "left")
    named = Stored(named.select("print", F.coalesce("component", "member").alias("component_id")), "named-groups").read()
    return index.select("id", "print", "n_shingles").join(named, "print", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
