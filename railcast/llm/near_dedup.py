"""Near-duplicate documents by MinHash signatures and a multi-index Hamming
join.

A document is the set of its word shingles.  Its signature has :data:`CHUNKS`
x :data:`CHUNK` MinHash values of 16 bits; the share of equal places estimates
the Jaccard similarity.  The places are split into chunks.  If two signatures
differ in at most ``2 * CHUNKS - 1`` places, some chunk differs in at most one,
by the pigeonhole principle.  So each signature is indexed, for every chunk,
once with each place left out: all pairs within that distance share a key, and
an equality join finds them.  Two sets of similarity 0.8 differ in 12 of 60
places on average and in 24 or more once in about 3,000 pairs, most of which
share a key all the same.  Every link is confirmed on the full sets.

Only groups matter, not all pairs, which keeps large buckets linear:

* equal sets are one class, and classes are what is indexed;
* in each bucket, one class of every group found so far is compared with one
  class of the bucket's largest group, and groups that link are merged;
* when :data:`MERGE_ROUNDS` such rounds are over, the classes of buckets that
  still hold several groups are compared across groups, so that no link is
  lost.  A prefix filter over their shingles names the pairs worth comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.storage import Stored
from railcast.llm.words import mixed, shingle_hashes, word_hashes
from railcast.operators.components import connected_components

CHUNKS = 12
CHUNK = 5
WIDTH = 5
SIMILAR = 80
MERGE_ROUNDS = 2

PLACES = CHUNKS * CHUNK
_FACTORS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
_FLIPS = mixed(np.arange(1001, 1001 + PLACES, dtype=np.uint64))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is a single shingle."""
    words = word_hashes(text)
    return np.unique(shingle_hashes(words, min(width, len(words)))) if len(words) else words


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """Index keys of a set: each chunk of its signature less each one place."""
    least = np.array([((shingles ^ f) * k).min() for f, k in zip(_FLIPS, _FACTORS, strict=True)])
    chunks = (mixed(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK)
    keys = []
    for place in range(CHUNK):
        a, b, c, d = np.delete(chunks, place, axis=1).T
        packed = a | b << np.uint64(16) | c << np.uint64(32) | d << np.uint64(48)
        keys.append(mixed(packed + _FACTORS[place::CHUNK]))
    return np.concatenate(keys)


def _sketches(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sizes, keys = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, width)
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sizes.append(len(shingles))
                keys.append(bucket_keys(shingles).view(np.int64) if len(shingles) else None)
            columns = [pa.array(prints, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(
                [batch.column("id"), batch.column("text_hash"), *columns],
                names=["id", "text_hash", "print", "n_shingles", "keys"],
            )

    return rows


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return rows


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the two sets of each row are similar enough."""
    for batch in batches:
        same = []
        for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True):
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            same.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in batches:
        sets = [np.frombuffer(own, np.int64) for own in batch.column("shingles").to_pylist()]
        at = pa.array(np.repeat(np.arange(len(sets)), [len(own) for own in sets]))
        keys = pa.array(np.concatenate([np.zeros(0, np.int64), *sets]))
        yield pa.record_batch(
            [batch.column("member").take(at), batch.column("size").take(at), keys], names=["member", "size", "key"]
        )


class _Groups:
    """Classes in shared buckets, their sets, and the groups merged so far."""

    def __init__(self, buckets: DataFrame, sets: DataFrame) -> None:
        self.buckets, self.sets = buckets, sets
        self.kind = buckets.schema["member"].dataType.simpleString()
        self.labels = buckets.select("member", F.col("member").alias("grp")).distinct()
        self.tested = buckets.select(F.col("member").alias("a"), F.col("member").alias("b")).limit(0)

    def rows(self) -> DataFrame:
        return self.buckets.join(self.labels, "member")

    def merge(self, pairs: DataFrame) -> bool:
        """Confirm ``(a, size_a, b, size_b)`` and merge the groups that link."""
        fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILAR
        fresh = pairs.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        fresh = Stored(fresh.join(self.tested, ["a", "b"], "left_anti"), "candidate-pairs").read()
        full = fresh.join(self.sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            self.sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"
        )
        links = full.mapInArrow(_similar, f"a {self.kind}, b {self.kind}")
        labels = self.labels
        edges = Stored(
            links.join(labels.select(F.col("member").alias("a"), F.col("grp").alias("src")), "a")
            .join(labels.select(F.col("member").alias("b"), F.col("grp").alias("dst")), "b")
            .select("src", "dst").distinct(),
            "near-links",
        ).read()
        if edges.isEmpty():
            return False
        ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
        merged = connected_components(ends, edges).withColumnRenamed("id", "grp")
        self.labels = Stored(
            labels.join(merged, "grp", "left").select("member", F.coalesce("component", "grp").alias("grp")), "near-groups"
        ).read()
        self.tested = self.tested.union(fresh)
        return True

    def leaders(self, turn: int) -> tuple[DataFrame, DataFrame]:
        """One class of each group in each bucket, and the one that stands for
        the largest group of a bucket which still has several."""
        pick = F.min_by(F.struct("member", "size"), F.xxhash64("member", F.lit(turn))).alias("pick")
        groups = self.rows().groupBy("key", "grp").agg(pick, F.count(F.lit(1)).alias("members"))
        largest = F.max_by(F.struct("grp", "pick"), F.struct("members", "grp")).alias("lead")
        leads = groups.groupBy("key").agg(largest, F.count(F.lit(1)).alias("groups")).where("groups > 1")
        return groups, leads.select("key", "lead")

    def link_leaders(self, turn: int) -> bool:
        groups, leads = self.leaders(turn)
        pairs = groups.join(leads, "key").where("grp != lead.grp")
        return self.merge(
            pairs.selectExpr("pick.member a", "pick.size size_a", "lead.pick.member b", "lead.pick.size size_b")
        )

    def prefixes(self) -> DataFrame:
        """Keys under which all links that are still missing must meet.

        Two sets of similarity 0.8 share one of the rarest fifth of either's
        shingles.  Shingles that no other class has count towards that fifth
        but lead nowhere, so a class far from all others has no key left.
        """
        _, leads = self.leaders(0)
        open_ = self.buckets.join(leads.select("key"), "key", "left_semi").select("member", "size").distinct()
        open_ = Stored(open_, "open-classes").read()
        sets = self.sets.withColumnRenamed("id", "member").join(open_, "member")
        shingles = sets.mapInArrow(_unpacked, f"member {self.kind}, size bigint, key bigint")
        counts = shingles.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
        length = F.col("size") - F.ceil(F.col("size") * SIMILAR / 100) + 1
        left = F.greatest(F.lit(0), length - F.col("size") + F.size("shared")).cast("int")
        return (
            shingles.join(counts, "key")
            .groupBy("member", "size")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("shared"))
            .select("member", "size", F.size("shared").alias("n"), F.posexplode(F.slice("shared", F.lit(1), left)).alias("i", "near"))
            .select("member", "size", "near.key", (F.col("n") - F.col("i")).alias("after"))
        )

    def link_rest(self) -> bool:
        """Compare the classes that share a prefix key but no group.

        The largest group of a key is only on one side: it meets just the
        others.  From their first common shingle on, two sets must still have
        enough shingles to be similar.
        """
        self.buckets = Stored(self.prefixes(), "prefix-keys").read()
        _, leads = self.leaders(0)
        rows = self.rows().join(leads.select("key", F.col("lead.grp").alias("largest")), "key")
        few = rows.where("grp != largest").selectExpr("key", "grp other", "member b", "size size_b", "after after_b")
        enough = F.least("after", "after_b") * (100 + SIMILAR) >= (F.col("size_a") + F.col("size_b")) * SIMILAR
        pairs = rows.selectExpr("key", "grp", "member a", "size size_a", "after").join(few, "key")
        return self.merge(pairs.where((F.col("grp") != F.col("other")) & enough))


def near_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """The near-duplicate group of every document.

    Texts are compared as sets of ``width``-word shingles (words between ASCII
    white space, A-Z in lower case; a shorter text is one shingle); two are
    linked from a Jaccard similarity of 0.8.  Returns for every row ``id_col``,
    ``text_hash`` (xxhash64 of the text), ``n_shingles``, ``component_id`` (the
    smallest id that links reach) and ``kept`` (true for that document).

    A text without words, or NULL, is linked with nothing.  Rows that share an
    id are one document where groups are named after it.  A row without an id
    joins the group of an equal set, if there is one, and is kept otherwise.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text_hash bigint, print binary, n_shingles bigint, keys array<bigint>"
    sketches = Stored(texts.mapInArrow(_sketches(width), schema), "sketches").read()
    classes = Stored(
        sketches.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy("print")
        .agg(F.min("id").alias("member"), F.any_value("n_shingles").alias("size"), F.any_value("keys").alias("keys")),
        "equal-sets",
    ).read()
    indexed = classes.select("member", "size", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    buckets = Stored(indexed.join(shared, "key", "left_semi"), "shared-buckets").read()
    wanted = buckets.select(F.col("member").alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_sets(width), f"id {kind}, shingles binary")
    groups = _Groups(buckets, Stored(sets.dropDuplicates(["id"]), "shingle-sets").read())
    for turn in range(MERGE_ROUNDS):
        if not groups.link_leaders(turn):
            break
    groups.link_rest()

    named = classes.select("print", "member").join(groups.labels, "member", "left")
    named = Stored(named.select("print", F.coalesce("grp", "member").alias("component")), "named-groups").read()
    component = F.coalesce("component", "id")
    return sketches.drop("keys").join(named, "print", "left").select(
        F.col("id").alias(id_col),
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH
) -> DataFrame:
    """``documents`` with one document left of each near-duplicate group, the
    one with the smallest id; rows and columns are otherwise unchanged."""
    groups = near_groups(documents, id_col, text_col, width).where("NOT kept")
    extra = groups.select(F.col(id_col).alias("extra_id"), F.col("text_hash").alias("extra_hash")).distinct()
    same = documents[id_col].eqNullSafe(extra.extra_id) & (F.xxhash64(documents[text_col]) == extra.extra_hash)
    return documents.join(extra, same, "left_anti")
