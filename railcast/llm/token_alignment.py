"""Alignment of two tokenizers over a corpus, by merge-path partitioning.

Both tokenizers cut the same bytes of a text.  Merging the ends of their tokens
in order gives everything: between two neighbouring ends lies one token of each,
which overlap there, and where both end at once a group of tokens closes.

Texts are laid end to end, so that a batch is one merge of two long sorted lists,
however long its texts are.  Diagonals divide it into pieces of equal work: a
binary search along each finds how many ends of either list lie before it.  The
pieces are merged independently; an end of both lists that falls on the border of
two pieces is joined afterwards, which closes its group.

How often two token ids overlap in the corpus is counted over all documents.  The
:data:`COMMON` most frequent pairs, a bounded number, are then broadcast.  Links
of all other pairs find their counts through a join, whose keys are rare by
construction.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.storage import Stored

#: Token ends that a piece of the merge holds.
PIECE = 1 << 15
#: Bytes of text whose tokens are merged together, unless one text is longer.
BATCH_BYTES = 1 << 22
#: Pairs of ids whose counts are broadcast, at most (16 bytes each).
COMMON = 1 << 20
#: Links that are counted together.
COUNTED = 1 << 20

#: How a byte-level BPE vocabulary splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Which list has an end at a place of the merged order.
FIRST, SECOND, BOTH = 0, 1, 2


class ByteLevel:
    """A byte-level BPE vocabulary from a ``tokenizer.json`` file.  It has every
    single byte, so it never changes a text."""

    def __init__(self, file: bytes) -> None:
        content = json.loads(file)
        special = {token["content"] for token in content.get("added_tokens", [])}
        # Printable bytes stand for themselves, the others for letters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = {entry: i for entry, i in content["model"]["vocab"].items() if entry not in special}
        ranks = {bytes(byte[c] for c in entry): i for entry, i in entries.items()}
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the byte-level vocabulary lacks single bytes")
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)


class Pieces:
    """A SentencePiece vocabulary, which puts a space before each text itself."""

    def __init__(self, file: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = range(self._model.get_piece_size())
        names = [self._model.id_to_piece(i) for i in ids]
        self.pieces = [
            bytes([int(name[3:-1], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, names, strict=True)
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


def cuts(a: np.ndarray, b: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Where every ``size``-th diagonal crosses the merge path of two sorted
    lists, as numbers of elements before it; of equal ones ``a``'s come first."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_.copy()
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return list(zip(low.tolist(), (diagonal - low).tolist(), strict=True))


def _merged(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ends of a piece, and which list each is from."""
    place = np.arange(len(a)) + np.searchsorted(b, a)
    source = np.full(len(a) + len(b), SECOND, np.uint8)
    source[place] = FIRST
    ends = np.empty(len(source), np.int64)
    ends[place], ends[source == SECOND] = a, b
    twice = np.flatnonzero(ends[1:] == ends[:-1])
    source[twice] = BOTH
    return np.delete(ends, twice + 1), np.delete(source, twice + 1)


def merge_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> np.ndarray:
    """For each distinct end in order, which of two sorted lists have it."""
    steps, last = [np.zeros(0, np.uint8)], None
    places = cuts(a, b, size)
    for (i, j), (next_i, next_j) in zip(places, places[1:], strict=False):
        ends, source = _merged(a[i:next_i], b[j:next_j])
        if len(ends) and ends[0] == last:  # the border parts an end of both lists
            steps[-1][-1] = BOTH
            ends, source = ends[1:], source[1:]
        if len(ends):
            steps.append(source)
            last = ends[-1]
    return np.concatenate(steps)


def links(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The two ids of each overlap, in order, as one number."""
    in_a, in_b = steps != SECOND, steps != FIRST
    first, second = a[np.cumsum(in_a) - in_a], b[np.cumsum(in_b) - in_b]
    return first.astype(np.int64) << 32 | second


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal or unequal length, bytes of one significance together."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpacked(data: bytes, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    a, b, steps = np.split(planes, [4 * n_a, 4 * (n_a + n_b)])
    return *(np.ascontiguousarray(x.reshape(4, -1).T).view(np.int32)[:, 0] for x in (a, b)), steps


def _tokens(first: bytes, second: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, none = (ByteLevel(first), Pieces(second)), np.zeros(0, np.int32)
        sizes = [np.array([len(piece) for piece in coder.pieces]) for coder in coders]

        def encoded(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            """Ids under both vocabularies, or none if either changes the text."""
            first_ids, second_ids = (coder.encode(text) for coder in coders) if text else (none, [])
            if text and b"".join(map(coders[1].pieces.__getitem__, second_ids)) != (" " + text).encode():
                first_ids, second_ids = none, []
            return first_ids, np.array(second_ids, np.int32)

        def aligned(keys: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            a, b = (np.concatenate(column) for column in zip(*found, strict=True))
            steps = merge_ends(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
            # A text's last tokens end together, so its steps end with its tokens.
            n_a, n_b = (np.array([len(own) for own in column]) for column in zip(*found, strict=True))
            ends = np.searchsorted(np.cumsum(steps != SECOND), np.cumsum(n_a)) + 1
            ends = np.where(np.cumsum(n_a) > 0, ends, 0)
            parts = np.split(steps, ends[:-1])
            groups = [int((part == BOTH).sum()) for part in parts]
            packed = [_packed(x, y, part) for (x, y), part in zip(found, parts, strict=True)]
            counts = (n_a, n_b, np.array(groups, np.int64), np.array([len(part) for part in parts]))
            names = ["id", "n_a", "n_b", "n_groups", "n_links", "tokens"]
            return pa.record_batch([keys, *(pa.array(c, pa.int64()) for c in counts), pa.array(packed, pa.binary())], names=names)

        for batch in batches:
            found, size, start = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                found.append(encoded(text.as_py()))
                size += len(found[-1][0]) * 4
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    yield aligned(batch.column("id").slice(start, len(found)), found)
                    found, size, start = [], 0, i + 1

    return rows


def _links_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for data, n_a, n_b in zip(*(batch.column(n).to_pylist() for n in ("tokens", "n_a", "n_b")), strict=True):
        yield _unpacked(data, n_a, n_b)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(place, counts, len(pairs)).astype(np.int64)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often ids overlap, summed up before they are exchanged."""
    waiting, size = [], 0
    totals = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in totals], names=["pair", "n"])

    for batch in batches:
        for own in _links_of(batch):
            waiting.append(links(*own))
            size += len(waiting[-1])
            if size >= COUNTED:
                pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
                totals = _summed(np.append(totals[0], pairs), np.append(totals[1], counts))
                waiting, size = [], 0
                if len(totals[0]) >= 2 * COUNTED:
                    yield rows()
                    totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if waiting:
        pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
        totals = _summed(np.append(totals[0], pairs), np.append(totals[1], counts))
    yield rows()


def _names(n_a: int, n_b: int) -> list[str]:
    """Each id of either vocabulary with the sign after it: once with more of its
    list in the group, once as the last."""
    return [f"{i}{sign}" for count, last in ((n_a, "|"), (n_b, ";")) for i in range(count) for sign in (",", last)]


def _notation(a: np.ndarray, b: np.ndarray, steps: np.ndarray, n_a: int, names: list[str]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    if not len(steps):
        return ""
    group = np.cumsum(steps == BOTH) - (steps == BOTH)
    of_a, of_b = group[steps != SECOND], group[steps != FIRST]
    up_to_a, up_to_b = (np.cumsum(np.bincount(own)) for own in (of_a, of_b))
    # A group has all its tokens of A first, then those of B.
    text = np.empty(len(a) + len(b), np.int64)
    text[np.arange(len(a)) + np.append(0, up_to_b)[of_a]] = 2 * a + np.append(of_a[1:] != of_a[:-1], True)
    text[np.arange(len(b)) + up_to_a[of_b]] = 2 * (b + n_a) + np.append(of_b[1:] != of_b[:-1], True)
    return "".join(map(names.__getitem__, text.tolist()))[:-1]


def _places(common: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands in the table of common pairs, and whether it does."""
    at = np.minimum(np.searchsorted(common, pairs), max(0, len(common) - 1))
    return at, common[at] == pairs if len(common) else np.zeros(len(pairs), bool)


def _rare(shared):
    """Links of pairs that the broadcast table lacks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.frombuffer(shared.value[0], np.int64)
        for batch in batches:
            for row, own in zip(batch.column("row").to_pylist(), _links_of(batch), strict=True):
                pairs = links(*own)
                rare, times = np.unique(pairs[~_places(common, pairs)[1]], return_counts=True)
                if len(rare):
                    columns = np.full(len(rare), row), rare, times
                    yield pa.record_batch([pa.array(column) for column in columns], names=["row", "pair", "times"])

    return rows


def _scored(shared, n_a: int, n_b: int):
    """Groups of each document, and sums over its links."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, count, best = (np.frombuffer(column, kind) for column, kind in zip(shared.value, ("i8", "i8", "?"), strict=True))
        names = _names(n_a, n_b)

        def made(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
            groups, n_best, sums = zip(*results, strict=True)
            kept = [batch.column(name) for name in ("id", "n_a", "n_b", "n_groups", "n_links")]
            columns = [pa.array(groups, pa.string()), pa.array(n_best, pa.int64()), pa.array(sums, pa.int64())]
            return pa.record_batch(
                [*kept, *columns], names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
            )

        for batch in batches:
            results, size, start = [], 0, 0
            more = zip(batch.column("more_best").to_pylist(), batch.column("more_sum").to_pylist(), strict=True)
            for i, ((a, b, steps), (more_best, more_sum)) in enumerate(zip(_links_of(batch), more, strict=True)):
                at, is_common = _places(common, links(a, b, steps))
                at = at[is_common]
                sums = int(best[at].sum()) + (more_best or 0), int(count[at].sum()) + (more_sum or 0)
                results.append((_notation(a, b, steps, n_a, names), *sums))
                size += len(results[-1][0])
                if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                    yield made(batch.slice(start, len(results)), results)
                    results, size, start = [], 0, i + 1

    return rows


def _common_pairs(counts: DataFrame) -> DataFrame:
    """The most frequent pairs: all above the least count that leaves at most
    :data:`COMMON` of them."""
    level = F.floor(F.log2("count") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("pairs")).collect()
    total, least = 0, None
    for row in sorted(levels, key=lambda row: -row.level):
        total += row.pairs
        if total > COMMON:
            break
        least = row.level
    return counts.where(level >= least) if least is not None else counts.limit(0)


def align_tokens(
    documents: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document.

    ``byte_level`` is the path of a byte-level BPE ``tokenizer.json`` (A),
    ``pieces`` that of a SentencePiece model (B).  Both see a text with a space
    before it.  Two tokens are linked if their bytes overlap; the count of a pair
    of ids is the number of its links in all documents.

    Returns for every row ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (stretches between the places where tokens of both end), ``n_links``,
    ``n_best`` (links whose count is the highest that their B id has),
    ``count_sum`` (counts over all links) and ``groups`` (``a1,a2|b1;a3|b2,b3``).

    A NULL or empty text, and one that either vocabulary would change, has no
    tokens: zeros and an empty ``groups``.  Names of special tokens in a text are
    plain text.  Repeated rows are each reported, and each count.
    """
    spark = documents.sparkSession
    files = Path(byte_level).read_bytes(), Path(pieces).read_bytes()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sizes = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    tokens = texts.mapInArrow(_tokens(*files), f"id {kind}, {sizes}, tokens binary")
    tokens = Stored(tokens.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens").read()
    pairs = tokens.select("n_a", "n_b", "tokens").mapInArrow(_pair_counts, "pair bigint, n bigint")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = Stored(totals, "pair-counts").read()
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    counts = totals.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    table = _common_pairs(counts).toArrow().sort_by("pair")
    columns = [table.column(name).to_numpy() for name in ("pair", "count", "best")]
    shared = spark.sparkContext.broadcast([np.ascontiguousarray(column).tobytes() for column in columns])
    if totals.count() > table.num_rows:
        rare = tokens.select("row", "n_a", "n_b", "tokens").mapInArrow(_rare(shared), "row bigint, pair bigint, times bigint")
        more = rare.join(counts, "pair").groupBy("row")
        more = more.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_sum"))
        tokens = tokens.join(more, "row", "left")
    else:
        none = F.lit(None).cast("bigint")
        tokens = tokens.withColumns({"more_best": none, "more_sum": none})
    scored = tokens.mapInArrow(_scored(shared, len(ByteLevel(files[0]).pieces), len(Pieces(files[1]).pieces)), f"id {kind}, {sizes}, groups string, n_best bigint, count_sum bigint")
    return scored.withColumnRenamed("id", id_col)
