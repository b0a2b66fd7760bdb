"""Removal of passages that an earlier document has, by merging sorted runs of
suffixes.

Most suffixes of a corpus are unlike all others, so a first exchange finds the
few that are worth sorting.  It cuts each text into spans: neighbouring places
whose 50-byte strings have the same least gram, a gram being 24 bytes and the
order that of their hashes.  (Shorter grams make fewer spans, but as a corpus
grows, common phrases make ever more documents share them.)  Equal strings have
equal least grams, so only spans whose gram another document has too can hold a
repeat.

The suffixes at those spans, which end with their span's last string, are sorted
into runs.  A run is exchanged front-coded: of each suffix only the length of the
prefix that it shares with the one before, and the rest.  Equal suffixes meet in
one part, which merges its runs.  Spans that differ but have the same gram meet
too, and are then compared string by string.  Where a gram is so common that its
spans could overwhelm a part, each of their strings is sent as a suffix instead.

What a run can settle by itself is not exchanged: of equal suffixes in a run
only those of the smallest owner are, so a passage that a third of all documents
share costs one suffix for each run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.words import mixed

LENGTH = 50
GRAM = 24
#: Places in a span, at most: as many as there are grams in a string.
SPAN = LENGTH - GRAM + 1
#: A suffix with its span's kind and size before it and zeros after it.
WIDTH = -(-(SPAN + LENGTH) // 8) * 8
#: Kinds of span: compared whole, each of its strings sent, or compared whole
#: and string by string with others of its gram.
WHOLE, EACH, BOTH = 0, 1, 2
#: Bytes of text whose spans are sorted together, and suffixes in a run.
RUN_BYTES = 1 << 23
RUN_SUFFIXES = 1 << 19
#: Bytes of text for each part of the exchanges.
SPAN_PART_BYTES = 1 << 24
PART_BYTES = 1 << 24
#: Spans of one gram in a run beyond which all their suffixes are sorted
#: without asking whether other runs have the gram, and spans of one gram in
#: all runs beyond which their strings are sent one by one.
COMMON = 64
CROWD = 4096

FACTOR = np.uint64(0x9E3779B97F4A7C15)
CODES = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)

BLOCK = "part bigint, entries binary, rest binary"
PLACE = "owner bigint, hash bigint, mark bigint"
#: Columns of packed entries: spans, suffixes and settled places.
SPANS = ("u4", "u4", "u2", "i8", "i8", "i4", "u1", "?", "?")
SUFFIXES = ("u1", "u1", "i8", "i8", "i4")
PLACES = ("i8", "i8", "i8")


def _packed(columns: list[np.ndarray], types: tuple[str, ...]) -> bytes:
    planes = [np.asarray(c, t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, types, strict=True)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpacked(data: bytes, types: tuple[str, ...]) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    sizes = [np.dtype(t).itemsize for t in types]
    columns = np.split(planes.reshape(sum(sizes), -1), np.cumsum(sizes)[:-1])
    return [np.ascontiguousarray(c.T).view(t)[:, 0] for c, t in zip(columns, types, strict=True)]


def _blocks(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    parts, entries, rest = zip(*rows, strict=True)
    columns = [pa.array(parts, pa.int64()), pa.array(entries, pa.binary()), pa.array(rest, pa.binary())]
    return pa.record_batch(columns, names=["part", "entries", "rest"])


def _settled(owner: np.ndarray, key: np.ndarray, mark: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes]]:
    """A block that passes through the exchange as it is, in a part below 0."""
    return [(-1 - int(key[0]) % parts, _packed([owner, key, mark], PLACES), b"")] if len(owner) else []


def _marks(at: np.ndarray, size: np.ndarray, kind: np.ndarray | int = WHOLE) -> np.ndarray:
    """Place, size and kind of spans in one number each."""
    return at.astype(np.int64) << 8 | size.astype(np.int64) << 2 | kind


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Starts of the groups of equal keys in sorted columns."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least gram and hash of each string in the last axis of ``data``."""
    hashes, size = CODES[data], 1
    while size < 32:
        hashes = mixed(hashes[..., :-size] * FACTOR + hashes[..., size:])
        size *= 2
        if size == 16:
            least = mixed(hashes[..., : 16 - GRAM] * FACTOR + hashes[..., GRAM - 16 :])
    strings = mixed(hashes[..., : 32 - LENGTH] * FACTOR + hashes[..., LENGTH - 32 :])
    size = 1
    while size < SPAN:
        step = min(size, SPAN - size)
        least = np.minimum(least[..., :-step], least[..., step:])
        size += step
    return least, strings


def spans(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, size, least gram and hash of the bytes of each span of a text."""
    least, strings = _hashes(data)
    first = _firsts(least)
    sizes = np.diff(first, append=len(least))
    pieces = -(-sizes // SPAN)  # a gram that recurs makes a longer stretch
    whole = np.repeat(np.arange(len(first)), pieces)
    skip = (np.arange(len(whole)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SPAN
    at, sizes = first[whole] + skip, np.minimum(SPAN, sizes[whole] - skip)
    # The first and the last string of a span cover all of its bytes.
    return at, sizes, least[at], mixed(strings[at] * FACTOR + strings[at + sizes - 1]) + sizes.astype(np.uint64)


def _span_run(found: list[tuple], parts: int) -> pa.RecordBatch:
    """Blocks of spans to compare with other runs, and of spans settled here."""
    owner, key, at, size, gram, string = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((owner, string, gram))
    sorted_owner, sorted_gram = owner[order], gram[order]
    same = _firsts(sorted_gram, string[order])
    counts = np.diff(same, append=len(order))
    ends = same + counts - 1
    lead = sorted_owner == np.repeat(sorted_owner[same], counts)
    shared = np.repeat(sorted_owner[same] != sorted_owner[ends], counts)
    by_gram = _firsts(sorted_gram)
    grams = np.diff(by_gram, append=len(order))
    common = np.repeat(np.add.reduceat(lead.astype(np.int64), by_gram) > COMMON, grams)
    stands_in = np.zeros(len(order), bool)
    stands_in[by_gram] = True
    once, each = order[shared], order[common & lead]
    both = np.append(once, each)
    kind = np.repeat([WHOLE, EACH], [len(once), len(each)])
    rows = _settled(owner[both], key[both], _marks(at[both], size[both], kind), parts)
    is_common = np.zeros(len(order), bool)
    is_common[order[common]] = True
    # A common gram's one span cannot show the other documents that have it here.
    several = np.minimum.reduceat(sorted_owner, by_gram) != np.maximum.reduceat(sorted_owner, by_gram)
    has_several = np.zeros(len(order), bool)
    has_several[order] = np.repeat(several, grams) & common
    asked = np.sort(order[lead & (~common | stands_in)])  # by text, which packs well
    part = (gram[asked] % np.uint64(parts)).astype(np.int64)
    asked = asked[np.argsort(part, kind="stable")]
    part = np.sort(part)
    for own in np.split(np.arange(len(part)), _firsts(part)[1:]):
        mine = asked[own]
        names = [gram[mine] >> np.uint64(32), string[mine] >> np.uint64(32), string[mine] & np.uint64(0xFFFF)]
        columns = [*names, owner[mine], key[mine], at[mine], size[mine], is_common[mine], has_several[mine]]
        rows.append((int(part[own[0]]), _packed(columns, SPANS), b""))
    return _blocks(rows)


def _span_runs(parts: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total, piece = [], 0, RUN_BYTES // 2
        for batch in batches:
            for owner, key, text in zip(*(batch.column(n) for n in ("owner", "hash", "text")), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                # A long text is cut into pieces that overlap by a string less one byte.
                for start in range(0, len(data) - LENGTH + 1, piece):
                    at, *columns = spans(data[start : start + piece + LENGTH - 1])
                    ids = (np.full(len(at), value.as_py(), np.int64) for value in (owner, key))
                    found.append((*ids, at + start, *columns))
                    total += min(piece, len(data) - start)
                    if total >= RUN_BYTES:
                        yield _span_run(found, parts)
                        found, total = [], 0
        if found:
            yield _span_run(found, parts)

    return rows


def _worth_sorting(blocks: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans whose gram several documents have."""
    columns = zip(*(_unpacked(block["entries"], SPANS) for block in blocks), strict=True)
    gram, high, low, owner, key, at, size, common, others = (np.concatenate(column) for column in columns)
    string = high.astype(np.int64) << 16 | low
    order = np.lexsort((owner, string, gram))
    gram, string, owner, key, at, size, common, others = (
        c[order] for c in (gram, string, owner, key, at, size, common, others)
    )
    by_gram, same = _firsts(gram), _firsts(gram, string)
    grams, counts = np.diff(by_gram, append=len(gram)), np.diff(same, append=len(gram))
    lead = owner == np.repeat(owner[same], counts)
    once = np.repeat(owner[same] != owner[same + counts - 1], counts)
    several = np.minimum.reduceat(owner, by_gram) != np.maximum.reduceat(owner, by_gram)
    several |= np.logical_or.reduceat(others, by_gram)
    crowded = np.logical_or.reduceat(common, by_gram) | (grams > CROWD)
    several &= crowded | (string[by_gram] != string[by_gram + grams - 1])
    each = np.repeat(several, grams) & lead
    yield owner[once], key[once], _marks(at[once], size[once])
    yield owner[each], key[each], _marks(at[each], size[each], np.repeat(np.where(crowded, EACH, BOTH), grams)[each])


def _lengths(head: np.ndarray) -> np.ndarray:
    """Lengths of suffixes by their first byte, which they include."""
    return (head >> 2).astype(np.int64) + LENGTH


def _suffix_run(found: list[tuple], parts: int) -> pa.RecordBatch:
    """Front-coded blocks of sorted suffixes, and of repeats seen here."""
    owner, key, at, rows = (np.concatenate(column) for column in zip(*found, strict=True))
    mix = np.zeros(len(rows), np.uint64)
    for word in rows.view(np.uint64).T:
        mix = mixed(mix * FACTOR + word)
    both = rows[:, 0] & 3 == BOTH
    mix[both] = _hashes(rows[both, 1 : LENGTH + 1])[0][:, 0]
    part = (mix % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((owner, rows.view(f"S{WIDTH}")[:, 0], part))
    owner, key, at, rows, part = (c[order] for c in (owner, key, at, rows, part))
    differs = rows[1:] != rows[:-1]
    length = _lengths(rows[:, 0])
    shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), length[1:]))
    shared[_firsts(part)] = 0
    same = np.flatnonzero(shared < length)
    repeat = owner > np.repeat(owner[same], np.diff(same, append=len(owner)))
    blocks = _settled(owner[repeat], key[repeat], _marks(at[repeat], rows[repeat, 0] >> 2), parts)
    sent = np.flatnonzero(~repeat)
    for own in np.split(sent, _firsts(part[sent])[1:]):
        places = np.arange(WIDTH)
        rest = rows[own][(places >= shared[own, None]) & (places < length[own, None])]
        columns = [shared[own], rows[own, 0], owner[own], key[own], at[own]]
        blocks.append((int(part[own[0]]), _packed(columns, SUFFIXES), zstandard.ZstdCompressor(level=1).compress(rest.tobytes())))
    return _blocks(blocks)


def _suffix_runs(parts: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [], 0
        for batch in batches:
            for owner, key, text, marks in zip(*(batch.column(n) for n in ("owner", "hash", "text", "marks")), strict=True):
                mark = marks.values.to_numpy()
                each = mark[mark & 3 == EACH]
                sizes = each >> 2 & 63
                skip = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                single = _marks(np.repeat(each >> 8, sizes) + skip, np.ones(len(skip)))
                chosen = np.unique(np.append(mark[mark & 3 != EACH], single))
                data = np.append(np.frombuffer(_loose(text), np.uint8), np.zeros(WIDTH, np.uint8))
                view = np.lib.stride_tricks.sliding_window_view(data, WIDTH - 1)
                for start in range(0, len(chosen), RUN_SUFFIXES):
                    own = chosen[start : start + RUN_SUFFIXES]
                    at, size = own >> 8, own >> 2 & 63
                    suffixes = np.empty((len(at), WIDTH), np.uint8)
                    suffixes[:, 0] = own & 255
                    suffixes[:, 1:] = view[at] * (np.arange(WIDTH - 1) < size[:, None] + LENGTH - 1)
                    found.append((*(np.full(len(at), value.as_py(), np.int64) for value in (owner, key)), at, suffixes))
                    total += len(at)
                    if total >= RUN_SUFFIXES:
                        yield _suffix_run(found, parts)
                        found, total = [], 0
        if found:
            yield _suffix_run(found, parts)

    return rows


def _suffixes(block: dict) -> tuple[np.ndarray, ...]:
    """Decode a block: suffixes as rows, owners, hashes of their texts, places."""
    shared, head, *known = _unpacked(block["entries"], SUFFIXES)
    places, shared = np.arange(WIDTH), shared[:, None]
    own = places >= shared
    rows = np.zeros(own.shape, np.uint8)
    rows[own & (places < _lengths(head)[:, None])] = np.frombuffer(zstandard.ZstdDecompressor().decompress(block["rest"]), np.uint8)
    # A shared byte stands in the last row that did not share it.
    last = np.maximum.accumulate(np.where(own, np.arange(len(rows), dtype=np.int32)[:, None], 0), axis=0)
    return rows[last, places], *known


def _repeats(blocks: list[dict]) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes, and strings of spans of one gram, that a smaller owner has too."""
    rows, owner, key, at = (np.concatenate(column) for column in zip(*map(_suffixes, blocks), strict=True))
    names = rows.view(f"S{WIDTH}")[:, 0]
    order = np.argsort(names, kind="stable")  # merges the runs, which are sorted
    same = _firsts(names[order])
    least = np.minimum.reduceat(owner[order], same)
    repeated = owner[order] > np.repeat(least, np.diff(same, append=len(order)))
    repeat, left = order[repeated], order[~repeated]
    yield owner[repeat], key[repeat], _marks(at[repeat], rows[repeat, 0] >> 2)
    left = left[rows[left, 0] & 3 == BOTH]
    if len(left):
        yield _repeated_strings(owner[left], key[left], at[left], rows[left])


def _repeated_strings(owner: np.ndarray, key: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    sizes = (rows[:, 0] >> 2).astype(np.int64)
    span = np.repeat(np.arange(len(rows)), sizes)
    skip = np.arange(len(span)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    strings = np.lib.stride_tricks.sliding_window_view(rows, LENGTH, axis=1)[span, skip + 1].view(f"S{LENGTH}")[:, 0]
    order = np.argsort(strings, kind="stable")
    same = _firsts(strings[order])
    least = np.minimum.reduceat(owner[span[order]], same)
    repeat = order[owner[span[order]] > np.repeat(least, np.diff(same, append=len(order)))]
    own = span[repeat]
    return owner[own], key[own], _marks(at[own] + skip[repeat], np.ones(len(repeat)))


def _by_part(places: Callable) -> Callable:
    """Apply ``places`` to the blocks of each part; blocks come by part."""

    def batch_of(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in columns], names=["owner", "hash", "mark"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[dict] = []
        for batch in batches:
            for block in batch.to_pylist():
                if block["part"] < 0:
                    yield batch_of(_unpacked(block["entries"], PLACES))
                    continue
                if blocks and blocks[0]["part"] != block["part"]:
                    yield from map(batch_of, places(blocks))
                    blocks = []
                blocks.append(block)
        if blocks:
            yield from map(batch_of, places(blocks))

    return rows


def _exchanged(texts: DataFrame, runs: Callable, places: Callable) -> DataFrame:
    """Marks of each text that the parts of an exchange find."""
    blocks = texts.mapInArrow(runs, BLOCK).repartition("part").sortWithinPartitions("part")
    return blocks.mapInArrow(_by_part(places), PLACE).groupBy("owner", "hash").agg(F.collect_list("mark").alias("marks"))


def _tight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for an exchange."""
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = pa.array([squeeze.compress(text.as_buffer()) for text in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _loose(text: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text.as_buffer())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans_ = [], [], []
        for text, marks in zip(batch.column("text"), batch.column("marks"), strict=True):
            data = np.frombuffer(_loose(text), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if marks.is_valid:
                mark = marks.values.to_numpy()
                np.add.at(edges, mark >> 8, 1)
                np.add.at(edges, (mark >> 8) + (mark >> 2 & 63) + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans_.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans_, pa.int64())]
        yield pa.record_batch([batch.column("row"), *columns], names=["row", "kept", "n_removed", "n_spans"])


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the bytes that 50-byte strings cover which also
    start in a document with a smaller id.

    Texts are UTF-8 bytes, and strings are judged on the input.  Returns every
    row without its text, with ``kept`` (the remaining bytes, as binary),
    ``n_removed`` and ``n_spans`` (removed runs); columns of these names are
    replaced.  NULL counts as an empty text.  Rows that share an id are one
    document; rows without one come after all others and lose nothing to each
    other.  ``id_col`` must be a whole number.
    """
    owner = F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    names = [n for n in documents.columns if n not in (text_col, "kept", "n_removed", "n_spans")]
    sizes = documents.groupBy(owner.alias("owner")).agg(F.sum(F.length(text)).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    size, most = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.max("rows")).first()
    # Hashes tell the texts of one id apart; they pack badly, so are left out where ids differ.
    key = F.xxhash64(text) if most and most > 1 else F.lit(0).cast("bigint")
    rows = documents.select(
        F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"),
        owner.alias("owner"), key.alias("hash"), text.alias("text"),
    )
    worth = _exchanged(rows.where(F.length("text") >= LENGTH), _span_runs(size // SPAN_PART_BYTES + 1), _worth_sorting)
    # Both joins deal texts out alike, so Spark exchanges them once.
    tight = rows.mapInArrow(_tight, rows.schema)
    repeats = _exchanged(tight.join(worth, ["owner", "hash"]), _suffix_runs(size // PART_BYTES + 1), _repeats)
    marked = tight.join(repeats, ["owner", "hash"], "left").select("row", "text", "marks")
    kind = rows.schema["row"].dataType.simpleString()
    cut = marked.mapInArrow(_cut, f"row {kind}, kept binary, n_removed bigint, n_spans bigint")
    return cut.select("row.*", "kept", "n_removed", "n_spans")
