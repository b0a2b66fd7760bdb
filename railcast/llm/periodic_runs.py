"""Periodic runs of words in documents, found by recursive frequency splitting.

A run is a stretch in which the same few words come again and again: words a
period apart are equal, for at least :data:`REPEATS` periods and
:data:`SHORTEST` words.  Looped generator output and broken page templates look
like this.

Each word of a run comes at least :data:`REPEATS` times within it.  So a word
that is rarer than that in a text lies in no run, and splits the text there.  In
the shorter segments more words are too rare, and split them again, until all
words of a segment are common enough.  Little of an ordinary text is left then.

The segments that are left are scanned lag by lag.  A run of period ``q`` covers
several multiples of ``q``, so only words at those places are compared first, and
only places where they agree are looked at closely.  All lags of a segment of
``n`` words cost about ``n log n`` comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
#: Places within two periods that are compared before a whole run is measured.
PROBES = 8
#: Words that a run is extended by at once, at first.
STEP = 64
#: Bytes of text that one batch of results holds, unless one text is longer.
BATCH_BYTES = 1 << 24

RUN = "struct<start:bigint,length:bigint,period:bigint>"

Run = tuple[int, int, int]


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches ``(start, stop)`` in which every word is common enough."""
    waiting = [(0, len(words))]
    while waiting:
        start, stop = waiting.pop()
        _, word, counts = np.unique(words[start:stop], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[word] < REPEATS)
        if not len(rare):
            if stop - start >= SHORTEST:
                yield start, stop
            continue
        edges = np.concatenate([[start - 1], rare + start, [stop]])
        long_ = np.flatnonzero(np.diff(edges) > SHORTEST)
        waiting += zip((edges[long_] + 1).tolist(), edges[long_ + 1].tolist(), strict=True)


def _agreeing(words: np.ndarray, lag: int, at: int, step: int) -> int:
    """The furthest place from ``at``, forwards or backwards, up to which all
    words equal those ``lag`` further on."""
    size, last = STEP, len(words) - lag
    while True:
        if step > 0:
            stop = min(last, at + size)
            differ = np.flatnonzero(words[at:stop] != words[at + lag : stop + lag])
            if len(differ) or stop == last:
                return at + int(differ[0]) if len(differ) else last
            at = stop
        else:
            start = max(0, at - size)
            differ = np.flatnonzero(words[start:at] != words[start + lag : at + lag])
            if len(differ) or start == 0:
                return start + int(differ[-1]) + 1 if len(differ) else 0
            at = start
        size *= 2


def scan(words: np.ndarray) -> list[Run]:
    """All runs of a segment, by period."""
    found: list[Run] = []
    longest: list[Run] = []  # those that longer periods could still fit into
    for lag in range(1, len(words) // REPEATS + 1):
        sampled = words[::lag]
        same = sampled[1:] == sampled[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if not len(hits):
            continue
        for probe in range(1, PROBES):
            place = hits + 2 * lag * probe // PROBES
            hits = hits[words[place] == words[place + lag]]
        # A stretch that a divisor of the lag repeats has that smaller period.
        longest = [run for run in longest if run[1] >= REPEATS * lag]
        for start, length, period in longest:
            if len(hits) and lag % period == 0:
                hits = hits[(hits < start) | (hits + 3 * lag >= start + length)]
        done = 0
        for hit in hits.tolist():
            if hit < done:
                continue
            done = _agreeing(words, lag, hit, 1)
            if done <= hit + 2 * lag:
                done = hit  # the samples agree, but not what lies between them
                continue
            start = _agreeing(words, lag, hit, -1)
            length = done + lag - start
            if length >= max(SHORTEST, REPEATS * lag):
                found.append((start, length, lag))
                longest.append((start, length, lag))
    return found


def runs_of(words: np.ndarray) -> list[Run]:
    """Runs ``(start, length, period)`` of a text's word numbers, by start and period."""
    found = []
    for start, stop in segments(words):
        found += [(start + at, length, period) for at, length, period in scan(words[start:stop])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equal ones the first, then the shortest period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those after the first period of a run."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def rows(ids: pa.Array, results: list[tuple]) -> pa.RecordBatch:
        runs, best, texts = zip(*results, strict=True)
        named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
        first = [dict(zip(("start", "length", "period"), r, strict=True)) if r else None for r in best]
        columns = [pa.array(named, pa.list_(run)), pa.array(first, run), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.record_batch([ids, *columns], names=["id", "runs", "strongest", "collapsed"])

    for batch in batches:
        results, size, first = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
            runs = runs_of(coded)
            results.append((runs, strongest(runs), _collapsed(words, runs)))
            size += len(results[-1][2])
            if size >= BATCH_BYTES or i + 1 == batch.num_rows:
                yield rows(batch.column("id").slice(first, len(results)), results)
                results, size, first = [], 0, i + 1


def find_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of words in every document, and its text without them.

    Words lie between ASCII white space and are numbered from 0; equal words
    have equal bytes.  Returns for every row ``id_col``, ``runs`` (structs of
    ``start``, ``length`` and smallest ``period`` in words, by start and period),
    ``strongest`` (the run with the most periods; NULL without runs) and
    ``collapsed`` (the words joined by one space, without those after the first
    period of a run).

    NULL, empty and blank texts have no runs and an empty ``collapsed``.
    Repeated rows are each reported; other columns are not looked at.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_found, f"id {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")
    return found.withColumnRenamed("id", id_col)
