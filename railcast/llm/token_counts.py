"""Token counts under a unigram vocabulary, without tokenising every word.

A word's best segmentation is the sequence of pieces with the highest sum of
scores.  It is found from left to right: the best score up to a character
depends only on the characters before it.  Words with a common beginning thus
share that part of the work.  The distinct words of a batch are inserted in a
trie, which sorted order walks depth-first; forward scores are computed once
per trie node, and each word's end stores its count of pieces.  Documents then
add up the counts of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for the white space before a word.
SPACE = "▁"
#: Distinct words whose counts a task remembers from batch to batch.
REMEMBERED = 500_000


class Pieces(NamedTuple):
    """Scores of a vocabulary, and the score of a character outside it, which
    is written as one token for each of its UTF-8 bytes."""

    scores: dict[str, float]
    unknown: float
    longest: int


def make_pieces(scores: dict[str, float]) -> Pieces:
    return Pieces(scores, min(scores.values()) - 10, max(map(len, scores)))


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece vocabulary from a file of the driver.

    A unigram model stores log-probabilities.  A BPE model stores the negative
    rank of each piece instead, which is turned into a log-probability by
    Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i))]
    scores = [model.GetScore(i) for i in ids]
    if all(score == int(score) for score in scores):
        scores = [-log(2 - score) for score in scores]
    return make_pieces({model.IdToPiece(i): score for i, score in zip(ids, scores, strict=True)})


def count_pieces(words: list[str], pieces: Pieces) -> dict[str, int]:
    """Pieces in the best segmentation of each word, a space before it."""
    scores, unknown, longest = pieces
    counts: dict[str, int] = {}
    last = ""
    best, used = [0.0], [0]  # by characters read, along the path in the trie
    for word in sorted(words):
        path = SPACE + word
        shared = len(commonprefix((path, last)))
        del best[shared + 1 :], used[shared + 1 :]
        for end in range(shared + 1, len(path) + 1):
            # A character outside the vocabulary can always be spelled out.
            top = best[end - 1] + unknown
            count = used[end - 1] + len(path[end - 1].encode("utf-8", "replace"))
            for start in range(max(0, end - longest), end):
                score = scores.get(path[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, used[start] + 1
            best.append(top)
            used.append(count)
        counts[word] = used[len(path)]
        last = path
    return counts


def _counts(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = shared.value, {}
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            new = set()
            for text in texts:
                new.update(text.split())
            if len(known) > REMEMBERED:
                known = {}
            known |= count_pieces([word for word in new if word not in known], pieces)
            tokens = [sum(map(known.__getitem__, text.split())) for text in texts]
            yield pa.record_batch([batch.column("row"), pa.array(tokens, pa.int64())], names=["row", "n_tokens"])

    return rows


def count_tokens(documents: DataFrame, pieces: Pieces, text_col: str = "text") -> DataFrame:
    """``documents`` without their texts and with the column ``n_tokens``.

    Words are separated by white space, and each begins with one space.  A
    NULL or blank text has no tokens.  Every row is counted for itself; an
    existing column ``n_tokens`` is replaced.
    """
    names = [name for name in documents.columns if name not in (text_col, "n_tokens")]
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"), F.col(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    counted = rows.mapInArrow(_counts(shared), f"row {rows.schema['row'].dataType.simpleString()}, n_tokens bigint")
    return counted.select("row.*", "n_tokens")
