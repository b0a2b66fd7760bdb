"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts are confirmed as toxic, and nearly none as harmless, so a linear
classifier is trained with the non-negative risk estimator for positive and
unlabelled data (Kiryo et al., 2017).  Unlabelled texts count as harmless, and
the share of toxic ones among them, known as the class prior, is subtracted
with the help of the confirmed ones:

    prior * R(toxic as toxic) + max(0, R(unlabelled as harmless) - prior * R(toxic as harmless))

When the second part falls below zero, the model has begun to memorise
unlabelled texts, and its step is taken in the other direction.

Features are the words of a text and their first letters, hashed, each counted
once.  The model is trained with numpy on a bounded sample; scoring runs over
whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.words import ALPHANUMERIC, prefix_hashes, word_hashes

#: Texts that the model is trained on, at most.
TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 6000

SLOTS = 1 << 20
#: Bytes of word beginnings, which catch inflected and compound forms.
PREFIXES = (4, 5, 6)
FEATURES = 4096
STEPS = 400
RATE = 0.05
SHRINK = 1e-4


class Model(NamedTuple):
    """Weight of each feature slot; ``bias`` alone scores an empty text."""

    weights: np.ndarray
    bias: float


def features(text: bytes | None) -> np.ndarray:
    """Slots of the words of a text and of their beginnings, with repeats."""
    hashes = np.concatenate([word_hashes(text, ALPHANUMERIC), prefix_hashes(text, ALPHANUMERIC, PREFIXES)])
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [np.unique(features(text)).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.record_batch([pa.array(slots, pa.binary())], names=["slots"])


def _sample(documents: DataFrame, ids: DataFrame, most: int) -> list[np.ndarray]:
    """Features of at most ``most`` of the texts with these ids, the same ones
    in every run."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The sample's size bounds the broadcast table.
    texts = documents.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(_features, "slots binary").limit(2 * most).collect()
    return [np.frombuffer(row.slots, np.int32) for row in rows]


def _telling(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Slots that are much more frequent in toxic than in unlabelled texts."""
    in_toxic = np.bincount(np.concatenate(toxic), minlength=SLOTS) / len(toxic)
    everywhere = np.bincount(np.concatenate(unlabelled), minlength=SLOTS) / len(unlabelled)
    noise = np.sqrt((everywhere + 1 / len(unlabelled)) / len(toxic))
    surprise = (in_toxic - everywhere) / noise
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    return best[surprise[best] > 4]


def _sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=count)


def _chance(margin: np.ndarray) -> np.ndarray:
    """The logistic function, exact at both ends."""
    return (1 + np.tanh(margin / 2)) / 2


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Train on the features of toxic and of unlabelled texts."""
    weights = np.zeros(SLOTS, np.float32)
    if not toxic or not unlabelled or not prior:
        return Model(weights, -np.inf)
    chosen = _telling(toxic, unlabelled)
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    texts = [*toxic, *unlabelled]
    rows = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    columns = place[np.concatenate(texts)]
    rows, columns = rows[columns >= 0], columns[columns >= 0]

    n = len(toxic)
    share_toxic = np.where(np.arange(len(texts)) < n, prior / n, 0.0)
    share_rest = np.where(np.arange(len(texts)) < n, 0.0, 1 / len(unlabelled))
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = np.log(prior / (1 - prior)) if prior < 1 else 0.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        margin = theta[-1] + _sums(theta[columns], rows, len(texts))
        chance = _chance(margin)
        # The logistic losses and their slopes by the margin.
        rest = np.logaddexp(0, margin) @ (share_rest - share_toxic)
        slope = chance * (share_rest - share_toxic)
        slope = slope + (chance - 1) * share_toxic if rest >= 0 else -slope
        gradient = np.append(_sums(slope[rows], columns, len(chosen)), slope.sum())
        gradient[:-1] += SHRINK * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = theta[:-1]
    return Model(weights, float(theta[-1]))


def train(
    documents: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE, unlabelled_sample: int = UNLABELLED_SAMPLE
) -> Model:
    """Learn from ``documents`` (``doc_id``, ``text``) and ``labels``
    (``doc_id``, ``toxic``).

    The class prior is the share of toxic rows among all labels.  The texts
    are at most ``toxic_sample`` labelled toxic and ``unlabelled_sample`` of
    all documents, whose labels are not looked at.  Labels that are NULL or
    have no document are passed over.  Without a toxic text every score is 0.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = _sample(documents, labels.where("toxic = 1"), toxic_sample)
    return fit(toxic, _sample(documents, documents, unlabelled_sample), prior)


def _scores(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            margins = []
            for text in batch.column("text").to_pylist():
                slots = features(text)
                slots = np.unique(slots[weights[slots] != 0])
                margins.append(bias + float(weights[slots].sum()))
            scores = _chance(np.array(margins, float))
            yield pa.record_batch([batch.column("row"), pa.array(scores)], names=["row", "score"])

    return rows


def score(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``documents`` with the column ``score``, from 0 to 1, higher if toxic.

    Whole texts are scored, each row for itself; a NULL text scores as an
    empty one.  An existing column ``score`` is replaced; the texts themselves
    are left out of the result.
    """
    names = [name for name in documents.columns if name not in (text_col, "score")]
    row = F.struct(*(F.col(f"`{name}`") for name in names)).alias("row")
    rows = documents.select(row, F.col(text_col).cast("binary").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    scored = rows.mapInArrow(_scores(shared), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select("row.*", "score")
