import random
import string

import numpy as np
import pytest

from railcast.llm import suffix_dedup
from railcast.llm.suffix_dedup import LENGTH, drop_repeated_passages


def brute(rows):
    first = {}
    order = [(float("inf") if doc is None else doc, (text or "").encode()) for doc, text in rows]
    for doc, data in order:
        for i in range(len(data) - LENGTH + 1):
            own = data[i : i + LENGTH]
            first[own] = min(doc, first.get(own, doc))
    out = []
    for doc, data in order:
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((str(doc), bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), spans))
    return sorted(out)


@pytest.mark.parametrize(("run_bytes", "run_suffixes", "common", "crowd"), [(700, 90, 1, 5), (700, 90, 64, 4096), (1 << 20, 1 << 19, 64, 9)])
def test_equals_brute_force(spark, monkeypatch, run_bytes, run_suffixes, common, crowd):
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", run_suffixes)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 5000)
    monkeypatch.setattr(suffix_dedup, "SPAN_PART_BYTES", 5000)
    # Made-up texts that share passages of 49 to 300 bytes, copies and odd ones.
    draw = random.Random(7)
    passages = ["".join(draw.choices("ab é\n", k=n)) for n in (49, 50, 51, 80, 300)] + ["x" * 120, "\0" * 60]
    rows = [(i, "".join(draw.choices("abcd ", k=60)) + draw.choice(passages) + draw.choice(passages)) for i in range(50)]
    rows += [(60, rows[3][1]), (61, None), (62, ""), (63, "short"), (None, rows[4][1]), (None, "y" * 70), (None, "y" * 70)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS part").repartition(4)
    got = drop_repeated_passages(frame)
    assert got.columns == ["doc_id", "part", "kept", "n_removed", "n_spans"]
    named = [(str(float("inf") if r.doc_id is None else r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()]
    assert sorted(named) == brute(rows)


def test_long_document_in_several_runs(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUN_BYTES", 60_000)
    # Made-up texts: the first piece of the long one has each passage of the
    # short one often, but without its last letter; a later piece has it whole.
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdefgh", k=LENGTH)) for _ in range(10)]

    def spread(parts):
        return "".join("".join(draw.choices("ijklmnop", k=20)) + part for part in parts)

    first = spread(passage[:-1] for passage in passages for _ in range(80))
    padding = "".join(draw.choices("ijklmnop", k=62_000 - len(first)))
    rows = [(1, spread(passages)), (2, first + padding + spread(passages))]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == brute(rows)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_common_phrases_are_not_worth_sorting():
    # Made-up texts that share nothing but a phrase of 18 letters.
    draw = random.Random(5)

    def own():
        return "".join(draw.choices(string.ascii_lowercase, k=60))

    texts = [f"{own()}the weather at sea{own()}".encode() for _ in range(200)]
    grams = [set(suffix_dedup.spans(np.frombuffer(text, np.uint8))[2].tolist()) for text in texts]
    assert sum(map(len, grams)) == len(set().union(*grams))


def test_ids_that_differ_and_ids_that_repeat(spark):
    # Made-up texts; with a second text of one id, hashes tell its texts apart.
    draw = random.Random(9)
    passage = "".join(draw.choices("abcdefgh", k=90))
    rows = [(i, "".join(draw.choices("ijklmnop", k=40 + i)) + passage) for i in range(1, 5)]
    for more in ([], [(3, "".join(draw.choices("ijklmnop", k=70))), (3, passage[5:70])]):
        got = drop_repeated_passages(spark.createDataFrame(rows + more, "doc_id bigint, text string")).collect()
        assert sorted((str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == brute(rows + more)
