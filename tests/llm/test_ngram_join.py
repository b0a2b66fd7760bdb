import random
import re

import numpy as np
import pytest

from railcast.llm import ngram_join
from railcast.llm.ngram_join import possible_pairs, signature, similar_groups


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def similar(a, b):
    return bool(a & b) and 100 * len(a & b) >= 80 * len(a | b)


def brute(rows, width):
    sets = {doc: shingles(text, width) for doc, text in rows}
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and similar(sets[a], sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return sorted((doc, len(own), top(doc)) for doc, own in sets.items())


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("width", "block"), [(5, 4096), (5, 8), (1, 16)])
def test_equals_brute_force(spark, monkeypatch, width, block):
    # Made-up texts: edited copies, chains, a passage that many share, odd texts.
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    draw = random.Random(width + block)
    base = [f"w{draw.randrange(900)}" for _ in range(200)]
    texts = [" ".join(edited(draw, base, draw.randrange(7))) for _ in range(100)]
    chain = base[::-1]
    for _ in range(14):
        chain = edited(draw, chain, 3)
        texts += ["\n".join(chain)] * draw.randrange(1, 3)
    passage = [f"p{i}" for i in range(40)]
    texts += [" ".join(passage + [f"u{draw.randrange(900)}" for _ in range(draw.randrange(60))]) for _ in range(80)]
    texts += [None, "", " \t", "one", "ONE ", "one two", "one two three", "é", "É", "a b c d e f g h"]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS key")
    got = similar_groups(frame, width=width).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows, width)


def test_text_ids_rows_without_an_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), ("x4", "a b c d e f"), ("x4", "a b c d e f"), ("x1", "A b c d e f"), (None, "z"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id string, text string")
    got = sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in similar_groups(frame).collect())
    assert got == [
        ("'x1'", 2, "'x1'"), ("'x4'", 2, "'x1'"), ("'x4'", 2, "'x1'"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "'x1'"),
    ]
    assert similar_groups(frame.limit(0)).count() == 0


def test_tiles_lose_no_similar_pair(monkeypatch):
    monkeypatch.setattr(ngram_join, "COMPARED", 64)
    draw = np.random.default_rng(1)
    sets = []
    for size in (1, 2, 5, 60, 70, 127, 128, 130, 500, 600):
        base = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        sets += [np.unique(np.append(base[draw.random(size) > 0.03], draw.integers(0, 1 << 63, size // 40, dtype=np.uint64))) for _ in range(9)]
    sets.sort(key=len)
    found = set(zip(*(x.tolist() for x in possible_pairs(np.array([len(s) for s in sets]), [signature(s) for s in sets], np.arange(len(sets)))), strict=True))
    true = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if similar(set(sets[i].tolist()), set(sets[j].tolist()))}
    assert true <= found
    assert len(true) > 100 and len(found) < 3 * len(true)
