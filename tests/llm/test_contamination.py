import random
import re

import numpy as np
import pytest

from railcast.llm import words
from railcast.llm.contamination import drop_contaminated, find_passages, is_contaminated


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items):
    doc, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == own[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(doc), len(hit), sorted(found - {None})


def test_equals_brute_force(spark):
    # Made-up passages over few words, so that shingles repeat by chance.
    draw = random.Random(3)
    vocabulary = ["the", "of", "Été", "x1", "river", "stone", "and"]

    def speak(n):
        return " ".join(draw.choice(vocabulary) for _ in range(n))

    items = [(str(i), speak(n)) for i, n in enumerate([13, 14, 30, 60, 12, 40, 40])]
    items += [("7", items[3][1].upper()), ("8", ""), ("9", None), ("10", "one-word"), ("11", "Pair."), (None, speak(20))]
    documents = [(None, None), (1, ""), (1, "the"), (2, "..."), (2, "pair of")]
    for i in range(40):
        passage = draw.choice(items)[1] or ""
        cut = passage.split()[draw.randrange(3) :]
        documents.append((i, f"{speak(draw.randrange(30))}, {' -- '.join(cut)}\n{speak(draw.randrange(60))}"))
    documents.append((99, items[2][1] * 2 + speak(3000) + items[3][1]))
    documents += documents[-3:]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string").selectExpr("*", "1 AS near")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_passages(frame, benchmark).withColumn("dirty", is_contaminated()).collect()
    expected = sorted((repr(d), *brute(t, items)) for d, t in documents)
    assert sorted((repr(r.doc_id), r.n_words, r.n_hit, r.items) for r in got) == expected
    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns and clean.count() == sum(not r.dirty for r in got)


@pytest.mark.parametrize("texts, items", [([], [("1", "a b c")]), ([(1, "a b c")], [])])
def test_empty_tables(spark, texts, items):
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = find_passages(documents, spark.createDataFrame(items, "item_id string, text string"))
    assert [r.n_hit for r in found.collect()] == [0] * len(texts)


def test_long_texts_hash_as_short_ones(monkeypatch):
    text = ("ab cde  " + "f" * 50 + " gh\ti" * 9).encode()
    whole = words.word_hashes(text)
    assert len(whole) == len(text.split())
    for piece in (1, 3, 7, 64):
        monkeypatch.setattr(words, "PIECE", piece)
        assert np.array_equal(words.word_hashes(text), whole)
