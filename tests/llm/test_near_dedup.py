import random
import re

import pytest

from railcast.llm.near_dedup import drop_near_duplicates, near_groups


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute(rows, width):
    sets = {doc: shingles(text, width) for doc, text in rows}
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return sorted((doc, len(own), top(doc), top(doc) == doc) for doc, own in sets.items())


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.mark.parametrize("width", [2, 5])
def test_equals_brute_force(spark, width):
    # Made-up texts: a large group of edited copies, chains, copies, odd texts.
    draw = random.Random(width)
    base = [f"w{draw.randrange(400)}" for _ in range(150)]
    texts = [" ".join(edited(draw, base, draw.randrange(12))) for _ in range(120)]
    chain = base[::-1]
    for _ in range(12):
        chain = edited(draw, chain, 3)
        texts += ["\n".join(chain)] * draw.randrange(1, 3)
    texts += [" ".join(f"u{draw.randrange(900)}" for _ in range(40)) for _ in range(60)]
    texts += [None, "", " \t", "one", "ONE ", "one two", "one two three", "é", "É"]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS key")
    got = near_groups(frame, width=width).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == brute(rows, width)
    left = drop_near_duplicates(frame, width=width)
    assert left.columns == frame.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_rows_without_an_id_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "z"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = drop_near_duplicates(frame).collect()
    assert sorted((repr(r.doc_id), repr(r.text)) for r in kept) == [
        ("4", "'a b c d e f'"), ("4", "'a b c d e f'"), ("None", "'z'"), ("None", "None"),
    ]
    assert near_groups(frame.limit(0)).count() == 0
