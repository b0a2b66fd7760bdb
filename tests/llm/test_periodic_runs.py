import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm.periodic_runs import find_runs, runs_of


def brute(words):
    """Every maximal stretch with its smallest period, by trying all of them."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9)), max_size=12))
def test_equals_brute_force(parts):
    words = [w for part, times in parts for w in part * times]
    assert runs_of(np.array(words, np.int64)) == brute(words)


def test_long_texts():
    draw = random.Random(3)
    loop = [draw.randrange(10**6) for _ in range(5000)]
    assert runs_of(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert runs_of(np.array([7, 8, *loop * 9, 9], np.int64)) == [(2, 45_000, 5000)]
    few = [draw.randrange(3) for _ in range(3000)]
    assert runs_of(np.array(few, np.int64)) == brute(few)


def test_rows(spark):
    # Made-up texts with loops in them.
    texts = ["so " + "la la\n" * 3 + "end", "a b c " * 4 + "d", "x y " * 3, None, "", " \t", "a b c " * 4 + "d", "É " * 6]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, id string")
    got = {r.doc_id: r for r in find_runs(frame).collect()}
    runs = {i: [tuple(run) for run in r.runs] for i, r in got.items()}
    assert runs == {0: [(1, 6, 1)], 1: [(0, 12, 3)], 2: [], 3: [], 4: [], 5: [], 6: [(0, 12, 3)], 7: [(0, 6, 1)]}
    assert [got[i].collapsed for i in range(8)] == ["so la end", "a b c d", "x y x y x y", "", "", "", "a b c d", "É"]
    assert tuple(got[0].strongest) == (1, 6, 1) and got[2].strongest is None
    assert find_runs(frame.limit(0)).count() == 0
