import random
from collections import defaultdict

import pytest

from railcast.llm import mixing


def plain_targets(sizes):
    """Share by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            out[s] = 2.0 * sizes[s] if full else rate * weight[s]
            left -= out[s]
        open_ -= full or open_
    return out


@pytest.mark.parametrize("block", [7, 8192])
def test_sources_meet_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    # Made-up documents: one large source, small ones, empty texts, no source.
    draw = random.Random(8)
    rows = [(i, "w " * draw.randrange(60), draw.choice(["a", "a", "a", "b", "c", "d", "é", None])) for i in range(900)]
    rows += [(901, None, "b"), (902, "", "empty"), (None, "x y", "c"), (None, "z", "c"), (5, rows[5][1], rows[5][2])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    got = mixing.copies(frame).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 2
    assert len(got) == len(rows) and sum(sizes.values()) == sum(len((t or "").split()) for _, t, _ in rows)
    expected = plain_targets(sizes)
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(expected[row.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 60
    again = mixing.copies(frame.repartition(3)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    mixed = mixing.mix(frame.withColumn("copies", frame.doc_id))
    assert mixed.columns == ["doc_id", "text", "source", "copies"]
    assert mixed.count() == sum(row.copies for row in got)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.copies(frame).count() == 0 and mixing.mix(frame).count() == 0


@pytest.mark.parametrize("block", [2, 8192])
def test_documents_are_taken_by_their_chances(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    chances = {10: 0.5, 9: 0.5, 8: 0.2, 7: 0.8, 3: 0.35}
    sizes = [10, 9, 9, 9, 8, 7, 3]
    trials = 900
    rows = [(trial * 10 + i, f"s{trial}", size, chances[size], 0.0, False) for trial in range(trials) for i, size in enumerate(sizes)]
    schema = mixing.UNITS.format(id="bigint")
    taken = defaultdict(float)
    for row in mixing._decide(spark.createDataFrame(rows, schema), schema).collect():
        assert row.chance in (0.0, 1.0)
        taken[row.id % 10] += row.chance / trials
    for i, size in enumerate(sizes):
        assert taken[i] == pytest.approx(chances[size], abs=0.07), (i, size)
