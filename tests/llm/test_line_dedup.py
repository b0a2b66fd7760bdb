import random
import re
from collections import defaultdict

import pytest

from railcast.llm.line_dedup import drop_shared_lines

STRIP = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(STRIP))


def brute(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < 20 or len(holders[key(line)]) < 3
            or doc == max(holders[key(line)], key=lambda d: (d is not None, d or 0))
        ]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batches, fanout", [(1, 3), (7, 2), (4, 3)])
def test_equals_brute_force(spark, batches, fanout):
    # Made-up lines: shared ones, near misses in case, space and length.
    pool = [f"shared line of text number {i}" for i in range(12)]
    pool += ["Été à la plage encore une", "x" * 19, "y" * 20, "é" * 19, "é" * 20, "", " "]
    draw = random.Random(5)
    rows = [(None, None), (None, pool[0]), (9, ""), (9, pool[1])]
    for doc in range(60):
        lines = [draw.choice(pool) for _ in range(draw.randrange(8))]
        lines = [f" {line.upper()}\t" if line.isascii() and draw.random() < 0.3 else line for line in lines]
        rows.append((doc, "\n".join([*lines, f"only document {doc} has this line"])))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'a' AS n_lines", "1 AS high")
    got = drop_shared_lines(frame, batches=batches, fanout=fanout)
    assert got.columns == ["doc_id", "text", "high", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect()), key=repr) == brute(rows)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
