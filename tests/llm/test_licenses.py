import itertools
import random
import re

import pytest

from railcast.llm.licenses import SIMILAR, TELLING, TEMPLATES, Scanner, bigrams, find_licenses


def marks(text):
    """Telling words of a text, and its numbers and the word license."""
    words = set(re.findall("[a-z0-9]+", text.lower()))
    return {w for w in words if w.encode() in TELLING}, {w for w in words if w.isdigit() or w == "license"}


def stretches(text, templates):
    """Best score of each licence, from every stretch of words and template."""
    pairs, found = bigrams(text.encode()), []
    for name, other, (telling, rest) in templates:
        own = []
        for start in (at for at, pair in enumerate(pairs) if pair in other):
            for end in range(start + 1, min(len(pairs), start + 2 * len(other)) + 1):
                has = set(pairs[start:end])
                shared = len(has & other)
                score = 2 * shared / (len(has) + len(other))
                if score >= SIMILAR:
                    told, others = marks(b" ".join(itertools.chain(*has)).decode())
                    if told == telling and others >= rest:
                        own.append((score, shared, start - end, name, start, end))
        found += apart(own, lambda m: m[:3])
    best = {}
    for score, _, _, name, _, _ in apart(found, lambda m: (m[1], m[0], m[3])):
        best[name] = max(score, best.get(name, 0))
    return best


def apart(found, key):
    kept = []
    for match in sorted(found, key=key, reverse=True):
        if all(match[5] <= other[4] or other[5] <= match[4] for other in kept):
            kept.append(match)
    return kept


def test_equals_a_comparison_with_every_template(spark):
    # Made-up texts around licence notices with words changed or left out.
    draw = random.Random(2)
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "word"), (5, "the " * 50_000)]
    for i in range(200):
        name, notice = draw.choice(TEMPLATES)
        words = [word if draw.random() > 0.04 else "changed" for word in notice.split()]
        words = [word.upper() if draw.random() < 0.2 else word for word in words]
        cut = draw.choice([" ", "\n"]).join(words)
        rows.append((10 + i, draw.choice(["{}", "Some text.\n{}\nMore of it.", "Title\n\n{}\n\nEnd"]).format(cut)))
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS row")).collect()
    templates = [(name, set(bigrams(text.encode())), marks(text)) for name, text in TEMPLATES]
    for (doc, text), row in zip(rows, sorted(got, key=lambda r: r.doc_id), strict=True):
        best = {}
        for passage in [*(text or "").split("\n"), *(text or "").split("\n\n"), text or ""]:
            own = set(bigrams(passage.encode()))
            found = []
            for name, other, (telling, rest) in templates if own else []:
                score = 2 * len(own & other) / (len(own) + len(other))
                has = marks(passage)
                if score >= SIMILAR and has[0] == telling and has[1] >= rest:
                    found.append((score, name))
            if found:
                score, name = max(found)
                best[name] = max(score, best.get(name, 0))
        # Stretches within these passages may match better, and others match too.
        assert set(row.licenses) >= set(best), (doc, text, row)
        assert (row.best_score or 0) >= max(best.values(), default=0)
        every = stretches(text or "", templates) if doc > 5 else {}
        assert (row.licenses, row.best_score) == (sorted(every), max(every.values(), default=None)), (doc, text)
    assert len(set(itertools.chain(*(row.licenses for row in got)))) >= 6


@pytest.mark.parametrize(
    "notice, name",
    [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License.", "GPL"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("This project is licensed under the terms of the BSD license.", None),
    ],
)
def test_tells_relatives_apart(notice, name):
    assert list(Scanner(TEMPLATES).scan(notice.encode())) == ([name] if name else [])


@pytest.mark.parametrize(
    "text",
    [
        "Some words come first. Released under the MIT License. Others follow it.",
        "/*\n * Tool\n *\n * Released under\n * the MIT License.\n *\n * More about the tool\n */",
        "// A tool.\n//\n// " + TEMPLATES[2][1].replace(", ", ",\n// ") + "\n//\n// More about the tool",
    ],
)
def test_finds_notices_within_longer_passages(text):
    assert Scanner(TEMPLATES).scan(text.encode()) == {"MIT": 1.0}


@pytest.mark.parametrize("name, notice", TEMPLATES)
def test_every_template_has_its_own_name(name, notice):
    assert Scanner(TEMPLATES).scan(notice.encode()) == {name: 1.0}
