import re

from railcast.llm.quality import with_quality

#: Made-up texts for this test, odd ones among them.
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j k l m",
    "one two three four five one two three four five six seven eight nine ten eleven",
    "x x x x x x x", "x x x x x", "same line\nsame line\n\n\n same line\nother",
    "### $$$ %%% a|b <c> d e f g h", "café naïve \U0001f600 　 und der die\x0b das\x0cend\rof",
    "the quick brown fox jumps over the lazy dog and runs to the hill in the sun",
    " ".join(f"word{i % 37}" for i in range(500)),
    " ".join(f"word{i}" for i in range(30000)) + " word1 word2 word3 word4 word5 word6",
]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered)


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] * 2
    got = with_quality(spark.createDataFrame(rows, "id int, text string, quality string")).collect()
    assert len(got) == len(rows)
    for row in got:
        q = row.quality
        n_words, *rest = expected = counts(row.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected, row.id
        assert q.base_failed == (n_words < 10 or 100 * rest[-1] > 20 * n_words)
        assert not (q.base_failed and q.kept)


def test_plain_prose_stays_and_junk_goes(spark):
    prose = "the quick brown fox jumps over the lazy dog and runs to the hill in the sun"
    junk = " ".join(f"w{i}$$$" for i in range(40))
    rows = with_quality(spark.createDataFrame([(prose,), (junk,)], "text string")).collect()
    assert [row.quality.kept for row in rows] == [True, False]


def test_empty_table(spark):
    assert with_quality(spark.createDataFrame([], "text string")).count() == 0
