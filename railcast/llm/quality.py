"""Rule-based document quality: a table of thresholds compiled into one
projection of built-in Spark expressions.

Every measure is a column expression over the text, so a document is judged
in a single pass over its row, inside the JVM, without a shuffle.  The rules
are data: change :data:`RULES` (or pass another table) and the projection
changes with them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One or more ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

#: Words of a repeated passage.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "was", "on", "are", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "im", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "du", "que", "dans", "pour", "qui",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "no", "es",
)


class Rule(NamedTuple):
    """Bounds, both included, on a ratio of two measures; ``None`` is open.

    The rule is checked only in documents of at least ``from_words`` words,
    as a ratio says little about a few words.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None
    from_words: int = MIN_WORDS


#: A document is kept when every ratio lies within its bounds.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.01, None, from_words=100),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluating ``value`` once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the given ascending positions."""

    def until_next(start: Column, i: Column) -> Column:
        return F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))

    return F.aggregate(F.transform(starts, until_next), F.lit(0), lambda total, n: total + n)


def _repeated_positions(keys: Column) -> Column:
    """Ascending positions of the keys that occur at least twice."""

    def in_order(pairs: Column) -> Column:
        def has_twin(pair: Column, i: Column) -> Column:
            key = pair["key"]
            before = F.when(i > 0, F.get(pairs, i - 1)["key"] == key)
            return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(pairs, i + 1)["key"] == key, F.lit(False))

        return F.sort_array(F.transform(F.filter(pairs, has_twin), lambda pair: pair["at"]))

    pairs = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
    return _let(F.sort_array(pairs), in_order)


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hashes.  Most texts repeat none, which a
    hash set of the keys shows; only the others sort their windows.
    """

    def from_hashes(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))
        )

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(_repeated_positions(keys), _covered)
        )

    keys = _let(F.transform(words, lambda word: F.xxhash64(word)), from_hashes)
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_let(keys, count))


def measures(text: Column) -> Column:
    """Struct of the counts that rules compare, as BIGINT; zeros for NULL."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def over_words(words: Column) -> Column:
        def over_lines(lines: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")),
                "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))),
                "n_lines": F.size(lines),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _repeated_words(words),
            }
            return F.struct(*(value.cast("bigint").alias(name) for name, value in counts.items()))

        return _let(lines, over_lines)

    return _let(words, over_words)


def verdict(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True when the measured document breaks no rule."""
    passed = F.lit(True)
    for rule in rules:
        value, per = measured[rule.numerator], measured[rule.denominator]
        fits = F.lit(True)
        if rule.low is not None:
            fits &= value >= per * rule.low
        if rule.high is not None:
            fits &= value <= per * rule.high
        passed &= (measured["n_words"] < rule.from_words) | fits
    return passed


def with_quality(
    documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, column: str = "quality"
) -> DataFrame:
    """``documents`` with one more column: the struct of measures, plus
    ``base_failed`` and ``kept``.

    ``base_failed`` marks documents of fewer than ten words and those of
    which more than a fifth of the words lies in repeated five-word
    passages; such a document is never kept.  A NULL or empty text has no
    words and fails.  All rows and columns stay, repeated rows included; an
    existing column of the name given in ``column`` is replaced.
    """

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > m["n_words"] * MAX_REPEATED_SHARE)
        names = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(m[name].alias(name) for name in names),
            failed.alias("base_failed"),
            (~failed & verdict(m, rules)).alias("kept"),
        )

    return documents.withColumn(column, _let(measures(F.col(text)), judge))
