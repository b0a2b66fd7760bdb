"""Licence notices in documents, compared with templates by Dice coefficient.

A passage is any stretch of a text's words, in lower case and without
punctuation, so a notice may stand within a sentence or be spread over the lines
of a code comment.  It matches a template when their sets of word bigrams have a
Dice coefficient of at least 0.8 and it has the words that tell the licence from
its relatives, such as the version.  Where matches overlap, the one that shares
most bigrams with its template counts.

A match shares at least two thirds of its template's bigrams.  So it has one of
any third of them, and a text with none of these for any template, as most are,
needs no further look.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILAR = 0.8

#: Names, kinds and versions of the GNU licences.
GNU = (
    ("GPL", "General", ("2.0", "3.0")),
    ("LGPL", "Lesser General", ("2.1", "3.0")),
    ("LGPL", "Library General", ("2.0",)),
    ("AGPL", "Affero General", ("3.0",)),
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu() -> Iterator[tuple[str, str]]:
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    for name, kind, versions in GNU:
        yield name, f"This work is licensed under the GNU {kind} Public License."
        for version in versions:
            own, number = f"{name}-{version}", version.removesuffix(".0")
            yield own, f"This work is licensed under the GNU {kind} Public License, version {number}."
            yield own, f"{program} {kind} Public License version {number} as published by the Free Software Foundation."
            yield own, (
                f"{program} {kind} Public License as published by the Free Software Foundation, either version {number} "
                "of the License, or (at your option) any later version."
            )


def _creative_commons() -> Iterator[tuple[str, str]]:
    for code, kind in CREATIVE_COMMONS.items():
        spaced = kind.replace("NonC", "Non-C").replace("ShareA", "Share-A").replace("NoD", "No-D")
        spellings = {kind, kind.replace("Derivatives", "Derivs"), spaced, spaced.replace("Derivatives", "Derivs")}
        for version, area in CREATIVE_COMMONS_VERSIONS.items():
            name = f"CC-{code}-{version}"
            yield name, f"Licensed under CC {code} {version}."
            for spelling in sorted(spellings):
                yield name, f"This work is licensed under a Creative Commons {spelling} {version} {area} License."


#: Notices and characteristic paragraphs of common licences.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *_gnu(),
    *_creative_commons(),
)

#: Words that set a licence apart from its relatives.  A passage must have those
#: of its template, and no others.
TELLING = frozenset(
    b"mit apache bsd mozilla gnu general lesser affero nc nd sa non noncommercial share sharealike noderivatives noderivs".split()
)

#: Lower case for A-Z, a space for everything in ASCII that is no letter or digit.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def bigrams(passage: bytes) -> list[tuple[bytes, bytes]]:
    words = passage.translate(PLAIN).split()
    return list(zip(words, words[1:], strict=False))


class Match(NamedTuple):
    """A stretch of bigrams that matches a template."""

    score: float
    shared: int
    name: str
    start: int
    end: int


def apart(matches: Iterable[Match], size: int, key: Callable) -> Iterator[Match]:
    """The best matches by ``key`` that do not overlap better ones."""
    taken = bytearray(size)
    for match in sorted(matches, key=key, reverse=True):
        if taken.find(1, match.start, match.end) < 0:
            taken[match.start : match.end] = b"\1" * (match.end - match.start)
            yield match


def needed(pairs: set[tuple[bytes, bytes]]) -> set[bytes]:
    """Words of a template that a passage must have: telling ones, numbers and
    the word license."""
    return {word for pair in pairs for word in pair if word in TELLING or word.isdigit() or word == b"license"}


def names_same(pairs: set[tuple[bytes, bytes]], need: set[bytes]) -> bool:
    """Whether a passage names the licence whose template needs ``need``."""
    words = {word for pair in pairs for word in pair}
    return need <= words and words & TELLING <= need


class Scanner:
    """Templates by bigrams of which every match has at least one."""

    def __init__(self, templates: Sequence[tuple[str, str]], similar: float = SIMILAR) -> None:
        self.similar = similar
        self.templates = []
        self.by_pair = defaultdict(set)
        for number, (name, text) in enumerate(templates):
            own = set(bigrams(text.encode()))
            self.templates.append((name, own, needed(own)))
            # Long words are rare, so few other texts have their bigrams.
            rare = sorted(own, key=lambda pair: (len(pair[0]) + len(pair[1]), pair), reverse=True)
            # A match shares at least similar / (2 - similar) of the template.
            for pair in rare[: int(len(own) * (2 - 2 * similar) / (2 - similar) + 1e-9) + 1]:
                self.by_pair[pair].add(number)

    def matches(self, pairs: list, starts: list[int], template: tuple[str, set, set]) -> Iterator[Match]:
        """The best match from each of ``starts``, where the template's bigrams are."""
        name, own, need = template
        most = len(own) * (2 - self.similar) / self.similar + 1e-9
        for start in starts:
            found, shared, best = set(), 0, None
            for end in range(start, len(pairs)):
                pair = pairs[end]
                if pair in found:
                    if pair == pairs[start]:
                        break  # from here on, the next start gives the same sets
                    continue
                found.add(pair)
                if len(found) > most:
                    break
                shared += pair in own
                score = 2 * shared / (len(found) + len(own))
                if score >= self.similar and (not best or score >= best.score) and names_same(found, need):
                    best = Match(score, shared, name, start, end + 1)
            if best:
                yield best

    def scan(self, text: bytes) -> dict[str, float]:
        """Best score of each licence over the passages of a text."""
        pairs = bigrams(text)
        if self.by_pair.keys().isdisjoint(pairs):
            return {}
        places = defaultdict(list)
        for at, pair in enumerate(pairs):
            places[pair].append(at)
        found = []
        for number in set().union(*(self.by_pair[pair] for pair in self.by_pair.keys() & places.keys())):
            template = self.templates[number]
            own = template[1]
            if len(own & places.keys()) * (2 - self.similar) >= len(own) * self.similar - 1e-9:
                starts = sorted(at for pair in own & places.keys() for at in places[pair])
                found += apart(self.matches(pairs, starts, template), len(pairs), lambda m: (m.score, m.shared))
        best: dict[str, float] = {}
        for match in apart(found, len(pairs), lambda m: (m.shared, m.score, m.name)):
            best[match.name] = max(match.score, best.get(match.name, 0.0))
        return best


def _scans(templates: Sequence[tuple[str, str]], similar: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, similar)
        for batch in batches:
            found = [scanner.scan(text or b"") for text in batch.column("text").to_pylist()]
            best = [max(f, key=lambda name: (f[name], name), default=None) for f in found]
            columns = [
                batch.column("row"),
                pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                pa.array(best, pa.string()),
                pa.array([max(f.values(), default=None) for f in found], pa.float64()),
            ]
            yield pa.record_batch(columns, names=["row", "licenses", "best_license", "best_score"])

    return rows


def find_licenses(
    documents: DataFrame,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    similar: float = SIMILAR,
) -> DataFrame:
    """``documents`` without their texts and with the licences they name.

    Adds ``licenses`` (sorted names, empty if none), ``best_license`` (the
    later name if scores tie) and ``best_score``, both NULL if there is none;
    existing columns of these names are replaced.  A NULL text has no licence.
    """
    added = (text_col, "licenses", "best_license", "best_score")
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in added)).alias("row")
    rows = documents.select(row, F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    schema = f"row {kind}, licenses array<string>, best_license string, best_score double"
    return rows.mapInArrow(_scans(templates, similar), schema).select("row.*", "licenses", "best_license", "best_score")
