import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm import token_alignment
from railcast.llm.token_alignment import BOTH, FIRST, SECOND, ByteLevel, align_tokens, cuts, merge_ends

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute(texts):
    """Tokens from the vocabularies' own libraries, overlaps from byte sets."""
    first = tokenizers.Tokenizer.from_file(path(BYTE_LEVEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=path(PIECES))
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        ids = (a.ids, second.encode(text)) if text else ([], [])
        pieces = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(ids[1], second.id_to_piece(ids[1]))] if text else []
        if text and b"".join(pieces) != (" " + text).encode():
            ids, pieces = ([], []), []
        spans, at = [], 0
        for i, piece in zip(ids[1], pieces):
            spans.append((at, at + len(piece), i))
            at += len(piece)
        byte_level, at = [], 0
        for i in ids[0]:
            size = len(first.id_to_token(i))
            byte_level.append((at, at + size, i))
            at += size
        linked = [(x[2], y[2]) for x in byte_level for y in spans if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in byte_level} & {y[1] for y in spans})
        start, groups = 0, []
        for end in ends:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (byte_level, spans)))
            start = end
        counts.update(linked)
        found.append((len(ids[0]), len(ids[1]), len(ends), linked, ";".join(groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (n_a, n_b, n, len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), groups)
        for n_a, n_b, n, own, groups in found
    ]


TEXTS = [
    "Straightforward tokenization, twice: tokenization!", "tokenization tokenization", None, "", " ", "a",
    "naïve Übergrößen 東京 \U0001f642\U0001f642", "tab\tand\r\nlines\n\n  indented", "<|endoftext|> <s> <0x41>", "▁", "NUL\0 byte",
    "x" * 5000, "tokenization tokenization", " leading and trailing ", "a  b \n c\u3000 d ", "end  ", "\n",
]


@pytest.mark.parametrize("common", [1 << 20, 20, 0])
def test_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    monkeypatch.setattr(token_alignment, "PIECE", 16)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row string")
    got = sorted(align_tokens(frame, path(BYTE_LEVEL), path(PIECES)).collect(), key=lambda r: r.doc_id)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [tuple(r[c] for c in columns) for r in got] == brute(TEXTS)
    assert align_tokens(frame.limit(0), path(BYTE_LEVEL), path(PIECES)).count() == 0


@settings(deadline=None)
@given(st.text(max_size=60))
def test_byte_level_ids(text):
    global _byte_level, _other
    try:
        ours, other = _byte_level, _other
    except NameError:
        ours = _byte_level = ByteLevel(open(path(BYTE_LEVEL), "rb").read())
        other = _other = tokenizers.Tokenizer.from_file(path(BYTE_LEVEL))
    if "<|endoftext|>" not in text:
        assert ours.encode(text).tolist() == other.encode(" " + text).ids


@settings(deadline=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(1, 9))
def test_merge_in_pieces(a, b, size):
    steps = merge_ends(np.array(sorted(a), np.int64), np.array(sorted(b), np.int64), size)
    assert steps.tolist() == [BOTH if e in a and e in b else FIRST if e in a else SECOND for e in sorted(a | b)]
    places = cuts(np.array(sorted(a), np.int64), np.array(sorted(b), np.int64), size)
    assert [i + j for i, j in places][:-1] == list(range(0, len(a) + len(b), size))
