import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from railcast.llm.token_counts import SPACE, count_pieces, count_tokens, load_pieces, make_pieces


def test_counts_equal_a_tokenizer(spark):
    # Made-up pieces with random scores, and made-up words over few letters.
    draw = random.Random(9)
    scores = {letter: -draw.uniform(6, 9) for letter in "abcdé" + SPACE}
    for _ in range(300):
        piece = "".join(draw.choices("abcdé", k=draw.randrange(1, 6)))
        scores[draw.choice(["", SPACE]) + piece] = -draw.uniform(3, 9)
    texts = [" ".join("".join(draw.choices("abcdé", k=draw.randrange(1, 25))) for _ in range(30)) for _ in range(40)]
    exact = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    expected = [sum(len(exact.encode(SPACE + word).ids) for word in text.split()) for text in texts]
    rows = [*enumerate(texts), (98, None), (99, " \n")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS n_tokens")
    got = count_tokens(frame, make_pieces(scores)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in got] == [*expected, 0, 0]


def test_unknown_characters_are_spelled_in_bytes():
    pieces = make_pieces({SPACE + "a": -1.0, "a": -2.0})
    assert count_pieces(["a", "aa", "a猫", "\U0001f600"], pieces) == {"a": 1, "aa": 2, "a猫": 4, "\U0001f600": 7}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_loads_a_vocabulary():
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = count_pieces(["the", "internationalization"], pieces)
    assert counts["the"] == 1 and 1 < counts["internationalization"] < 9
