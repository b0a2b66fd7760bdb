"""Vectorised hashing of the words of UTF-8 texts with numpy."""

from __future__ import annotations

import numpy as np

#: Bytes of a text that are hashed at once; bounds the memory for long texts.
PIECE = 1 << 22


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _codes(separators: bytes) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators, A-Z as a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
UNSPACED = _codes(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _codes(bytes(b for b in range(128) if not chr(b).isalnum()))

_powers = np.ones(1, np.uint64)


def _weights(longest: int) -> np.ndarray:
    """Powers of an odd number, one for each place in a word."""
    global _powers
    if longest > len(_powers):
        factors = np.full(max(longest, 1024), 0xD6E8FEB86659FD93, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers


def prefix_hashes(text: bytes | None, codes: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """Hashes of the first bytes of each word that is longer than that, for
    each length; whole words hash as in :func:`word_hashes`."""
    data = np.frombuffer(text or b"", np.uint8)
    starts = range(0, len(data), PIECE)  # a long text may lose a prefix per cut, and gain one
    return np.concatenate(
        [np.zeros(0, np.uint64), *(_hash_piece(data[at : at + PIECE], codes, n) for n in lengths for at in starts)]
    )


def _hash_piece(data: np.ndarray, codes: np.ndarray, prefix: int | None = None) -> np.ndarray:
    values = codes[data]
    at = np.flatnonzero(values)
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    terms = values[at] * _weights(int(lengths.max()))[place]
    if prefix is not None:
        longer = lengths > prefix
        return mixed(np.add.reduceat(np.where(place < prefix, terms, np.uint64(0)), first)[longer])
    sums = np.add.reduceat(terms, first)
    return mixed(sums + lengths.astype(np.uint64))


def word_hashes(text: bytes | None, codes: np.ndarray = UNSPACED) -> np.ndarray:
    """64-bit hashes of the words of ``text`` in order, A-Z taken as a-z."""
    data = np.frombuffer(text or b"", np.uint8)
    if len(data) <= PIECE:
        return _hash_piece(data, codes)
    pieces, start = [], 0
    while start < len(data):
        end = start + PIECE
        if end < len(data):  # a word that begins here goes on into the next piece
            gaps = np.flatnonzero(codes[data[start:end]] == 0)
            while not len(gaps) and end < len(data):
                gaps = np.flatnonzero(codes[data[end : end + PIECE]] == 0) + end - start
                end += PIECE
            end = start + int(gaps[-1]) + 1 if len(gaps) else len(data)
        pieces.append(_hash_piece(data[start:end], codes))
        start = end
    return np.concatenate(pieces)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mixed(total)
