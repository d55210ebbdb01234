"""Vectorised hashes of words, word shingles and texts, shared by the operators that compare texts.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
is hashed straight from its UTF-8 bytes: prefix sums of a polynomial give every
word's hash without a Python loop over words. Equal words always get equal
64-bit hashes, in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\x0b\x0c\r"
FOLDED = bytes(range(256)).lower()


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def outside(separators: bytes) -> np.ndarray:
    """For every byte, whether it belongs to a word when ``separators`` end words."""
    solid = np.ones(256, bool)
    solid[list(separators)] = False
    return solid


def byte_values(letters: bytes) -> np.ndarray:
    """The number that stands for every byte in hashes; bytes with the same letter in ``letters`` are alike."""
    return mixed(np.frombuffer(letters, np.uint8).astype(np.uint64) + np.uint64(1))


SOLID = outside(SPACES)
BYTE_VALUES = byte_values(FOLDED)
POWERS = _powers(int(BASE), BLOCK_BYTES)
INVERSE_POWERS = _powers(pow(int(BASE), -1, 1 << 64), BLOCK_BYTES)


def whole_word_blocks(codes: np.ndarray, solid: np.ndarray = SOLID) -> Iterator[np.ndarray]:
    """Consecutive pieces of about ``BLOCK_BYTES``, never cutting a word, so memory stays flat on long texts."""
    start = 0
    while start < len(codes):
        end = start + BLOCK_BYTES
        while end < len(codes):
            gaps = np.flatnonzero(~solid[codes[end:end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += BLOCK_BYTES
        yield codes[start:end]
        start = end


def hashed_words(text, values: np.ndarray = BYTE_VALUES, solid: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One 64-bit hash per word of a UTF-8 buffer, in order, with the words' first bytes and the bytes after them."""
    found, at = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for block in whole_word_blocks(np.frombuffer(text, np.uint8), solid):
        n = len(block)
        powers = POWERS[:n] if n <= BLOCK_BYTES else _powers(int(BASE), n)
        inverse = INVERSE_POWERS if n <= BLOCK_BYTES else _powers(pow(int(BASE), -1, 1 << 64), n)
        edges = np.flatnonzero(np.diff(solid[block], prepend=False, append=False))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[block] * powers, out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append((mixed((sums[ends] - sums[starts]) * inverse[starts]), starts + at, ends + at))
        at += n
    return tuple(np.concatenate(parts) for parts in zip(*found))


def word_hashes(text) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 buffer, in order."""
    return hashed_words(text)[0]


def rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, at a cost that does not depend on ``size``."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    powers = POWERS[:n] if n <= BLOCK_BYTES else _powers(int(BASE), n)
    inverse = INVERSE_POWERS if n <= BLOCK_BYTES else _powers(pow(int(BASE), -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    return mixed((sums[size:] - sums[:n - size + 1]) * inverse[:n - size + 1])


def chained(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    runs = words[:n]
    for i in range(1, size):
        runs = mixed(runs * BASE + words[i:n + i])
    return runs


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    return np.unique(chained(words, min(size, len(words))))


def sequence_key(words: np.ndarray) -> tuple[int, int]:
    """A 128-bit key of the whole word sequence, as two signed 64-bit numbers."""
    places = mixed(np.arange(1, len(words) + 1, dtype=np.uint64))
    sums = np.array([mixed(words ^ places).sum(), mixed(words + places).sum()], np.uint64)
    return tuple(int(x) for x in sums.view(np.int64))
