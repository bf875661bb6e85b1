"""Vectorised hashing of words and word shingles, the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Multipliers and shifts of the splitmix64 finaliser.
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
# An odd base for the polynomial hash of a word's bytes, and its inverse modulo 2**64.
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from scrambled 64-bit values."""
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 19), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def text_slices(texts: list, max_chars: int = 1 << 18) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``max_chars`` characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= max_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the index of each text's first word.

    A word is a run of characters other than ASCII white space, in lower case.  The second
    array has one more entry than there are texts.  A null text has no words.
    """
    encoded = [text.lower().encode("utf-8", "surrogatepass") if text else b"" for text in texts]
    ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return words, np.concatenate([[0], np.searchsorted(starts, ends)])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the index of each text's first one.

    A text of fewer words has one shingle, made of all its words; one without words has none.
    """
    counts = np.diff(first)
    per_text = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(counts)), per_text)
    at = first[text] + np.arange(offsets[-1]) - offsets[text]
    end = first[text + 1]
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), offsets


def run_hashes(rows: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words in each row of word hashes, as :func:`shingle_hashes` gives them."""
    count = rows.shape[1] - size + 1
    total = np.zeros((len(rows), count), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + rows[:, k : k + count]
    return mix(total)
