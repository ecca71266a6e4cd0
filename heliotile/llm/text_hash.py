"""Hashes of words and word runs of a text, computed on its UTF-8 bytes in whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A fixed random number per byte; capital A-Z share the numbers of a-z.
_CODE = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
#: The same numbers where capitals count as letters of their own.
CASED = _CODE.copy()
_CODE[65:91] = _CODE[97:123]
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_table(length: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to ``length``."""
    global _powers
    if _powers.shape[1] <= length:
        steps = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], dtype=np.uint64)
        table = np.repeat(steps, max(1 << 16, 2 * length), axis=1)
        table[:, 0] = 1
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def utf8(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string column; a null is empty."""
    for value in column:
        yield np.frombuffer(value.as_buffer(), dtype=np.uint8) if value.is_valid else np.empty(0, dtype=np.uint8)


def word_spans(text: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``space`` (a table of 256 flags) doesn't mark."""
    blank = space[text]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(text) and not blank[0]:
        edge = np.append(0, edge)
    if len(edge) % 2:
        edge = np.append(edge, len(text))
    return edge[0::2], edge[1::2]


def span_hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray = _CODE) -> np.ndarray:
    """A hash of the bytes of each span; A-Z are read as a-z unless ``code`` is ``CASED``."""
    power, inverse = _power_table(len(text))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(code[text] * power[: len(text)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A hash per word, in order; words are runs of bytes other than 0x20 and 0x09-0x0D."""
    return span_hashes(text, *word_spans(text))


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, sorted; a shorter text is one run, one without words none."""
    word = word_hashes(text)
    if not len(word):
        return word
    size = min(words, len(word))
    run = np.full(len(word) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        run = run * _U(_BASE) + word[k : k + len(run)]
    run = mix(run)
    run.sort()
    return run[np.append(True, run[1:] != run[:-1])]
