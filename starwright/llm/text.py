"""Vectorised word hashing over Arrow text columns.

Operators that look at every word of a corpus work on the bytes of a whole
Arrow batch at once. A word's hash is a polynomial over its bytes modulo 2^64;
because the base is odd it has an inverse, so every word (and every run of
words) is read off one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Also breaks words at ASCII punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, _PIECE), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running(values: np.ndarray) -> np.ndarray:
    """0 followed by the running sums modulo 2^64."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = running(values * powers(_BASE, len(values)))
    return mix((total[length:] - total[:n]) * powers(_INVERSE, n))


def slices(texts: pa.Array, size: int = 1 << 20, rows: int = 2048) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of at most ``rows`` rows and about ``size`` bytes:
    first row, their bytes, and where each row's text starts (NULL is empty)."""
    for at in range(0, len(texts), rows):
        part = texts.slice(at, rows).cast(pa.large_string()).fill_null("")
        _, where, data = part.buffers()
        offsets = np.frombuffer(where, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield at + i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j
    # Workers are used again; what they hold for later counts against the next stage.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the number of words before each text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, breaks: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the number of words before each text.

    Words are runs of bytes outside ``breaks`` (ASCII white space); ``fold_case``
    treats A-Z as a-z.
    """
    hashes, first = stem_hashes(data, offsets, (), fold_case, breaks)
    return hashes[0], first


def stem_hashes(
    data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...], fold_case: bool = False, breaks: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with one row for whole words and one for the first
    ``n`` bytes of each word for every ``n`` of ``stems``."""
    starts, ends, first = word_spans(data, offsets, breaks)
    return span_hashes(data, starts, ends, stems, fold_case), first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, stems: tuple[int, ...] = (), fold_case: bool = False) -> np.ndarray:
    """The hashes of ``stem_hashes`` for words whose places are known."""
    code = _FOLDED if fold_case else _BYTE
    out = np.empty((len(stems) + 1, len(starts)), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, "right")))
        at = starts[i]
        chars = code[data[at : ends[j - 1]]]
        total = running(chars * powers(_BASE, len(chars)))
        begin, end = starts[i:j] - at, ends[i:j] - at
        shift = powers(_INVERSE, len(chars))[begin]
        out[0, i:j] = (total[end] - total[begin]) * shift
        for row, n in enumerate(stems, 1):
            out[row, i:j] = (total[np.minimum(end, begin + n)] - total[begin]) * shift
        i = j
    return mix(out)


def letter_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A second number for each word, A-Z taken as a-z: the sum of its letters' codes."""
    total = running(_FOLDED[data])
    return total[ends] - total[starts]
