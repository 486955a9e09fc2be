"""Word splitting and hashing shared by the corpus operators.

Texts are handled as UTF-8 bytes, so a whole document is split and hashed
with a few vectorised steps.  Word and shingle hashes are 64 bits wide and
the same in every Python process.
"""

from __future__ import annotations

import numpy as np

SPACE = 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK = 1 << 16
# Powers of the base and of its inverse, for positions inside one chunk.
_POWERS = np.concatenate([[np.uint64(1)], np.full(_CHUNK, _BASE, np.uint64)]).cumprod(dtype=np.uint64)
_INVERSES = np.concatenate([[np.uint64(1)], np.full(_CHUNK, _INVERSE, np.uint64)]).cumprod(dtype=np.uint64)

_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
# Words are runs of anything but ASCII white space.
SPACED = bytes(SPACE if 0x09 <= b <= 0x0D else b for b in _LOWER)
# Words are runs of ASCII letters and digits and of non-ASCII characters.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else SPACE for b in _LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, table: bytes) -> np.ndarray:
    """Hashes of the words of ``text`` in order, A-Z lower-cased.

    ``table`` maps each byte to itself, its lower case or a space.  Null and
    blank texts have no words.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(table), np.uint8)
    inside = np.concatenate([[False], data != SPACE, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(data) <= _CHUNK:
        return _hash_spans(data, starts, ends)
    parts, first = [], 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + _CHUNK, "right")), first + 1)
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low > _CHUNK:
            parts.append(_hash_long(data[low:high]))
        else:
            parts.append(_hash_spans(data[low:high], starts[first:last] - low, ends[first:last] - low))
        first = last
    return np.concatenate(parts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, from differences of one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts])


def _hash_long(word: np.ndarray) -> np.ndarray:
    """Hash of one word longer than a chunk: its chunks' hashes, chained."""
    total = np.zeros(1, np.uint64)
    for at in range(0, len(word), _CHUNK):
        piece = word[at:at + _CHUNK]
        total = mix(total * _BASE + _hash_spans(piece, np.array([0]), np.array([len(piece)])))
    return total


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by start position."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:len(words) - size + 1 + k]
    return mix(total)


def shingle_set(text: str | None, size: int, table: bytes = SPACED) -> np.ndarray:
    """Sorted distinct word shingles; a shorter text is one shingle as a
    whole, and a text without words has none."""
    words = word_hashes(text, table)
    if not len(words):
        return words
    return np.unique(grams(words, min(size, len(words))))
