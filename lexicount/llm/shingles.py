"""Word shingles of whole texts as 64-bit hashes, and similarity sketches of them.

Everything here works on plain numpy arrays inside a Spark task.  Texts are
lower-cased in A-Z only, words are runs of characters other than space, tab
and the line controls U+000A to U+000D, and a text's shingle set holds its
distinct runs of ``width`` words (a shorter text is one shingle; a text without
words has none).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SLICE = 1 << 16
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Upper case A-Z becomes lower case, and every word separator becomes a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, 2 * _SLICE), _powers(_INVERSE, 2 * _SLICE)


def slices(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about 64 KB, each but the first starting with a space."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def segment_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each stretch ``starts`` to ``ends`` of the bytes ``codes``.

    Differences of a running sum of byte values times powers of an odd base
    give the hashes of all stretches at once.
    """
    powers, inverses = _POWERS, _INVERSES
    if len(codes) >= len(powers):
        powers, inverses = _powers(_BASE, len(codes) + 1), _powers(_INVERSE, len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * powers[: len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order."""
    parts = [np.empty(0, np.uint64)]
    for piece in slices((text or "").encode("utf-8", "surrogatepass").translate(_FOLD)):
        codes = np.frombuffer(piece, np.uint8)
        word = np.zeros(len(codes) + 2, np.int8)
        word[1:-1] = codes != 32
        edges = np.flatnonzero(word[1:] != word[:-1])
        parts.append(segment_hashes(codes, edges[::2], edges[1::2]))
    return np.concatenate(parts)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``text`` as ascending 64-bit hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _PLACE[i]
    return np.unique(mixed(total))


def sketches(sets: Sequence[np.ndarray], size: int = 128) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` coordinates for each set.

    In each of the first ``size`` rounds every element draws a bin and a value;
    a bin keeps the smallest value of the first round that reaches it.  In the
    next ``size`` rounds all elements go to one given bin, so after them every
    coordinate is filled, whatever the set's size.  A set leaves as soon as it
    is full: large sets need a round or two.  Two sets agree in a coordinate
    with a probability equal to their Jaccard similarity.  An empty set has
    all-zero coordinates.
    """
    out = np.zeros((len(sets), size), np.uint64)
    flat, filled = out.reshape(-1), np.zeros(len(sets) * size, bool)
    counts = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), counts)
    items = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(len(flat), none, np.uint64)
    for turn in range(2 * size):
        if not len(items):
            break
        drawn = mixed(items + np.uint64((turn + 1) * _BASE & 0xFFFFFFFFFFFFFFFF))
        place = (drawn >> np.uint64(40)).astype(np.int64) % size if turn < size else turn - size
        cell = owner * size + place
        open_ = ~filled[cell]
        cell, drawn = cell[open_], drawn[open_]
        np.minimum.at(best, cell, drawn)
        cell = np.unique(cell)
        flat[cell] = mixed(best[cell] + np.uint64(turn))
        filled[cell] = True
        left = ~filled.reshape(len(sets), size).all(axis=1)[owner]
        if not left.all():
            items, owner = items[left], owner[left]
    return out
