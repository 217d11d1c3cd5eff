"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Byte by byte: A-Z become a-z; space, tab, line feed, vertical tab, form feed and carriage return separate words.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_CODES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_KEPT = 1 << 21  # powers that stay in memory between calls


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, all others look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, modulo 2**64."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            self.up[0] = self.down[0] = 1
            self.up, self.down = np.cumprod(self.up, dtype=np.uint64), np.cumprod(self.down, dtype=np.uint64)


_POWERS = _Powers()


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and how many words each text has. ASCII letters count as lower-case."""
    folded = [(t or "").encode().translate(_LOWER) for t in texts]
    data = np.frombuffer(b" " + b" ".join(folded) + b" ", np.uint8)
    _POWERS.reach(len(data) + 1)
    inside = _IN_WORD[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    sums = np.cumsum(_CODES[data] * _POWERS.up[: len(data)], dtype=np.uint64)
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * _POWERS.down[starts])
    if len(data) > _KEPT:
        _POWERS.forget()
    limits = np.cumsum([len(f) + 1 for f in folded])
    return hashes, np.diff(np.searchsorted(starts, limits, "right"), prepend=0)


def _shingles_of(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    runs, out, at = mixed(runs), [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(runs[at : at + n - size + 1]))
        elif n:
            whole = np.uint64(n)
            for h in words[at : at + n]:
                whole = np.uint64((int(whole) * _BASE + int(h)) % (1 << 64))
            out.append(mixed(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The texts' sets of ``size``-word shingles as sorted hashes, in groups: index of the first text, sets.

    A text of fewer words, but not none, has all its words as one shingle; a
    null or empty text has an empty set.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= _CHUNK or i == len(texts) - 1:
            yield first, _shingles_of(texts[first : i + 1], size)
            first, held = i + 1, 0
