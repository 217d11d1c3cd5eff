"""Fast similarity sketching of sets (rounds of hashed bin placement)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from marquee.llm.shingles import mixed

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per non-empty set; two sets agree in a coordinate with their Jaccard similarity.

    In each round every element is thrown into one bin of a row, and a bin
    keeps the smallest value of the first round that reaches it. A row is done
    when all its bins are filled, after about ``size * log(size) / len(set)``
    rounds. Bins that are still empty after ``size`` rounds are filled one by
    one with the smallest value of the whole set, so every coordinate fills.
    Compared with independent minima this costs one pass for a large set, and
    the number of equal coordinates is concentrated at least as well. ``size``
    is at most 2,000.
    """
    elements = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    rows = np.full((len(sets), size), _EMPTY)
    flat = rows.reshape(-1)
    for step in range(2 * size):
        if not len(elements):
            break
        value = mixed(elements + np.uint64((step + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
        place = (value % np.uint64(size)).astype(np.int64) if step < size else step - size
        np.minimum.at(flat, owner * size + place, (value >> np.uint64(12)) | np.uint64(step << 52))
        waiting = (rows == _EMPTY).any(1)[owner]
        elements, owner = elements[waiting], owner[waiting]
    return rows


def band_keys(rows: np.ndarray, width: int) -> np.ndarray:
    """A signed 64-bit key for each band of ``width`` coordinates; the keys of different bands differ."""
    bands = rows.reshape(len(rows), rows.shape[1] // width, width)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(width):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)
