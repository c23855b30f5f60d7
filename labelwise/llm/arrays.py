"""Small array helpers for work on many texts at once."""

from __future__ import annotations

import numpy as np


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    np.equal(ranked[1:], ranked[:-1], out=same[1:-1])
    often, before = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    often[order] = same[:-1] | same[1:]
    before[order] = same[:-1]
    return often, before


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(starts + length, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0
