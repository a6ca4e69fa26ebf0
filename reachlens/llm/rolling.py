"""Hashes of all stretches of a text, computed with numpy."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, so that their order says nothing about the text."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=8)
def _table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; tables are kept by the next power of two."""
    return _table(base, 1 << max(12, n.bit_length()))[:n]


def _running_sum(points: np.ndarray) -> np.ndarray:
    """Sums of a polynomial over the text; a difference of two stands for the stretch between them."""
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(points)), out=sums[1:])
    return sums


def stretch_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``points[start:end]`` for each pair, the same wherever the stretch stands."""
    sums = _running_sum(points)
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(points) + 1)[starts])


def rolling_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """Hash of every stretch of ``length`` code points."""
    sums = _running_sum(points)
    return mixed((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(points) - length + 1))
